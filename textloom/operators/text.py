"""Text preparation: tokenize, lemmatize, normalize, remove stop words.

``prepared`` does all stages at once: an Arrow kernel splits the texts at white
space and puts every distinct piece of a few texts through the stages once.

The single stages work on the long form ``(source_id, pos, token)``, one row per
token.  The corpus is deduplicated once on ``source_id``, which hash-partitions
it by paper; exploding, joining the broadcast lexicon and stop-word list and
regrouping per paper all keep that partitioning, so the whole preparation
costs one shuffle of the raw text.

Removed tokens become NULL instead of disappearing, and a paper without any
token keeps one placeholder row, so every paper survives to the regrouping
and comes out with an (possibly empty) array.  Consumers of the long form
filter ``token IS NOT NULL``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import strip_non_letters, tokenize
from textloom.operators.dedupe import without_copies
from textloom.operators.joins import broadcast_if_small

# The lexicon and stop-word list are broadcast up to this many rows.
MAX_RESOURCE_ROWS = 5_000_000
# Up to this many forms or stop words are looked up in a dictionary inside the tasks.
MAX_DICTIONARY_WORDS = 200_000
# Prepared words that a task remembers, and texts that it splits at once.
MAX_REMEMBERED_WORDS = 100_000
TEXTS_AT_ONCE = 500


# Words of citations, extraction marks and the preprint archive, common in paper texts.
PAPER_STOP_WORDS = ("et", "al", "cid", "arXiv", "yi")


def default_stop_words(spark: SparkSession) -> DataFrame:
    """``(word)``: Spark's English stop words and those of paper texts."""
    words = [*StopWordsRemover.loadDefaultStopWords("english"), *PAPER_STOP_WORDS]
    return spark.createDataFrame([(w,) for w in words], "word string")


def distinct_papers(papers: DataFrame, columns: tuple[str, ...] = ("source_id", "full_text")) -> DataFrame:
    """One row per ``source_id`` (repeated rows are copies), keeping ``columns``.

    Copies are combined on every partition before the one shuffle on
    ``source_id``; the result stays partitioned by paper for the stages that
    follow.
    """
    return without_copies(papers.select(*columns), "source_id")


def corpus(papers: DataFrame, columns: tuple[str, ...] = ("source_id", "full_text")) -> DataFrame:
    """The papers a model is built from: non-NULL ``full_text``, one row each."""
    return distinct_papers(papers.where(F.col("full_text").isNotNull()), columns)


def lexicon(lemmas: DataFrame) -> DataFrame:
    """``(form, lemma)`` with one lemma per form: the smallest in code-point order."""
    return lemmas.groupBy("form").agg(F.min("lemma").alias("lemma"))


def stop_list(stop_words: DataFrame) -> DataFrame:
    """Lower-cased stop words, one row each."""
    return stop_words.select(F.lower("word").alias("stop")).distinct()


def token_rows(docs: DataFrame, text_col: str = "full_text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(source_id, pos, token)``; a paper without tokens keeps one NULL row."""
    return docs.select(
        "source_id", *keep, F.posexplode_outer(tokenize(text_col)).alias("pos", "token")
    )


def lemmatize_rows(rows: DataFrame, lex: DataFrame) -> DataFrame:
    """Replace tokens found in the lexicon (exact, case-sensitive) by their lemma."""
    side = broadcast_if_small(lex, MAX_RESOURCE_ROWS)
    joined = rows.join(side, rows["token"] == side["form"], "left")
    return joined.select(
        *[c for c in rows.columns if c != "token"], F.coalesce(F.col("lemma"), F.col("token")).alias("token")
    )


def normalize_rows(rows: DataFrame) -> DataFrame:
    """Strip non-letters; a token left empty becomes NULL (removed)."""
    stripped = strip_non_letters(F.col("token"))
    return rows.withColumn("token", F.when(stripped != "", stripped))


def remove_stopword_rows(rows: DataFrame, stops: DataFrame) -> DataFrame:
    """NULL out tokens whose lower case equals a lower-cased stop word."""
    side = broadcast_if_small(stops, MAX_RESOURCE_ROWS)
    joined = rows.join(side, F.lower(rows["token"]) == side["stop"], "left")
    return joined.select(
        *[c for c in rows.columns if c != "token"], F.when(F.col("stop").isNull(), F.col("token")).alias("token")
    )


def prepared_rows(docs: DataFrame, lemmas: DataFrame, stop_words: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All four stages in order on the long form."""
    rows = token_rows(docs, keep=keep)
    rows = lemmatize_rows(rows, lexicon(lemmas))
    rows = normalize_rows(rows)
    return remove_stopword_rows(rows, stop_list(stop_words))


def regroup(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Back to one row per paper: ``(source_id, tokens)`` in position order.

    The group of a paper is that paper's own tokens; the rows are already
    partitioned by ``source_id``, so no shuffle is added.
    """
    agg = rows.groupBy("source_id", *keep).agg(F.collect_list(F.struct("pos", "token")).alias("t"))
    ordered = F.array_sort(F.filter("t", lambda x: x["token"].isNotNull()))
    return agg.select("source_id", *keep, F.transform(ordered, lambda x: x["token"]).alias("tokens"))


def tokenized(docs: DataFrame) -> DataFrame:
    """``(source_id, tokens)`` straight from the text, no explode needed."""
    return docs.select("source_id", tokenize("full_text").alias("tokens"))


def _prepared_texts(lemmas: dict[str, str], stops: frozenset[str]):
    """All stages for whole texts."""

    def prepare(chunk: str) -> str | None:
        """The prepared word of a text between white space, which holds one token at most."""
        if not (chunk[:1].isalnum() and chunk[-1:].isalnum()):
            ends = [i for i, c in enumerate(chunk) if c.isalnum()]
            chunk = chunk[ends[0] : ends[-1] + 1] if ends else ""
        if len(chunk) < 2:
            return None
        word = lemmas.get(chunk, chunk)
        letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
        return letters if letters and letters.lower() not in stops else None

    def prepared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = lru_cache(MAX_REMEMBERED_WORDS)(prepare)
        for batch in (part for whole in batches for part in _few_texts(whole)):
            chunks = pc.ascii_split_whitespace(batch["full_text"])
            ends = chunks.offsets.to_numpy()
            found = chunks.flatten().dictionary_encode()
            words = pa.array(map(remembered, found.dictionary.to_pylist()), pa.string()).take(found.indices)
            kept = np.concatenate([[0], np.cumsum(words.is_valid().to_numpy(zero_copy_only=False))])
            arrays = pa.ListArray.from_arrays(pa.array(kept[ends - ends[0]], pa.int32()), words.drop_null())
            yield pa.RecordBatch.from_arrays([batch["source_id"], arrays], names=["source_id", "tokens"])

    return prepared


def _few_texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices, to bound what is held at once."""
    return (batch.slice(start, TEXTS_AT_ONCE) for start in range(0, batch.num_rows, TEXTS_AT_ONCE))


def prepared(docs: DataFrame, lemmas: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(source_id, tokens)`` after all four stages, for ``docs`` with one row per paper.

    A lexicon or stop-word list too large for a dictionary is joined instead.
    """
    forms = lexicon(lemmas).where("form is not null and lemma is not null").limit(MAX_DICTIONARY_WORDS + 1).collect()
    stops = stop_list(stop_words).where("stop is not null").limit(MAX_DICTIONARY_WORDS + 1).collect()
    if max(len(forms), len(stops)) > MAX_DICTIONARY_WORDS:
        return regroup(prepared_rows(docs, lemmas, stop_words))
    words = _prepared_texts({r["form"]: r["lemma"] for r in forms}, frozenset(r["stop"] for r in stops))
    texts = docs.select("source_id", F.make_valid_utf8(F.coalesce("full_text", F.lit(""))).alias("full_text"))
    return texts.mapInArrow(words, tokenized(docs).schema)
