"""Scoring documents by cross-entropy difference.

Two bigram models, one of a target collection and one of the whole corpus,
share their vocabulary, order and smoothing.  A document's score is the mean
over its words of the target model's loss less the background model's loss:
the lower, the more the document reads like the target.

The models are exact counts of every word and word pair of the corpus, so they
grow with it and never sit in one place.  Documents are scored in blocks:

* Every block lists the distinct words and pairs of its texts with their
  counts, in pages, one for each range of their hashes.
* The pages of a range meet in one task, which adds up the counts of all blocks.
* The sums return to the blocks that asked for them, which score their texts.

A word occurs once in each block's list, however frequent it is, so ranges
stay even.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import words
from textloom.llm.tables import Workspace, documents
from textloom.operators.joins import broadcast_if_small
from textloom.sources.tables import load_table

# Text per block, and words of the corpus for each range of hashes.
BLOCK_BYTES = 8 << 20
RANGE_WORDS = 4_000_000
# Imaginary observations: of the corpus's word shares in each model, and of a model's word shares after each word.
WORD_PRIOR = 1000.0
PAIR_PRIOR = 20.0

# Stands before the first word of every text.
_START = np.uint64(0x5851F42D4C957F2D)


def _blocked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the blocks of a partition's rows and count the words of every text."""
    block, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for rows in words.blocks(batch):
            data, offsets = words.text_bytes(rows["text"])
            if size and size + len(data) > BLOCK_BYTES:
                block, size = block + 1, 0
            size += len(data)
            n_words = np.diff(words.word_bounds(data, offsets)[2]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n_words), block)), *rows.columns, pa.array(n_words)],
                names=["block", "doc_id", "text", "target", "n_words"],
            )


def _words_and_pairs(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a block's words and of the pairs that end with them, and the offsets of its texts."""
    current, rows = words.hashed_words(block["text"].cast(pa.large_string()).combine_chunks())
    before = np.concatenate([[_START], current[:-1]])[: len(current)]
    before[rows[:-1][np.diff(rows) > 0]] = _START
    return current, words.mix(before * np.uint64(3) + current), rows


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: first the lowest byte of each, then the next, so that zeros lie together."""
    return zlib.compress(np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T), 1)


def _unpacked(page: bytes) -> np.ndarray:
    places = np.frombuffer(zlib.decompress(page), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(places.T).view("<i8").reshape(-1)


def _counted(ranges: int) -> Callable[[pa.Table], pa.Table]:
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def count(block: pa.Table) -> pa.Table:
        """One page for each range of hashes that occur in a block."""
        word, pair, rows = _words_and_pairs(block)
        n = np.diff(rows)
        grams, background = _distinct(np.concatenate([word, pair, np.full(np.count_nonzero(n), _START)]))
        marked = pc.fill_null(block["target"], False).to_numpy()
        inside = np.repeat(marked, n)
        wanted = np.concatenate([word[inside], pair[inside], np.full(np.count_nonzero(n[marked]), _START)])
        target = np.bincount(np.searchsorted(grams, wanted), minlength=len(grams))
        cuts = np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])
        pages = [
            # Sorted hashes are close together, so their steps take fewer bytes.
            (i, _packed(np.diff(grams[a:b], prepend=np.uint64(0))), _packed(background[a:b]), _packed(target[a:b]))
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
            if b > a
        ]
        columns = list(zip(*pages)) or [()] * 4
        return pa.table(
            {
                "block": pa.array([block["block"][0].as_py()] * len(pages), pa.int64()),
                "range": pa.array(columns[0], pa.int32()),
                **{name: pa.array(c, pa.binary()) for name, c in zip(("grams", "background", "target"), columns[1:])},
            }
        )

    return count


def _summed(pages: pa.Table) -> pa.Table:
    """The pages of one range, with the counts of the whole corpus in place of each block's own."""
    parts = [np.cumsum(_unpacked(page).view(np.uint64)) for page in pages["grams"].to_pylist()]
    grams = _distinct(np.concatenate(parts))[0]
    places = [np.searchsorted(grams, part) for part in parts]
    columns = {"block": pages["block"], "range": pages["range"]}
    for name in ("background", "target"):
        totals = np.zeros(len(grams), dtype=np.int64)
        for place, counts in zip(places, pages[name].to_pylist()):
            totals[place] += _unpacked(counts)
        columns[name] = pa.array([_packed(totals[place]) for place in places], pa.binary())
    return pa.table(columns)


def _scored(n_background: int, n_target: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(block: pa.Table, pages: pa.Table) -> pa.Table:
        """Both losses of every text of a block, from the corpus's counts of its words and pairs."""
        word, pair, rows = _words_and_pairs(block)
        n = np.diff(rows)
        grams = _distinct(np.concatenate([word, pair, np.full(min(len(word), 1), _START)]))[0]
        pages = pages.sort_by("range")
        none = np.zeros(0, dtype=np.int64)
        counts = [np.concatenate([none, *map(_unpacked, pages[name].to_pylist())]) for name in ("background", "target")]
        word_at, pair_at = np.searchsorted(grams, word), np.searchsorted(grams, pair)
        before_at = np.concatenate([[0], word_at[:-1]])[: len(word_at)]
        before_at[rows[:-1][n > 0]] = np.searchsorted(grams, _START)
        owner = np.repeat(np.arange(len(n)), n)
        losses = []
        for count, total in zip(counts, (n_background, n_target)):
            share = (count[word_at] + WORD_PRIOR * counts[0][word_at] / max(n_background, 1)) / (total + WORD_PRIOR)
            loss = np.log(count[before_at] + PAIR_PRIOR) - np.log(count[pair_at] + PAIR_PRIOR * share)
            losses.append(np.bincount(owner, loss, minlength=len(n)) / np.maximum(n, 1))
        background, target = losses
        return pa.table(
            {
                "doc_id": block["doc_id"], "n_words": n.astype(np.int64), "target_loss": target,
                "background_loss": background, "score": target - background,
            }
        )

    return score


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Score ``docs(doc_id, text)`` against the documents listed in ``target_ids(doc_id)``.

    Returns ``(doc_id, n_words, target_loss, background_loss, score)`` per row
    of ``docs``; losses are natural logarithms per word.  A text without words
    (or NULL) has zero losses and score 0.  Ids that are NULL, repeated or not
    in ``docs`` make no difference.  Without any target document the target
    model knows only the corpus's word shares.
    """
    space = Workspace(docs.sparkSession, "language_models")
    ids = target_ids.where("doc_id is not null").select("doc_id", F.lit(True).alias("target")).distinct()
    marked = docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left")
    marked = marked.select(F.col("doc_id").cast("bigint"), "text", "target")
    blocks = marked.mapInArrow(_blocked, "block bigint, doc_id bigint, text string, target boolean, n_words bigint")
    blocks = space.keep(blocks, "blocks", compression="zstd")
    n_background, n_target = (n or 0 for n in blocks.agg(F.sum("n_words"), F.expr("sum(n_words) filter (where target)")).first())

    texts = blocks.select("block", "doc_id", "text", "target").groupBy("block")
    pages = texts.applyInArrow(
        _counted(n_background // RANGE_WORDS + 1), "block bigint, range int, grams binary, background binary, target binary"
    )
    sums = pages.groupBy("range").applyInArrow(_summed, "block bigint, range int, background binary, target binary")
    return texts.cogroup(sums.groupBy("block")).applyInArrow(
        _scored(n_background, n_target),
        "doc_id bigint, n_words bigint, target_loss double, background_loss double, score double",
    )


def good_text_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much every document reads like those labelled as good."""
    good = load_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return cross_entropy_difference(documents(spark, data_dir, "doc_id", "text"), good)
