"""Ranked lexical search by one scan of the texts, without a document index.

The terms of all queries form one Aho-Corasick automaton.  Every term in it
stands between two spaces, and so do the terms of a text once every other
character is a space, so a match is always a whole term.  One scan of a text
finds how often it holds each term of every query, and each term leads to the
queries that ask for it.

Two scans are made.  The first counts how many documents hold each term, how
many have terms at all and how many terms they have.  The second scores the
documents and keeps the best of every query in each Spark task, so only those
are shuffled.  The automaton and the counts are broadcast.  Their size is
bounded: queries are taken in blocks of a limited number and length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from importlib import resources
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm import words
from textloom.llm.tables import Workspace, documents
from textloom.sources.tables import load_table

RESULTS_PER_QUERY = 10
# Queries of one block, and the characters of their texts together.
BLOCK_QUERIES = 5_000
BLOCK_CHARACTERS = 8_000_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; the letters A to Z count as a to z.
TERM_BYTES = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_FOLD = bytes(ord(" ") if not TERM_BYTES.match(bytes([b])) else b + 32 if 65 <= b <= 90 else b for b in range(256))

_RANKED = "query int, doc_id bigint, score bigint"


def terms_of(text: str) -> list[str]:
    """The terms of a text in order, one character for every byte of their UTF-8 form."""
    return text.encode().translate(_FOLD).decode("latin-1").split(" ")


@dataclass
class QueryBlock:
    """The terms of some queries as an automaton, and the queries that hold each term."""

    ids: list[int | None]
    automaton: ahocorasick.Automaton
    n_terms: int
    starts: np.ndarray  # of each term's queries in the next two arrays
    queries: np.ndarray
    repeats: np.ndarray  # of the term in the query

    @classmethod
    def of(cls, rows: list[tuple[int | None, str]]) -> QueryBlock:
        holders: dict[str, list[tuple[int, int]]] = {}
        for query, (_, text) in enumerate(rows):
            for term, n in Counter(filter(None, terms_of(text))).items():
                holders.setdefault(term, []).append((query, n))
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(holders):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        pairs = np.array([*chain.from_iterable(holders.values())], dtype=np.int64).reshape(-1, 2)
        starts = np.cumsum([0, *map(len, holders.values())])
        return cls([id for id, _ in rows], automaton, len(holders), starts, pairs[:, 0], pairs[:, 1])

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All terms of every text, and ``(text, term, occurrences)`` of the queries' terms."""
        rows = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Every text lies between two spaces.
        joined = b"".join([b" ", *chain.from_iterable((row, b" ") for row in rows)]).translate(_FOLD)
        starts = np.cumsum([1, *(len(row) + 1 for row in rows)])
        letters = np.frombuffer(joined, dtype=np.uint8) != ord(" ")
        firsts = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
        lengths = np.diff(np.searchsorted(firsts, starts))
        if not self.n_terms:
            nothing = np.zeros(0, dtype=np.int64)
            return lengths, nothing, nothing, nothing
        found = np.fromiter(chain.from_iterable(self.automaton.iter(joined.decode("latin-1"))), dtype=np.int64)
        ends, terms = found[::2], found[1::2]
        owners = np.searchsorted(starts, ends - 1, side="right") - 1
        pairs, occurrences = np.unique(owners * self.n_terms + terms, return_counts=True)
        return lengths, pairs // self.n_terms, pairs % self.n_terms, occurrences


@dataclass
class CorpusCounts:
    """What the first scan found: documents with terms, all their terms, and documents per query term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        ratios = ((2 * self.documents + 2) / (2 * n + 1) for n in self.holding.tolist())
        return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)

    def length_parts(self, lengths: np.ndarray) -> np.ndarray:
        """How much a document's length weighs, in hundredths; 100 at the mean length."""
        return np.array([25 + 75 * n * self.documents // max(self.terms, 1) for n in lengths.tolist()], dtype=np.int64)


def _corpus_counts(docs: DataFrame, block) -> CorpusCounts:
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places hold the documents with terms and all their terms.
        totals = np.zeros(block.value.n_terms + 2, dtype=np.int64)
        for batch in batches:
            for part in words.blocks(batch):
                lengths, _, terms, _ = block.value.counts(part["text"])
                totals[:-2] += np.bincount(terms, minlength=len(totals) - 2)
                totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(totals[places])], names=["place", "n"])

    sums = docs.select("text").mapInArrow(counted, "place int, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    totals = np.zeros(block.value.n_terms + 2, dtype=np.int64)
    for place, n in sums.collect():
        totals[place] = n
    return CorpusCounts(int(totals[-2]), int(totals[-1]), totals[:-2])


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` rows of every query, highest scores first, equal ones by id."""
    order = np.lexsort((ids, -scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    keep = np.arange(len(queries)) - np.searchsorted(queries, queries) < k
    return queries[keep], ids[keep], scores[keep]


def _scored(docs: DataFrame, block, corpus: CorpusCounts, k: int) -> DataFrame:
    """``(query, doc_id, score)``: the best documents of every query in each task."""
    weights = corpus.weights()

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = block.value
        best = (np.zeros(0, dtype=np.int64),) * 3
        least = np.ones(len(asked.ids), dtype=np.int64)
        for batch in batches:
            for part in words.blocks(batch):
                lengths, owners, terms, occurrences = asked.counts(part["text"])
                gains = weights[terms] * (10**9 * occurrences // (1000 * occurrences + 8 * corpus.length_parts(lengths)[owners]))
                # One row for each query that holds the term.
                holders = asked.starts[terms + 1] - asked.starts[terms]
                places = np.arange(holders.sum()) + np.repeat(asked.starts[terms] - np.cumsum(holders) + holders, holders)
                scores = np.zeros((part.num_rows, len(asked.ids)), dtype=np.int64)
                np.add.at(scores, (np.repeat(owners, holders), asked.queries[places]), np.repeat(gains, holders) * asked.repeats[places])
                found, queries = np.nonzero(scores >= least)
                new = queries, part["doc_id"].to_numpy()[found], scores[found, queries]
                best = _best(*map(np.concatenate, zip(best, new)), k)
                # A query with enough documents needs none below its last.
                last = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == k)
                least[last] = best[2][np.searchsorted(best[0], last, side="right") - 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(best[0].astype(np.int32)), pa.array(best[1]), pa.array(best[2])], names=["query", "doc_id", "score"]
        )

    return docs.mapInArrow(scored, _RANKED)


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The queries in blocks of bounded size; Spark's driver holds one partition of them at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and (len(block) == BLOCK_QUERIES or size + len(row["text"]) > BLOCK_CHARACTERS):
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    yield block


def search(items: DataFrame, docs: DataFrame, k: int = RESULTS_PER_QUERY) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs(doc_id, text)`` for every row of ``items(item_id, text)``.

    N documents have terms, L terms in all; df of them hold a given term.  The
    term weighs ``w = floor(1000 ln((2N + 2) / (2df + 1)))``.  A document with
    n terms, tf of them this one, gets ``w * (10^9 tf div (1000 tf + 8m))``
    with ``m = 25 + (75nN div L)`` for each time the item holds the term.
    Documents without a score above 0 are left out; equal scores are ranked by
    ``doc_id``.

    NULL texts have no terms.  Documents without ``doc_id`` are left out.
    Rows that repeat a ``doc_id`` or ``item_id`` each count.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "lexical_search")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    items = items.select(F.col("item_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    found = []
    for rows in _query_blocks(items):
        block = spark.sparkContext.broadcast(QueryBlock.of(rows))
        scored = _scored(docs, block, _corpus_counts(docs, block), k)
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = spark.createDataFrame(list(enumerate(block.value.ids)), "query int, item_id bigint")
        top = top.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
        found.append(space.keep(top, "best-documents"))
        block.destroy()
    return reduce(DataFrame.unionByName, found)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten documents that answer each benchmark item best."""
    return search(load_table(spark, data_dir, "benchmark"), documents(spark, data_dir, "doc_id", "text"))


def best_documents_sql() -> str:
    """A DuckDB statement of the same result, from all pairs of items and documents that share a term."""
    return resources.files(__package__).joinpath("best_documents.sql").read_text()
