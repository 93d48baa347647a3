"""Topics by non-negative matrix factorisation of document-term weights.

The weights V (documents x terms) are approximated by W H with non-negative
document weights W and term weights H.  Both sides are solved in turn, each
exactly for the other.  A document's weights depend only on its own row and on
H, so one pass over the documents solves them and adds up what H needs: the
k x k products of W and the k x terms products of W and V.  H has a limited
size, k times the capped vocabulary, and is sent to every task; W never leaves
the tasks until the last pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.sources.sinks import write_table

TOPICS = 10
# A round that lowers the error by less than this share of V's sum of squares is the last.
TOLERANCE = 1e-4
MAX_ROUNDS = 100
# Sweeps over the coordinates of one side end when none moves by more than this share of the largest.
SWEEPS = 200
SWEEP_TOLERANCE = 1e-6


def non_negative(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For every row t of ``targets`` the x >= 0 that minimises ``x P x' - 2 t x'``, one coordinate at a time."""
    found = np.zeros_like(targets)
    used = np.flatnonzero(np.diag(products) > 0)
    for _ in range(SWEEPS):
        largest = 0.0
        for j in used:
            moved = np.maximum(found[:, j] + (targets[:, j] - found @ products[:, j]) / products[j, j], 0.0)
            largest = max(largest, np.abs(moved - found[:, j]).max(initial=0.0))
            found[:, j] = moved
        if largest <= SWEEP_TOLERANCE * np.abs(found).max(initial=0.0):
            break
    return found


def _document_weights(batch: pa.RecordBatch, term_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The topic weights of every document, and the document, term and weight of all entries."""
    owners = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["terms"]).to_numpy())
    terms, values = batch["terms"].flatten().to_numpy(), batch["weights"].flatten().to_numpy()
    targets = np.stack([np.bincount(owners, values * row[terms], batch.num_rows) for row in term_weights], axis=1)
    return non_negative(term_weights @ term_weights.T, targets), owners, terms, values


def _products(term_weights: np.ndarray):
    """Sums over the documents of a partition: topic x topic, then topic x term."""
    k, n_terms = term_weights.shape

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k + n_terms, k))
        for batch in batches:
            weights, owners, terms, values = _document_weights(batch, term_weights)
            sums[:k] += weights.T @ weights
            for topic in range(k):
                sums[k:, topic] += np.bincount(terms, values * weights[owners, topic], n_terms)
        row, topic = np.nonzero(sums)
        columns = [pa.array(row.astype(np.int32)), pa.array(topic.astype(np.int32)), pa.array(sums[row, topic])]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "topic", "value"])

    return summed


def fit_term_weights(vectors: DataFrame, n_terms: int, k: int) -> np.ndarray:
    """Topic x term weights for documents ``(source_id, terms, weights)``, each topic's sum being 1 or 0."""
    squares = F.aggregate("weights", F.lit(0.0), lambda total, w: total + w * w)
    whole = vectors.agg(F.coalesce(F.sum(squares), F.lit(0.0))).first()[0]
    # Each topic starts as the sum of a share of the documents.
    entries = vectors.select(F.pmod(F.xxhash64("source_id"), F.lit(k)).alias("topic"), F.inline(F.arrays_zip("terms", "weights")))
    found = np.zeros((k, n_terms))
    topic, term, weight = entries.groupBy("topic", "terms").agg(F.sum("weights")).toArrow().columns
    found[topic.to_numpy(), term.to_numpy()] = weight.to_numpy()
    error = np.inf
    for _ in range(MAX_ROUNDS):
        sums = np.zeros((k + n_terms, k))
        passed = vectors.mapInArrow(_products(found), "row int, topic int, value double")
        row, topic, value = passed.groupBy("row", "topic").agg(F.sum("value")).toArrow().columns
        sums[row.to_numpy(), topic.to_numpy()] = value.to_numpy()
        products, targets = sums[:k], sums[k:]
        found = non_negative(products, targets).T
        before, error = error, whole - 2 * (found * targets.T).sum() + (products * (found @ found.T)).sum()
        if before - error <= TOLERANCE * whole:
            break
    totals = found.sum(axis=1, keepdims=True)
    return np.divide(found, totals, out=np.zeros_like(found), where=totals > 0)


def factorised(weights: DataFrame, out_dir: str, k: int = TOPICS) -> DataFrame:
    """``(side, id, topic, weight)``: document and term weights above 0 of ``k`` topics.

    ``weights(source_id, term_index, tfidf)`` has one row per document and term;
    terms are numbered from 0 within a capped vocabulary.
    """
    spark = weights.sparkSession
    entries = F.sort_array(F.collect_list(F.struct("term_index", "tfidf")))
    vectors = weights.where("tfidf > 0").groupBy("source_id").agg(entries.alias("v"))
    vectors = vectors.select("source_id", F.col("v.term_index").alias("terms"), F.col("v.tfidf").alias("weights"))
    vectors = write_table(vectors, out_dir, "document_vectors")
    n_terms = (vectors.agg(F.max(F.array_max("terms"))).first()[0] or 0) + 1
    found = fit_term_weights(vectors, n_terms, k)

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solved = _document_weights(batch, found)[0]
            row, topic = np.nonzero(solved)
            columns = [batch["source_id"].take(pa.array(row)), pa.array((topic + 1).astype(np.int32)), pa.array(solved[row, topic])]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "topic", "weight"])

    schema = "id bigint, topic int, weight double"
    topic, term = np.nonzero(found)
    terms = spark.createDataFrame(pa.table({"id": term, "topic": (topic + 1).astype(np.int32), "weight": found[topic, term]}), schema)
    papers = vectors.mapInArrow(documents, schema)
    both = papers.select(F.lit("paper").alias("side"), "*").unionByName(terms.select(F.lit("term").alias("side"), "*"))
    return write_table(both, out_dir, "factors")
