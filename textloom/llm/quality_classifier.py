"""Text quality scores from document statistics and random Fourier features.

Every text is described by a few statistics: its length, the shares of letters,
digits, capitals, signs and line breaks, its word lengths and how much it
repeats itself.  Random Fourier features of the standardised statistics
approximate a Gaussian kernel, so a ridge regression on them is a kernel
classifier whose size does not depend on the number of documents.  The
normal equations are sums over the labelled rows: every partition adds up its
own part and Spark adds up the parts.  An isotonic curve, fitted to labelled
rows that the regression has not seen, turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import words
from textloom.llm.tables import Workspace, documents
from textloom.sources.tables import load_table

FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
ACCEPTED_SCORE = 0.3
# The calibration curve is fitted to the mean label in each of this many score steps.
CALIBRATION_STEPS = 400

STATISTICS = (
    "log_bytes", "log_words", "capitals", "digits", "stops", "signs", "breaks", "beyond_ascii",
    "word_length", "distinct_words", "distinct_triples", "symbols_per_word",
)

# Byte classes: 0 small letters and the rest, 1 capitals, 2 digits, 3 sentence marks, 4 other signs,
# 5 line breaks, 6 other white space, 7 bytes beyond ASCII.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[33:127] = 4
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 3
_CLASS[[10, 13]] = 5
_CLASS[[9, 11, 12, 32]] = 6
_CLASS[128:] = 7


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; NULL counts as empty."""
    data, offsets = words.text_bytes(texts)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)) * 8, sizes)
    classes = np.bincount(row + _CLASS[data], minlength=8 * len(sizes)).reshape(-1, 8).astype(float)
    n_words = np.diff(words.word_bounds(data, offsets)[2]).astype(float)
    distinct = np.diff(words.shingle_sets(texts, 1)[1])
    triples = np.diff(words.shingle_sets(texts, 3)[1])
    n_bytes, some_bytes, some_words = sizes.astype(float), np.maximum(sizes, 1), np.maximum(n_words, 1)
    shares = classes / some_bytes[:, None]
    return np.stack(
        [
            np.log1p(n_bytes), np.log1p(n_words), shares[:, 1], shares[:, 2], shares[:, 3], shares[:, 4], shares[:, 5],
            shares[:, 7], np.log1p((n_bytes - classes[:, 5] - classes[:, 6]) / some_words),
            distinct / np.maximum(some_words, 1) ** 0.8, triples / np.maximum(n_words - 2, 1),
            np.log1p(classes[:, 4] / some_words),
        ],
        axis=1,
    )


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words.blocks(batch):
            values = text_statistics(block["text"])
            columns = [pa.array(np.ascontiguousarray(values[:, i])) for i in range(values.shape[1])]
            yield pa.RecordBatch.from_arrays([block["doc_id"], *columns], names=["doc_id", *STATISTICS])


def statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, *STATISTICS)`` per row of ``docs(doc_id, text)``."""
    schema = "doc_id bigint, " + ", ".join(f"{name} double" for name in STATISTICS)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_describe, schema)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch[name].to_numpy(zero_copy_only=False) for name in STATISTICS], axis=1)


@dataclass
class QualityModel:
    """A fitted classifier: scaling, random features, weights and calibration curve."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(values), 1))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return np.clip(self.features(values) @ self.weights, -1, 2)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality, from 0 to 1."""
        return np.clip(np.interp(self.raw(values), *self.curve), 0, 1)

    def apply(self, described: DataFrame) -> DataFrame:
        """``(doc_id, score)`` for a table of statistics."""

        def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(self.score(_matrix(batch)))], names=["doc_id", "score"]
                )

        return described.mapInArrow(scored, "doc_id bigint, score double")


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.coalesce(_fold(doc_id) == 0, F.lit(False))


def _fold(doc_id: Column | str) -> Column:
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve closest to ``y``; neighbours that fall are pooled to their mean."""
    pools: list[list[float]] = []
    for xi, yi, wi in zip(x, y, weight):
        pools.append([xi * wi, yi * wi, wi])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            top = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], top)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents outside the held-out fifth.

    Three of the five folds of ``crc32(doc_id)`` give the regression, one the
    calibration.  Labels that are NULL or belong to no document are ignored.
    Without any label of either kind every document scores 0.5.
    """
    marks = labels.where("quality is not null").select(F.col("doc_id").cast("bigint"), F.col("quality").cast("double"))
    known = described.join(marks.dropDuplicates(["doc_id"]), "doc_id").withColumn("fold", _fold("doc_id")).where("fold > 0")
    known = known.cache()
    train = known.where("fold < 4")
    moments = train.agg(*(f(name) for name in STATISTICS for f in (F.avg, F.stddev_pop))).first()
    n = len(STATISTICS)
    random = np.random.default_rng(11)
    model = QualityModel(
        centre=np.array([m or 0.0 for m in moments[::2]]),
        spread=np.array([s or 1.0 for s in moments[1::2]]),
        directions=random.normal(size=(n, FEATURES)) / KERNEL_WIDTH,
        phases=random.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros(FEATURES + 1),
        curve=(np.array([0.0]), np.array([0.5])),
    )
    rows, size = 0, FEATURES + 1

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z, y = model.features(_matrix(batch)), batch["quality"].to_numpy(zero_copy_only=False)
            total += z.T @ np.hstack([z, y[:, None]])
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.reshape(-1)[cells])], names=["cell", "value"])

    # The sum of all parts has FEATURES squared cells, whatever the number of documents.
    added = train.mapInArrow(sums, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    if len(added):
        equations = np.zeros(size * (size + 1))
        equations[added["cell"].to_numpy()] = added["value"].to_numpy()
        equations = equations.reshape(size, size + 1)
        rows = equations[-1, -2]
        model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * rows * np.eye(size), equations[:, -1])

    def raw_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.round(model.raw(_matrix(batch)) * CALIBRATION_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch["quality"]], names=["step", "quality"])

    points = (
        known.where("fold = 4").mapInArrow(raw_scores, "step bigint, quality double")
        .groupBy("step").agg(F.avg("quality").alias("y"), F.count("*").alias("n")).orderBy("step").toPandas()
    )
    if len(points):
        model.curve = isotonic(points["step"].to_numpy() / CALIBRATION_STEPS, points["y"].to_numpy(), points["n"].to_numpy())
    known.unpersist()
    return model


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs(doc_id, text)``, fitted to ``labels(doc_id, quality)``.

    Empty and NULL texts are scored too.  Rows that repeat are scored each;
    a row without ``doc_id`` gets a score but is never learnt from.
    """
    space = Workspace(docs.sparkSession, "quality_classifier")
    described = space.keep(statistics(docs), "statistics")
    return fit(described, labels).apply(described)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality as its labels mark it."""
    scores = score_documents(documents(spark, data_dir, "doc_id", "text"), load_table(spark, data_dir, "labels"))
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted")
    )


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores as good enough; all columns stay as they are."""
    model = fit(Workspace(docs.sparkSession, "quality_classifier").keep(statistics(docs), "statistics"), labels)
    position = docs.columns.index("text")

    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.rename_columns([f"c{i}" for i in range(batch.num_columns)]), f"c{position}"):
                good = model.score(text_statistics(block[f"c{position}"])) >= ACCEPTED_SCORE
                yield block.filter(pa.array(good)).rename_columns(batch.schema.names)

    return docs.mapInArrow(chosen, docs.schema)
