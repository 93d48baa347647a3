"""Nearest neighbours with randomly rotated one-bit codes.

Vectors are centred and turned by one random rotation; a vector's code is the
sign of each coordinate, packed into bits.  With two numbers per vector, its
length and how well the code points in its direction, the bits give an
estimate of the inner product with any query and a bound on its error.  The
vectors with the best estimates set a distance to beat; every vector whose
bound allows a smaller distance is then measured exactly.

Vectors are packed into blocks of rows and so are the queries, and each pair
of blocks is a unit of work, so neither side has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.tables import Workspace
from textloom.sources.tables import load_table

NEIGHBOURS = 10
QUERY_STEP = 100
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 512
# The error of an estimate stays within this many standard deviations with near certainty.
BOUND = 4.0
SEED = 5

_BLOCK = "dim int, ids binary, vectors binary, codes binary, lengths binary, alignments binary"


def rotation(dim: int) -> np.ndarray:
    """The random rotation for vectors of ``dim`` coordinates."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length from the centre, and alignment of the code with the vector."""
    turned = (vectors - centre) @ rotation(vectors.shape[1])
    lengths = np.linalg.norm(turned, axis=1)
    alignments = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]) / np.maximum(lengths, 1e-300)
    return np.packbits(turned > 0, axis=1), lengths, np.maximum(alignments, 1e-12)


def _packed(centres: dict[int, np.ndarray], size: int, with_codes: bool):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(dim: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(part) for part in zip(*waiting.pop(dim)))
            codes = encode(vectors, centres[dim]) if with_codes else (np.zeros(0),) * 3
            values = [[np.ascontiguousarray(x).tobytes()] for x in (ids, vectors, *codes)]
            names = ["dim", "ids", "vectors", "codes", "lengths", "alignments"]
            return pa.RecordBatch.from_arrays([pa.array([dim], pa.int32()), *(pa.array(v, pa.binary()) for v in values)], names=names)

        for batch in batches:
            ids, rows = batch["vec_id"].to_numpy(zero_copy_only=False), batch["embedding"]
            sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
            values = rows.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            for dim in np.unique(sizes).tolist():
                mine = np.flatnonzero(sizes == dim)
                for part in np.array_split(mine, len(mine) // size + 1):
                    vectors = values[starts[part][:, None] + np.arange(dim)]
                    waiting.setdefault(dim, []).append((ids[part], vectors.reshape(-1, dim)))
                    if sum(len(i) for i, _ in waiting[dim]) >= size:
                        yield block(dim)
        for dim in list(waiting):
            yield block(dim)

    return pack


def _nearest(k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dim = row["dim"]
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, dim)
                queries = np.frombuffer(row["query_vectors"], np.float64).reshape(-1, dim)
                codes = np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1)
                lengths, alignments = (np.frombuffer(row[c], np.float64) for c in ("lengths", "alignments"))
                centre = np.frombuffer(row["centre"], np.float64)
                signs = (np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(dim))
                turned = (queries - centre) @ rotation(dim)
                reach = np.linalg.norm(turned, axis=1)
                products = (turned.astype(np.float32) @ signs.T) * (lengths / alignments)
                errors = BOUND * lengths * np.sqrt(np.maximum(1 - alignments**2, 0)) / alignments / np.sqrt(max(dim - 1, 1))
                out: list[tuple[np.ndarray, ...]] = []
                for q in range(len(queries)):
                    estimate = lengths**2 + reach[q] ** 2 - 2 * products[q]
                    estimate[ids == query_ids[q]] = np.inf
                    exact = lambda some: np.sqrt(((vectors[some] - queries[q]) ** 2).sum(axis=1))
                    first = np.argpartition(estimate, k)[:k] if len(ids) > k else np.arange(len(ids))
                    beat = exact(first).max(initial=0) if len(ids) > k and np.isfinite(estimate[first]).all() else np.inf
                    chosen = np.flatnonzero((estimate - 2 * reach[q] * errors <= beat**2 * (1 + 1e-5) + 1e-9) & np.isfinite(estimate))
                    distances = exact(chosen)
                    best = np.lexsort((ids[chosen], distances))[:k]
                    out.append((np.full(len(best), query_ids[q]), ids[chosen][best], distances[best]))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(part)) for part in zip(*out)], names=["query_id", "vec_id", "score"]
                    )

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` in double precision, without vectors that are NULL, zero or not finite throughout."""
    values = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where("vec_id is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return values.where(finite & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of ``vectors`` for each row of ``queries``.

    Both have ``(vec_id, embedding)``.  ``score`` is the Euclidean distance of
    the original vectors; ties go to the smaller id.  A query is not its own
    neighbour.  Only vectors of equal size are compared, and rows that repeat
    an id count once.  Empty tables give an empty result.
    """
    space = Workspace(vectors.sparkSession, "nearest_vectors")
    vectors = space.keep(usable(vectors), "vectors")
    # Read back, the few rows of many partitions come in few, and so fill their blocks.
    queries = space.keep(usable(queries), "asked")
    # The centre is a mean per coordinate: one row for each vector size and place.
    means = vectors.select(F.size("embedding").alias("dim"), F.posexplode("embedding").alias("place", "x"))
    means = means.groupBy("dim", "place").agg(F.avg("x").alias("x")).orderBy("dim", "place").toPandas()
    centres = {int(dim): group["x"].to_numpy() for dim, group in means.groupby("dim")}
    blocks = space.keep(vectors.mapInArrow(_packed(centres, BLOCK_VECTORS, True), _BLOCK), "blocks")
    asked = queries.mapInArrow(_packed(centres, BLOCK_QUERIES, False), _BLOCK)
    asked = space.keep(asked.select("dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")), "queries")
    centre = vectors.sparkSession.createDataFrame(
        [(dim, bytearray(c.astype(np.float64).tobytes())) for dim, c in centres.items()], "dim int, centre binary"
    )
    units = blocks.join(F.broadcast(centre), "dim").join(asked, "dim")
    found = units.mapInArrow(_nearest(k), "query_id bigint, vec_id bigint, score double").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
