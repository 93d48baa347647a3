"""Near-duplicate documents by b-bit MinHash signatures.

Every text becomes its set of word shingles.  Of 1024 minima over that set the
signature keeps two well-mixed bits each, packed into 64-bit words; the
first 128 minima also give 32 band keys.  Texts with a band key in common are
candidates.  The share of equal two-bit values, corrected for the quarter that
agrees by chance, estimates a candidate's similarity, and the full shingle
sets confirm it.

The work stays in proportion to the documents, however many copies one has:

* Texts with equal sets are one class from the start.
* First, each class is compared only with the best of the smallest classes in
  its bands.  That joins most copies of a text into one component.
* Those pairs also show which classes lie close together, in clusters.  Within
  a cluster, the classes outside its largest component are compared with all
  others, block by block inside a task, so no pair becomes a row.
* Then, within each band, only classes of different components and clusters are
  compared, by their packed signatures, inside the join.  Only pairs that can
  reach the threshold leave it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import words
from textloom.llm.components import connected_components
from textloom.llm.tables import Workspace, documents
from textloom.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

BANDS = 32
ROWS_PER_BAND = 4
MINIMA = 1024
BITS = 2
CODE_WORDS = MINIMA * BITS // 64
# Classes of a cluster that one task compares with as many others.
CLUSTER_BLOCK = 2048

# A pair at the threshold has an estimate below this less than once in a hundred million times:
# it lies 6.1 standard deviations (0.0163 each) under 0.75.
LEAST_ESTIMATE = 0.65

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)

_SIGNATURE = "doc_id bigint, n_shingles bigint, set_hash string, bands array<bigint>, " + ", ".join(
    f"c{i} bigint" for i in range(CODE_WORDS)
)


def _lists(values: np.ndarray) -> pa.Array:
    """A two-dimensional array as a column of lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1)))


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words.blocks(batch):
            shingles, ends = words.shingle_sets(block["text"], SHINGLE_WORDS)
            sizes = np.diff(ends)
            some = np.flatnonzero(sizes)
            keyed = np.zeros((block.num_rows, BANDS * ROWS_PER_BAND), dtype=np.uint64)
            low = np.zeros((block.num_rows, MINIMA), dtype=np.uint8)
            set_hash = np.zeros((block.num_rows, 2), dtype=np.uint64)
            if len(some):
                first = ends[:-1][some]
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for k in range(MINIMA):
                    minima = np.minimum.reduceat(short * _FACTORS[k] + _TERMS[k], first).astype(np.uint64)
                    if k < keyed.shape[1]:
                        keyed[some, k] = minima
                    # Unmixed, the low bits of two shingles would agree for all minima or for none.
                    low[some, k] = words.mix(minima) & np.uint64(3)
                set_hash[some, 0] = np.add.reduceat(shingles, first)
                set_hash[some, 1] = np.add.reduceat(words.mix(shingles + np.uint64(1)), first)
            keyed = keyed.reshape(-1, BANDS, ROWS_PER_BAND)
            keys = np.zeros((block.num_rows, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS_PER_BAND):
                keys = words.mix(keys + keyed[:, :, row])
            bits = np.stack([low >> np.uint8(1), low & np.uint8(1)], axis=2).reshape(block.num_rows, -1)
            codes = np.packbits(bits, axis=1).view(np.int64)
            names = [f"{a:016x}{b:016x}" if n else None for (a, b), n in zip(set_hash.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(sizes.astype(np.int64)), pa.array(names, pa.string()), _lists(keys.view(np.int64))]
                + [pa.array(np.ascontiguousarray(codes[:, i])) for i in range(CODE_WORDS)],
                names=["doc_id", "n_shingles", "set_hash", "bands", *(f"c{i}" for i in range(CODE_WORDS))],
            )


def signatures(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_hash, bands, c0, c1, ...)`` of every text.

    ``set_hash`` is equal for equal shingle sets and NULL for empty ones.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_signatures, _SIGNATURE)


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity of two rows with packed signatures, corrected for chance agreement."""
    differing = [
        f"bit_count(({x} | shiftrightunsigned({x}, 1)) & 6148914691236517205L)"
        for x in (f"({left}.c{i} ^ {right}.c{i})" for i in range(CODE_WORDS))
    ]
    chance = 0.5**BITS
    return F.expr(f"(1 - ({' + '.join(differing)}) / {MINIMA}D - {chance}D) / {1 - chance}D")


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Both texts of a pair count towards the size of a block.
        for block in words.blocks(batch, "text", words.BLOCK_BYTES // 2):
            left, left_ends = words.shingle_sets(block["text"], SHINGLE_WORDS)
            right, right_ends = words.shingle_sets(block["other"], SHINGLE_WORDS)
            linked = np.zeros(block.num_rows, dtype=bool)
            for i in range(block.num_rows):
                a = left[left_ends[i] : left_ends[i + 1]]
                b = right[right_ends[i] : right_ends[i + 1]]
                common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                linked[i] = common > 0 and 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common)
            yield pa.RecordBatch.from_arrays([block["a"], block["b"], pa.array(linked)], names=["a", "b", "linked"])


def confirm(pairs: DataFrame, docs: DataFrame, space: Workspace) -> DataFrame:
    """``(a, b)`` of the pairs whose full shingle sets reach the threshold."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(
        broadcast_if_small(space.keep(ids, "compared-ids")), "doc_id", "left_semi"
    )
    texts = space.keep(texts.dropDuplicates(["doc_id"]), "compared-texts")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("other")), "a").join(
        texts.withColumnRenamed("doc_id", "b"), "b"
    )
    checked = both.select("a", "b", "text", "other").mapInArrow(_compare, "a bigint, b bigint, linked boolean")
    return space.keep(checked.where("linked").select("a", "b"), "links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``docs(doc_id, text)``.

    Documents are linked when the intersection of their shingle sets holds at
    least 75% of the union; ``component_id`` is the smallest ``doc_id`` that
    links lead to.  A text without words (or NULL) has an empty set and is
    linked with nothing.  A row without ``doc_id`` stays alone, with a NULL
    ``component_id``.  Rows that repeat a ``doc_id`` are taken as copies of
    one document and each return a row.  Other columns are ignored.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "near_duplicates")
    signed = space.keep(signatures(docs), "signatures")

    # One class for each distinct shingle set, named by its smallest document.
    named = signed.where("set_hash is not null and doc_id is not null")
    classes = space.keep(named.groupBy("set_hash").agg(F.min("doc_id").alias("class_id")), "classes")
    leaders = named.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    leaders = space.keep(leaders.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id"), "class-signatures")

    banded = leaders.select("id", F.explode("bands").alias("band"))
    smallest = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    smallest = space.keep(smallest.drop("n"), "shared-bands")
    shared = space.keep(banded.join(smallest, "band"), "band-members")

    codes = leaders.select("id", "bands", *(f"c{i}" for i in range(CODE_WORDS)))
    firsts = shared.where("id <> first").select("id", "first").distinct()
    best = (
        firsts.join(codes.alias("x"), "id")
        .join(codes.withColumnRenamed("id", "first").alias("y"), "first")
        .select("id", "first", estimated_similarity("x", "y").alias("estimate"))
        .where(F.col("estimate") >= LEAST_ESTIMATE)
        .groupBy("id")
        .agg(F.max_by("first", "estimate").alias("a"))
    )
    close = space.keep(best.select("a", F.col("id").alias("b")), "first-pairs")
    clusters = space.keep(connected_components(close, space).toDF("id", "cluster"), "clusters")
    links = confirm(close, docs, space)
    found = space.keep(connected_components(links, space), "first-components")

    links = links.union(_links_within_clusters(clusters, found, codes, docs, space))
    found = space.keep(connected_components(links, space), "second-components")

    pairs = _pairs_between_components(shared, codes, found, clusters, space)
    links = links.union(confirm(pairs, docs, space))
    components = space.keep(connected_components(links, space), "components")

    joined = classes.join(components.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "set_hash", F.coalesce("component", "class_id").alias("group_id")
    )
    return signed.join(space.keep(joined, "class-components"), "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("group_id")), "doc_id").alias("component_id")
    )


def _compare_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
    """Links between the classes of two tables that lie in different components."""
    sides = []
    for table in (left, right):
        texts = table["text"].combine_chunks()
        codes = np.stack([table[f"c{i}"].to_numpy() for i in range(CODE_WORDS)], axis=1).view(np.uint64)
        sides.append((table["id"].to_numpy(), table["component"].to_numpy(), codes, *words.shingle_sets(texts, SHINGLE_WORDS)))
    (ids, components, codes, sets, ends), (others, other_components, other_codes, other_sets, other_ends) = sides
    pairs_of_bits = np.uint64(6148914691236517205)
    # The most differing values that still give the least estimate.
    most = MINIMA * (1 - 0.5**BITS - LEAST_ESTIMATE * (1 - 0.5**BITS))
    found = []
    for row, id_ in enumerate(ids):
        differing = other_codes ^ codes[row]
        differing = np.bitwise_count((differing | (differing >> np.uint64(1))) & pairs_of_bits).sum(axis=1, dtype=np.int64)
        mine = sets[ends[row] : ends[row + 1]]
        for other in np.flatnonzero((differing <= most) & (other_components != components[row])):
            theirs = other_sets[other_ends[other] : other_ends[other + 1]]
            places = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
            common = np.count_nonzero(mine[places] == theirs)
            if 100 * common >= SIMILARITY_PERCENT * (len(mine) + len(theirs) - common):
                found.append((min(id_, others[other]), max(id_, others[other])))
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _links_within_clusters(clusters: DataFrame, found: DataFrame, codes: DataFrame, docs: DataFrame, space: Workspace) -> DataFrame:
    """``(a, b)``: links of classes outside their cluster's largest component to all others of the cluster."""
    placed = clusters.join(found.withColumnRenamed("node", "id"), "id", "left")
    placed = space.keep(placed.select("id", "cluster", F.coalesce("component", "id").alias("component")), "clustered")
    sizes = (
        placed.groupBy("cluster", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("cluster")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.max("n").alias("together"))
        .where("n > together")
    )
    blocks = [F.ceil(F.col(n) / CLUSTER_BLOCK).cast("int").alias(name) for n, name in (("n", "blocks"), ("outside", "outer_blocks"))]
    sizes = space.keep(sizes.withColumn("outside", F.expr("n - together")).select("cluster", "largest", *blocks), "open-clusters")
    members = placed.join(sizes, "cluster")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    texts = texts.join(broadcast_if_small(space.keep(members.select("id"), "clustered-ids")), "id", "left_semi")
    members = members.join(texts.dropDuplicates(["id"]), "id").join(codes.drop("bands"), "id")
    members = space.keep(members, "clustered-texts")

    def numbered(rows: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        """Every row once for each block of the other side."""
        number = F.pmod(F.xxhash64("id"), F.col(n_own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(n_other) - 1)).alias(other)
        return rows.select("cluster", number, every, "id", "component", "text", *(f"c{i}" for i in range(CODE_WORDS)))

    outer = numbered(members.where("component <> largest"), "outer", "outer_blocks", "inner", "blocks")
    inner = numbered(members, "inner", "blocks", "outer", "outer_blocks")
    key = ["cluster", "outer", "inner"]
    compared = outer.groupBy(*key).cogroup(inner.groupBy(*key)).applyInArrow(_compare_blocks, "a bigint, b bigint")
    return space.keep(compared.distinct(), "cluster-links")


def _pairs_between_components(
    shared: DataFrame, codes: DataFrame, found: DataFrame, clusters: DataFrame, space: Workspace
) -> DataFrame:
    """Pairs of classes that share a band, lie in different components and clusters and may reach the threshold.

    In every band the members outside its largest component are compared with
    all members of other components, so copies that are already together cost
    nothing more.
    """
    placed = shared.select("band", "id").join(found.withColumnRenamed("node", "id"), "id", "left").join(clusters, "id", "left")
    placed = placed.select("band", "id", F.coalesce("component", "id").alias("component"), F.coalesce("cluster", "id").alias("cluster"))
    placed = space.keep(placed, "placed-members")
    largest = (
        placed.groupBy("band", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("band")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components"))
        .where("components > 1")
    )
    largest = space.keep(largest.drop("components"), "mixed-bands")
    members = space.keep(placed.join(largest, "band").join(codes, "id"), "mixed-members")
    x, y = members.where("component <> largest").alias("x"), members.alias("y")
    met = x.join(
        y,
        (F.col("x.band") == F.col("y.band"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.col("x.cluster") != F.col("y.cluster"))
        & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id")))
        & (estimated_similarity("x", "y") >= LEAST_ESTIMATE)
        # A pair meets in every band it shares; the smallest key stands for all.
        & (F.col("x.band") == F.array_min(F.array_intersect("x.bands", "y.bands"))),
    )
    pairs = met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    return space.keep(pairs, "later-pairs")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's group of near duplicates and keep the smallest id of every group."""
    groups = near_duplicate_groups(documents(spark, data_dir, "doc_id", "text"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of every group stays.

    Rows without a ``doc_id`` all stay; of rows that repeat one, the first
    does.  All columns are returned as they are.
    """
    space = Workspace(docs.sparkSession, "without_near_duplicates")
    groups = space.keep(near_duplicate_groups(docs.select("doc_id", "text")), "groups").where("doc_id is not null")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = space.keep(repeated, "repeated")
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    moved = broadcast_if_small(space.keep(dropped.union(repeated).distinct(), "moved"))
    again = broadcast_if_small(space.keep(repeated.join(dropped, "doc_id", "left_anti"), "kept-once"))
    once = docs.join(moved, "doc_id", "left_anti")
    return once.unionByName(docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)
