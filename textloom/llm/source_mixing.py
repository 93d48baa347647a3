"""Mixing sources to target weights.

A source's weight is its share of all tokens to the power of an exponent,
normalised: 1 keeps the corpus as it is, 0 gives every source the same.  The
exponent is found by bisection, as the smallest at which no source has to
repeat its documents more often than allowed and the weights' entropy is not
above its target.

Weights become documents by block permutations.  A source's documents fall
into blocks by a hash, the blocks follow each other in the order of that hash,
and so do the documents in a block.  A source with a budget of two and a half
times its tokens gives all documents twice and then, in this order, those that
start within the half that remains.  Only the sums of blocks are ever brought
together, so a source may be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from textloom.llm.tables import Workspace, documents

# How often a source's documents may be passed through on average.
MOST_REPEATS = 1.2
# A token is taken as four bytes of text.
TOKEN_BYTES = 4
# Documents per block, about.
BLOCK_DOCUMENTS = 2000
# Every pass tests this many exponents at once and keeps the interval between two of them.
TESTED_EXPONENTS = 32
PASSES = 4
SEED = 17


def source_exponent(sources: DataFrame, most_repeats: float, target_entropy: float | None) -> float:
    """The smallest exponent from 0 to 1 that meets the limits; 1 if none does.

    ``sources(source, tokens)`` has one row per source.  Both limits hold at
    every exponent above one at which they hold, so halving intervals finds it.
    """
    total = sources.agg(F.sum("tokens").alias("total"))
    shares = sources.where("tokens > 0").crossJoin(F.broadcast(total)).select((F.col("tokens") / F.col("total")).alias("p"))
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        width = (high - low) / TESTED_EXPONENTS
        tested = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TESTED_EXPONENTS)), lambda i: F.lit(low) + i * F.lit(width)))
        powers = shares.select("p", tested.alias("exponent")).withColumn("power", F.expr("pow(p, exponent)"))
        summed = powers.groupBy("exponent").agg(
            F.sum("power").alias("z"), F.sum(F.expr("power * ln(power)")).alias("s"), F.max(F.expr("power / p")).alias("most")
        )
        fits = F.col("most") / F.col("z") <= most_repeats * (1 + 1e-9)
        if target_entropy is not None:
            fits &= F.log("z") - F.col("s") / F.col("z") <= target_entropy
        found = summed.where(fits).agg(F.min("exponent")).first()[0]
        if found is None:
            return 1.0
        low, high = max(0.0, found - width), found
    return high


def weighted_sources(sources: DataFrame, exponent: float) -> DataFrame:
    """``(source, tokens, weight)``: the normalised weights at an exponent."""
    powers = sources.where("tokens > 0").withColumn("power", F.pow(F.col("tokens").cast("double"), F.lit(exponent)))
    total = powers.agg(F.sum("power").alias("all_power"))
    return powers.crossJoin(F.broadcast(total)).select("source", "tokens", (F.col("power") / F.col("all_power")).alias("weight"))


def mixed(
    docs: DataFrame, most_repeats: float = MOST_REPEATS, target_entropy: float | None = None, budget: int | None = None
) -> DataFrame:
    """The rows of ``docs``, repeated or left out so that sources have their weights.

    Adds ``n_tokens`` (estimated from the bytes of the text), ``weight`` of the source, ``repeat`` (0 for a
    document's first copy) and ``offset``, its token position within the
    source's permutation.  ``budget`` is the number of tokens wanted, by
    default as many as ``docs`` has.  NULL is a source like any other.
    Empty and NULL texts take no part.  Columns of ``docs`` with these
    names are replaced.
    """
    space = Workspace(docs.sparkSession, "source_mixing")
    docs = docs.drop("n_tokens", "weight", "repeat", "offset")
    order = F.xxhash64(F.lit(SEED), "doc_id", "text")
    counted = docs.select("source", order.alias("_order"), F.ceil(F.octet_length("text") / TOKEN_BYTES).alias("n_tokens"))
    counted = space.keep(counted.where("n_tokens > 0"), "token-counts")
    sums = counted.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents"))
    sources = space.keep(sums, "sources")
    weights = weighted_sources(sources, source_exponent(sources, most_repeats, target_entropy))
    wanted = F.lit(budget) if budget is not None else F.col("all_tokens")
    budgets = (
        weights.crossJoin(F.broadcast(sources.agg(F.sum("tokens").alias("all_tokens"))))
        .withColumn("passes", F.col("weight") * wanted / F.col("tokens"))
        .select(F.col("source").alias("_source"), "weight", "tokens", "passes")
    )
    blocks = sources.agg(F.max("documents")).first()[0] or 1
    n_blocks = blocks // BLOCK_DOCUMENTS + 1
    return _permuted(docs.withColumn("_order", order), counted, space.keep(budgets, "budgets"), n_blocks, space)


def _block(order: Column, n_blocks: int) -> Column:
    """The block of a document: equal ranges of the hash, in its order."""
    return F.floor((F.shiftright(order, 11) + F.lit(1 << 52)) / F.lit(float(1 << 53)) * n_blocks).cast("bigint")


def _permuted(docs: DataFrame, counted: DataFrame, budgets: DataFrame, n_blocks: int, space: Workspace) -> DataFrame:
    """Place every document in its source's permutation and give it its number of copies."""
    placed = counted.withColumn("block", _block(F.col("_order"), n_blocks))
    sums = placed.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "block", F.coalesce(F.sum("block_tokens").over(earlier), F.lit(0)).alias("block_start"))
    starts = space.keep(starts.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "block_start"), "blocks")
    # Equal rows of a source share a hash; their place is that of the first, so they are taken or left together.
    rows = placed.groupBy("source", "block", "_order").agg(F.sum("n_tokens").alias("tokens_here"), F.max("n_tokens").alias("n_tokens"))
    before = Window.partitionBy("source", "block").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("tokens_here").over(before), F.lit(0)))
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))).drop("_source")
    rows = rows.join(budgets, F.col("source").eqNullSafe(F.col("_source")))
    offset = F.col("block_start") + F.col("inside")
    copies = F.floor("passes") + (offset < (F.col("passes") - F.floor("passes")) * F.col("tokens")).cast("int")
    chosen = rows.select(
        F.col("source").alias("_source"), F.col("_order").alias("_place"), "n_tokens", "weight", offset.alias("offset"), copies.cast("int").alias("_copies")
    ).where("_copies > 0")
    chosen = space.keep(chosen, "copies")
    taken = docs.join(chosen, (F.col("_order") == F.col("_place")) & F.col("source").eqNullSafe(F.col("_source")))
    taken = taken.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    return taken.drop("_order", "_place", "_source", "_copies")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the documents, and how often each, that give every source its weight."""
    docs = documents(spark, data_dir, "doc_id", "text", "source")
    return mixed(docs).select("doc_id", "source", "n_tokens", "weight", "repeat", "offset")
