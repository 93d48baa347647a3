"""Connected components of an edge table, computed with joins and minima.

Two steps alternate until nothing changes.  The first points every larger
neighbour of a node at the smallest node next to it, the second does the same
with the smaller neighbours.  Both keep the components as they are and leave
a star around the smallest node of each, after a number of passes that grows
with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import Workspace


def connected_components(edges: DataFrame, space: Workspace) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``.

    ``component`` is the smallest node that can be reached, the node itself
    included.  Edges may repeat and point either way.  An edge with a NULL end
    is ignored; one from a node to itself makes it a component.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = space.keep(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    stars = nodes.where("u <> v")
    before = None
    while before != (state := _state(stars)):
        before = state
        stars = _point_down(_point_up(stars, space), space)
    alone = nodes.select(F.col("v").alias("node")).union(stars.select("v")).distinct()
    # The centre of every star, and nodes that only meet themselves, are their own component.
    centres = alone.join(stars.select(F.col("u").alias("node")), "node", "left_anti")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )


def _state(stars: DataFrame) -> tuple:
    """A fingerprint of an edge table, to tell whether a pass changed it."""
    return tuple(stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(hash(v, u))")).first())


def _point_up(stars: DataFrame, space: Workspace) -> DataFrame:
    """Connect the larger neighbours of every node to the smallest node around it."""
    both = stars.union(stars.select("v", "u")).toDF("u", "v")
    smallest = space.keep(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest")
    return space.keep(both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")), "up")


def _point_down(stars: DataFrame, space: Workspace) -> DataFrame:
    """Connect the smaller neighbours of every node, and the node, to the smallest one."""
    smallest = space.keep(stars.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    moved = stars.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return space.keep(moved.union(smallest).distinct(), "down")
