"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import materialize

MAX_ROUNDS = 60


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)`` for every vertex that has an edge.

    ``component`` is the smallest vertex id reachable. Edge direction, repeated
    edges and self-loops do not matter; edges with a null end are ignored; an
    empty table gives an empty result.

    Alternates two rewrites that keep components and shrink distances: each
    vertex first hands its larger neighbours, then its smaller ones, to the
    smallest vertex it knows. The number of rounds grows with the logarithm of
    the number of vertices; no list of neighbours is ever built, so a vertex
    with very many edges is only a skewed join key, which adaptive execution
    splits.
    """
    ends = edges.select(F.col(src).cast("long").alias("a"), F.col(dst).cast("long").alias("b"))
    start = (ends.where("a is not null and b is not null")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    current = materialize(start, "components")
    before = None
    for _ in range(MAX_ROUNDS):
        current = materialize(_to_smallest_below(_to_smallest_around(current)), "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
        before = state
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _to_smallest_around(edges: DataFrame) -> DataFrame:
    """Connects every vertex's larger neighbours to the smallest one around it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    moved = both.where("v >= u").join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.distinct()


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Connects every vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(smallest.select("u", F.col("low").alias("v"))).distinct()
