"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored
from starloom.operators.lookup import join_lookup


def with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with the smallest neighbour of ``a``; a node with very many neighbours is split over tasks."""
    return join_lookup(edges, "a", edges, F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node with an edge to another.

    ``edges`` has two columns of the same type and may list an edge in any
    direction, repeatedly, or from a node to itself.  Alternates large-star and
    small-star steps: each hangs a node's neighbours on the smallest of them,
    so the graph turns into one star per component in about log(n) rounds
    however long its paths are.  Every step is an aggregation and an equi-join.
    """
    a, b = edges.columns
    edges = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where("a != b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (with_least(both).where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        # A node with only larger neighbours hangs them on itself; every node keeps one way down.
        small = (with_least(large)
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct())
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
