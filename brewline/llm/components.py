"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.staging import stage


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of the edges ``(a, b)`` with the smallest node it can reach: ``(node, component)``.

    Alternates two steps until nothing changes. Each ties the neighbours of a node to the smallest of
    them, first those above the node, then those below it, so that a chain of n nodes takes about log n
    rounds. Edges stay distributed, and the smallest neighbour is pre-aggregated, so a node may have any
    number of them.
    """
    edges = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        above = stage(above.where("a <> b").distinct(), "components")
        low = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(low, "a")
        tied = below.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(low.select("a", F.col("least").alias("b")))
        edges = stage(tied.where("a <> b").distinct(), "components")
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
