"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) to one row for each node: ``node`` and ``component``, the smallest node it reaches.

    Every node hands its smallest neighbour to its larger ones, then to its smaller ones, until
    each edge leads straight to the smallest node.  Long chains halve in each round, and a node
    with very many neighbours costs one row for each of them.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    size, total = -1, -1
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("least").alias("b")))).alias("_e")).select("_e.*").filter("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if (size, total) == tuple(now):
            break
        size, total = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def within_two_links(edges: DataFrame) -> DataFrame:
    """``node`` and, as its ``component``, the least neighbour of its least neighbour.

    Nodes with the same one are connected, but not all connected nodes have the same one.  That is enough to
    tell what need not be compared, at a small part of the cost of whole components.
    """
    least = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("_e")) \
        .groupBy(F.col("_e.a").alias("node")).agg(F.min("_e.b").alias("b")).select("node", F.least("node", "b").alias("b"))
    return least.join(least.select(F.col("node").alias("b"), F.col("b").alias("component")), "b").select("node", "component")
