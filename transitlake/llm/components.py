"""Connected components of a large graph by iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) of the linked nodes.

    ``links`` has two columns ``a`` and ``b`` of one orderable type.  Each
    round ties every node's larger neighbours to its smallest neighbour, then
    every node's smaller neighbours to the smallest of them; stars remain after
    a number of rounds that grows with the logarithm of the longest path.
    Every round is checkpointed, and the minimum of a node with many
    neighbours is combined before the shuffle.
    """
    edges = _directed(links.select("a", "b").filter("a <> b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of each node go to the least of node and neighbours.
        least = both.groupBy("a").agg(F.min("b").alias("_m")).withColumn("m", F.least("a", "_m"))
        large = both.filter("b > a").join(least.select("a", "m"), "a").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        # Each node with its smaller neighbours, all tied to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter(
            "a <> b").union(least.select("a", F.col("m").alias("b")))
        edges = small.distinct().checkpoint()
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003),
                                F.sum(F.xxhash64("b", "a") % 1_000_033)).first())
        if state == before:
            break
        before = state
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _directed(links: DataFrame) -> DataFrame:
    """Each link from its larger to its smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
