"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has two bigint columns `a` and `b`, in any order and with repeats. Returns
    `node, root`, one row per node that has a link to another node and isn't itself a root.
    Every step ties nodes to smaller ones, so groups turn into stars in a number of steps
    that grows with the logarithm of their size. The smallest neighbours are written down before
    they are joined, so that adaptive execution can split a node with very many links.
    """
    stars = staged(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .distinct(), "links")
    before = None
    while (now := _signature(stars)) != before:
        before = now
        stars = staged(_small_star(staged(_large_star(stars), "links")), "links")
    return stars


def _signature(stars: DataFrame) -> tuple:
    row = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
    return tuple(row)


def _large_star(stars: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = stars.union(stars.select("root", "node")).toDF("at", "other")
    lowest = staged(both.groupBy("at").agg(F.least("at", F.min("other")).alias("low")), "lowest")
    return (both.filter("other > at").join(lowest, "at")
            .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    """Tie every smaller neighbour of a node, and the node, to the smallest of them."""
    lowest = staged(stars.groupBy("node").agg(F.min("root").alias("low")), "lowest")
    moved = stars.join(lowest, "node").filter("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(lowest.select("node", F.col("low").alias("root"))).distinct()
