"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, itself included.

    ``links`` has two columns of whole numbers, ``a`` and ``b``; direction,
    repeats and links of a node to itself don't matter.  Returns ``node`` and
    ``component``.  Alternates two steps until nothing changes: link every
    larger neighbour to the smallest one, then every smaller one.  Each step
    keeps the components, and every node ends with one link to its smallest.
    The number of steps grows with the logarithm of the longest chain.
    """
    star = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _digest(star)) != before:
        before = now
        both = star.union(star.select("b", "a"))
        star = stored(_linked_to_smallest(_linked_to_smallest(both, larger=True), larger=False), "links")
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        star.select("b", "b").distinct())


def _linked_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """For each node ``a``, link its larger neighbours, or the smaller ones and itself, to the smallest of all."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"))
    joined = links.join(smallest.hint("merge"), "a")  # there may be too many nodes to send to every task
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("smallest").alias("b")).union(
            smallest.select("a", "smallest"))
    return moved.where("a <> b").distinct()


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
    return tuple(row)
