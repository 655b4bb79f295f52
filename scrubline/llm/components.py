"""Connected components of links, as repeated joins of shrinking stars.

Each round hangs every neighbour of a node on the smallest one, first those above the node and
then those below it, until the links no longer change. The number of rounds grows with the
logarithm of the longest chain. A node with very many links is only ever grouped by minimum,
which tasks combine before the shuffle, or joined, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.scratch import Scratch


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(pairs: DataFrame, above: bool) -> DataFrame:
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    joined = pairs.join(least, "a")
    if above:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return (joined.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(least.select("a", F.col("root").alias("b"))).where("a != b"))


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Rows (node, component) for every linked node; links are pairs of numbers a and b, in any
    order and number. The component is its smallest node. Nulls and loops link nothing."""
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = scratch.save(ordered)
    before, seen = None, state(now)
    while seen != before:
        large = _star(_both_ways(now), above=True).distinct()
        small = _star(large, above=False).distinct()
        old, now = now, scratch.save(small)
        scratch.drop(old)
        before, seen = seen, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
