"""Connected groups of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of each node to the least of them and the node.

    With ``larger_only`` those above the node are tied, else the node and those below it.
    """
    near = _both_ways(links)
    if not larger_only:
        near = near.where(F.col("b") < F.col("a"))
    least = near.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    tied = near.join(least, F.col("a") == F.col("node"))
    if larger_only:
        out = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the least node it is connected with, for every node of ``links`` (``a``, ``b``).

    Links are turned into stars around ever smaller nodes until each group is
    one star; that takes about the logarithm of the longest path in rounds. The
    links are stored after each round. Null ends and links of a node to itself
    connect nothing.
    """
    current, before = stored(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = stored(_to_least(_to_least(current, True), False), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
