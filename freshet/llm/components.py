"""Connected components of a graph given as a table of links, without bringing it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the smallest node around it."""
    both = links if not larger else links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    near = both.join(least, "a")
    moved = near.where("b > a").select("b", "least") if larger else near.select("b", "least").union(least)
    return moved.toDF("a", "b").where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the links (a, b), by alternating stars.

    Every round writes its links to shared storage, so that a lost executor costs one round. The
    number of rounds grows with the logarithm of the longest path.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        links = stored(_star(_star(links, True).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
