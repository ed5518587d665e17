"""Connected components of links between documents, found with joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.llm.frames import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked with, directly or not, for all nodes of links ``(a, b)``.

    Each round hangs the neighbours of every node under the smallest of them, first
    from below, then from above, until nothing changes; the number of rounds grows
    with the logarithm of the longest chain. Every round is written to the shared
    folder, so a lost executor costs one round at most.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(spark, edges, "components"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(lowest, "a").select("b", "low").where("b != low").union(lowest)
        edges = stored(spark, hung.toDF("a", "b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
