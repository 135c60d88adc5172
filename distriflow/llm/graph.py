"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distriflow.llm.common import stage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Alternates large-star and small-star steps: each node hooks its larger, then its smaller neighbours onto the
    smallest one, until the links form stars. Every step is a grouped minimum joined back, so a node with very
    many neighbours is combined before the shuffle and split by the join. Links of a node to itself and repeated
    links are harmless; null ends are ignored.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = links.where("a <> b").select(low.alias("b"), high.alias("a")).select("a", "b").distinct()
    links = stage(links, "components")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(least, "a")
            .where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(least.withColumnRenamed("low", "b"))
            .distinct()
        )
        links = stage(small, "components")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
