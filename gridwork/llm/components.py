"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwork.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest id it reaches.

    Each step hangs all neighbours of a node on the smallest of them, first those
    above the node, then those below, until only stars are left. No node's
    neighbours are gathered: minima are aggregated and joined back. Null ends and
    links of a node with itself are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges, before = staged(edges.distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .union(edges.select("low", "low").distinct()))
        before = now
        both = edges.union(edges.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
        up = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low"))
        up = up.distinct()
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = staged(down.union(least).distinct(), "links")
