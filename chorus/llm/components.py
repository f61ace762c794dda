"""Connected components of a graph that is held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.frames import kept


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach: node, component.

    Each round takes over the smallest component among a node's neighbours, then the
    component which that one has by now. Chains halve with each round, so rounds
    grow with the logarithm of the longest path. Minima are combined before they are
    shuffled; a node with very many neighbours is no burden for one task.
    """
    both = kept(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                .union(links.select("b", "a")).distinct())
    found = kept(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        near = both.join(found.select(F.col("node").alias("other"), "component"), "other") \
            .groupBy("node").agg(F.min("component").alias("near"))
        closer = found.join(near, "node") \
            .select("node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jumps = closer.select(F.col("node").alias("component"), F.col("component").alias("onward"))
        after = kept(closer.join(jumps, "component")
                     .select("node", "before", F.least("component", "onward").alias("component")))
        found = after.select("node", "component")
        if not after.where("component < before").take(1):
            return found
