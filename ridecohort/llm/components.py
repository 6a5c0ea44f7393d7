"""Connected components of a graph that is only known as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecohort.session import shared_root


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as ``(node, component)``.

    ``links`` has the integer columns ``a`` and ``b``; repeated links and either
    direction are fine. Every step takes the least label among a node's
    neighbours and then that label's own label, so chains shorten by half and
    more; each step is checkpointed to the shared folder.
    """
    shared_root(links.sparkSession)
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        near = (
            edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        stepped = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        above = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = stepped.join(above, "next", "left").select(
            "node", F.coalesce("further", "next").alias("component"), (F.coalesce("further", "next") != F.col("component")).alias("moved")
        ).checkpoint()
        labels = moved.select("node", "component")
        if moved.filter("moved").isEmpty():
            return labels
