"""Connected components of a graph given as links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Each round gives a node the smallest label among its neighbours and then
    the label of that label, so long chains shrink quickly.  Labels are kept
    in the checkpoint folder between rounds; nothing is gathered in one place.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                         .select("node", F.least("node", "low").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("label"), "component")
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        after = materialize(lower.join(jump, "label").select("node", "component", F.least("label", "further").alias("next")))
        changed = not after.where("next <> component").isEmpty()
        labels = after.select("node", F.col("next").alias("component"))
        if not changed:
            return labels
