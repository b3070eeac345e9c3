"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlytics.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``; the component is its smallest node.

    Every node repeatedly takes the smallest label among its neighbours, then
    the label of that label, so a long chain shortens by more than half each
    time. It ends when no label changes. NULL ends and self-links add no node.
    """
    ends = links.where("a <> b").select("a", "b")
    both = stored(ends.union(ends.select("b", "a")).distinct(), "links")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")),
        "labels",
    )
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("low"))
        lowered = stored(labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "low").alias("low")), "labels")
        up = lowered.select(F.col("node").alias("label"), F.col("low").alias("next"))
        labels = stored(lowered.join(up, lowered.low == up.label).select("node", F.least("low", "next").alias("component"), "old"), "labels")
        changed = labels.where("component <> old").limit(1).count()
        labels = labels.select("node", "component")
        if not changed:
            return labels
