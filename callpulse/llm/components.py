"""Connected components of a large graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for each end of the edges
    ``a``, ``b``.

    Every node takes the smallest label among its neighbours and then the label of that label, so
    that long chains shorten by half each time. Ends when no label changes.
    """
    both = stored(edges.union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")),
                    "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b") \
                   .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = stored(labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                        F.least("component", "near").alias("middle")), "labels")
        labels = stored(lower.join(lower.select(F.col("node").alias("middle"), F.col("middle").alias("far")), "middle")
                        .select("node", "old", F.least("middle", "far").alias("component")), "labels")
        if labels.filter("old != component").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
