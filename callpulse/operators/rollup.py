"""A stored rollup of the call metrics for every combination of dimensions.

Calls are counted once at the finest grain; coarser groupings are sums of those counts. The rollup
keeps sums and counts, not means, so a grouping is read from it exactly as it would be computed from
the calls, and rollups of separate days could be added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.functions.labels import label_score
from callpulse.functions.numeric import month_start, rounded_mean

DIMENSIONS = ["month", "call_category", "overall_sentiment", "region", "loyalty_tier"]
SUMS = ["total_calls", "scored_calls", "score_sum", "negative_call_count", "positive_call_count"]


def grouped_by(dimensions: list[str]) -> str:
    """How the rollup names a set of dimensions: in its own order, joined by commas."""
    unknown = set(dimensions) - set(DIMENSIONS)
    if unknown:
        raise KeyError(f"not dimensions of the rollup: {sorted(unknown)}")
    return ",".join(d for d in DIMENSIONS if d in dimensions)


def _mean() -> Column:
    return rounded_mean(F.col("score_sum"), F.col("scored_calls"), 4).alias("avg_sentiment")


def metrics_rollup(enriched: DataFrame) -> DataFrame:
    """The call metrics of enriched calls by all 32 sets of dimensions, named in ``grouped_by``.

    Dimensions outside the set are NULL; a NULL value of one inside it is a group of its own.
    """
    label = F.col("overall_sentiment")
    finest = (enriched.withColumn("month", month_start(F.col("call_date"))).withColumn("score", label_score(label))
              .groupBy(*DIMENSIONS)
              .agg(F.count("call_id").alias("total_calls"), F.count("score").alias("scored_calls"),
                   F.coalesce(F.sum("score"), F.lit(0)).alias("score_sum"),
                   F.count_if(label == "negative").alias("negative_call_count"),
                   F.count_if(label == "positive").alias("positive_call_count")))
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]).alias("grouped_by")
    cube = finest.cube(*DIMENSIONS).agg(names, *[F.sum(s).cast("long").alias(s) for s in SUMS])
    return cube.select("grouped_by", *DIMENSIONS, *SUMS[:3], _mean(), *SUMS[3:])


def read_rollup(rollup: DataFrame, by: list[str], where: Column | None = None) -> DataFrame:
    """The call metrics grouped by some dimensions, from the rollup alone.

    ``where`` filters by any dimensions; those it names must be among ``by``.
    """
    rows = rollup.where(F.col("grouped_by") == grouped_by(by))
    rows = rows if where is None else rows.where(where)
    return rows.select(*by, "total_calls", "avg_sentiment", "negative_call_count", "positive_call_count")
