"""Named metrics, evaluated from the raw tables.

Call metrics are computed over enriched call rows and customer metrics over the
customer insights, each at its own grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callpulse.operators import metrics as m
from callpulse.operators.rollup import metrics_rollup
from callpulse.plans.common import enriched_calls, insights_from, insights_of_raw, stored_enriched_calls
from callpulse.session import new_work_path
from callpulse.sources.tables import store_table


def metrics_ungrouped(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = stored_enriched_calls(spark, data_dir)
    return m.metrics_over_both(enriched, insights_from(enriched, spark, data_dir, store=False))


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.call_metrics(enriched_calls(spark, data_dir), ["call_category"])


def metrics_by_region_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.call_metrics(enriched_calls(spark, data_dir), ["region", "loyalty_tier"])


def metrics_by_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.customer_metrics(insights_of_raw(spark, data_dir), ["sentiment_trend"])


def metrics_across_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = stored_enriched_calls(spark, data_dir)
    insights = insights_from(enriched, spark, data_dir, store=False)
    return m.metrics_across_grain(enriched, insights, ["call_category"],
                                  ["total_calls", "avg_sentiment"])


def metrics_by_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """All metrics by the caller's region and the customer's sentiment trend."""
    enriched = stored_enriched_calls(spark, data_dir)
    return m.evaluate_metrics(enriched, insights_from(enriched, spark, data_dir), m.CALL_METRICS + m.CUSTOMER_METRICS,
                              by=["region", "sentiment_trend"])


def build_metrics_rollup(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the call metrics by every set of dimensions at ``path``; ``read_rollup`` answers from it."""
    return store_table(metrics_rollup(enriched_calls(spark, data_dir)), path or new_work_path(spark, "metrics_rollup"))
