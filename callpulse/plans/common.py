"""Shared inputs of the named jobs: raw tables, enriched calls, customer insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callpulse.operators.enrich import enrich_calls, label_calls, spread_for_cpu
from callpulse.operators.insights import customer_insights
from callpulse.session import new_work_path
from callpulse.sources.tables import load_table, store_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def raw_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call table, spread over the session's cores for text work."""
    return spread_for_cpu(load_table(spark, data_dir, "call_transcripts"))


def labelled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls with their labels but without profiles, for jobs that sum them per customer."""
    return label_calls(raw_calls(spark, data_dir))


def enriched_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched calls as a lazy plan over the raw tables (for single-use readers)."""
    return enrich_calls(raw_calls(spark, data_dir), raw(spark, data_dir, "customers"))


def stored_enriched_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched calls written to the work folder and scanned back.

    Jobs that read the enriched table more than once start from the stored table,
    so transcripts are labelled once per run.
    """
    return store_table(enriched_calls(spark, data_dir), new_work_path(spark, "enriched_calls"))


def insights_from(enriched: DataFrame, spark: SparkSession, data_dir: str,
                  store: bool = True) -> DataFrame:
    df = customer_insights(enriched, raw(spark, data_dir, "transactions"))
    return store_table(df, new_work_path(spark, "customer_insights")) if store else df


def insights_of_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer insights straight from the raw tables, with no stored copy of the calls."""
    return customer_insights(labelled_calls(spark, data_dir), raw(spark, data_dir, "transactions"),
                             raw(spark, data_dir, "customers"))


def stored_customer_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer insights written and scanned back."""
    return store_table(insights_of_raw(spark, data_dir), new_work_path(spark, "customer_insights"))
