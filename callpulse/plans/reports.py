"""Periodic and per-group reports from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callpulse.operators import reports as r
from callpulse.operators.insights import spend_metrics
from callpulse.plans.common import enriched_calls, labelled_calls, raw, stored_customer_insights


def category_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.category_sentiment_by_month(enriched_calls(spark, data_dir))


def complaints_by_tier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.complaints_by_tier_month(enriched_calls(spark, data_dir))


def customer_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.customer_monthly_sentiment(labelled_calls(spark, data_dir), raw(spark, data_dir, "customers"))


def call_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.call_volume_by_month(raw(spark, data_dir, "call_transcripts"))


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_metrics(raw(spark, data_dir, "transactions"))


def spend_by_tier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.spend_by_tier_month(raw(spark, data_dir, "transactions"), raw(spark, data_dir, "customers"))


def customers_without_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.customers_without_calls(raw(spark, data_dir, "customers"),
                                     raw(spark, data_dir, "call_transcripts"),
                                     raw(spark, data_dir, "transactions"))


def tier_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.tier_health(stored_customer_insights(spark, data_dir))


def label_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.label_drift_by_month(enriched_calls(spark, data_dir))
