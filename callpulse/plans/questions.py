"""Answers to the business questions, from the raw tables.

* ``worst_call_category``: the category with the lowest mean sentiment.
* ``most_positive_customers``: the top 10 customers by positive calls.
* ``top_complaints_this_month``: negative calls per category in the latest month.
* ``worst_product_sentiment``: the product, read from the call text, with the
  lowest mean sentiment.
* ``most_negative_customers``, ``declining_high_spend_customers`` and
  ``latest_complaint_flags``: follow-up lists from the customer insights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.operators import questions as q
from callpulse.operators.enrich import enrich_calls
from callpulse.operators.products import attach_product
from callpulse.operators.ranking import latest_month, month_of, top_k
from callpulse.plans.common import enriched_calls, labelled_calls, raw, stored_customer_insights


def worst_call_category(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return q.worst_category(enriched_calls(spark, data_dir), k)


def most_positive_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return q.most_positive_customers(labelled_calls(spark, data_dir), raw(spark, data_dir, "customers"), k)


def top_complaints_this_month(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    # Every call row appears in the enriched table, so the latest month is read
    # from the raw calls: the scalar subqueries then label nothing.
    month = (month_of(F.lit(as_of).cast("date")) if as_of
             else latest_month(raw(spark, data_dir, "call_transcripts"), "call_date"))
    # The calls are scanned as they lie, not spread over the cores first, so that the scan
    # itself leaves out other months.
    calls = raw(spark, data_dir, "call_transcripts")
    return q.top_complaints(enrich_calls(calls, raw(spark, data_dir, "customers")), month)


def products_of_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched calls with the product that each names."""
    return attach_product(enriched_calls(spark, data_dir), raw(spark, data_dir, "products"))


def worst_product_sentiment(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    per = q.product_stats(products_of_calls(spark, data_dir), ["product_name", "product_category"])
    per = per.where(F.col("avg_sentiment").isNotNull()).select(
        "product_name", "product_category", "avg_sentiment", "total_calls")
    return top_k(per, [F.col("avg_sentiment").asc(), F.col("product_name").asc()], k)


def product_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    per = q.product_stats(products_of_calls(spark, data_dir), ["product_name", "product_category"])
    return per.select("product_name", "product_category", "total_calls", "negative_call_count",
                      "positive_call_count", "avg_sentiment")


def product_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = products_of_calls(spark, data_dir).where(F.col("call_date").isNotNull())
    return q.product_stats(dated.withColumn("month", F.trunc("call_date", "month")), ["month", "product_name"]).select(
        "month", "product_name", "total_calls", "avg_sentiment")


def most_negative_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return q.most_negative_customers(stored_customer_insights(spark, data_dir), k)


def declining_high_spend_customers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return q.declining_high_spenders(stored_customer_insights(spark, data_dir), k)


def latest_complaint_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.latest_complaint_flags(stored_customer_insights(spark, data_dir))
