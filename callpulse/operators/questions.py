"""Business questions over enriched calls and customer insights.

Each answer is a grouped aggregate followed by a distributed top-k (see
:mod:`callpulse.operators.ranking`). Means use the exact rounding of
:func:`callpulse.functions.numeric.rounded_mean`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions.labels import label_score
from callpulse.functions.numeric import rounded_mean
from callpulse.operators.insights import with_profiles
from callpulse.operators.ranking import latest_month, top_k


def _score() -> Column:
    return label_score(F.col("overall_sentiment"))


def _avg_sentiment() -> Column:
    return rounded_mean(F.sum(_score()), F.count(_score()), 4).alias("avg_sentiment")


def worst_category(enriched: DataFrame, k: int = 1) -> DataFrame:
    """Categories with the lowest mean sentiment (ties by name); NULL means skipped."""
    per = (enriched.where(F.col("call_category").isNotNull())
           .groupBy("call_category")
           .agg(_avg_sentiment(), F.count(F.lit(1)).alias("total_calls"))
           .where(F.col("avg_sentiment").isNotNull()))
    return top_k(per, [F.col("avg_sentiment").asc(), F.col("call_category").asc()], k)


def most_positive_customers(labelled: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Customers by positive calls, then mean sentiment (NULL last), then id."""
    per = (labelled.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count_if(F.col("overall_sentiment") == "positive").alias("positive_call_count"),
                _avg_sentiment(),
                F.count(F.lit(1)).alias("total_calls")))
    per = with_profiles(per, customers, ["positive_call_count", "total_calls"]).select(
        "customer_id", "customer_name", "positive_call_count", "avg_sentiment", "total_calls")
    order = [F.col("positive_call_count").desc(), F.col("avg_sentiment").desc_nulls_last(),
             F.col("customer_id").asc()]
    return top_k(per, order, k)


def top_complaints(enriched: DataFrame, month: tuple[Column, Column] | None = None) -> DataFrame:
    """Negative calls per category in ``month``, given by its first day and the next month's.

    It defaults to the month of the greatest call date of the data, never the clock's. ``share`` divides by every complaint of the month,
    including those without a category.
    """
    first, following = month or latest_month(enriched, "call_date")
    complaints = enriched.where((F.col("overall_sentiment") == "negative")
                                & (F.col("call_date") >= first) & (F.col("call_date") < following))
    per = complaints.groupBy("call_category").agg(F.count(F.lit(1)).alias("complaint_count"))
    # At most one row per category: the month total is a window over those few rows.
    total = F.sum("complaint_count").over(Window.partitionBy(F.lit(1)))
    shared = per.withColumn("share", F.col("complaint_count") / total)
    named = shared.where(F.col("call_category").isNotNull())
    order = [F.col("complaint_count").desc(), F.col("call_category").asc()]
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)))
    return ranked.select(F.col("rank").cast("long"), "call_category",
                         F.col("complaint_count").cast("long"), F.col("share").cast("double"))


def most_negative_customers(insights: DataFrame, k: int = 10) -> DataFrame:
    cols = ["customer_id", "customer_name", "negative_call_count", "avg_sentiment_score",
            "last_negative_date", "last_negative_category"]
    order = [F.col("negative_call_count").desc(), F.col("avg_sentiment_score").asc_nulls_last(),
             F.col("customer_id").asc()]
    return top_k(insights.select(*cols), order, k)


def declining_high_spenders(insights: DataFrame, k: int = 20) -> DataFrame:
    cols = ["customer_id", "customer_name", "loyalty_tier", "total_spend", "avg_sentiment_score",
            "latest_call_category", "last_negative_category"]
    down = insights.where(F.col("sentiment_trend") == "TRENDING DOWN").select(*cols)
    order = [F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc()]
    return top_k(down, order, k)


def latest_complaint_flags(insights: DataFrame) -> DataFrame:
    return insights.where(F.col("latest_call_sentiment") == "negative").select(
        "customer_id", "customer_name", "loyalty_tier", "latest_call_date", "latest_call_category",
        "negative_call_count", "last_negative_transcript", "total_spend")


def product_stats(calls: DataFrame, by: list[str]) -> DataFrame:
    """Call count, complaints, praise and mean sentiment per product group, over enriched
    calls with the product they name."""
    score = _score()
    return (
        calls.where(F.col("product_name").isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("total_calls"),
             F.count_if(F.col("overall_sentiment") == "negative").alias("negative_call_count"),
             F.count_if(F.col("overall_sentiment") == "positive").alias("positive_call_count"),
             rounded_mean(F.sum(score), F.count(score), 4).alias("avg_sentiment"))
    )
