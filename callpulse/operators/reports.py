"""Periodic and per-group reports over calls, purchases and customer insights.

Wherever a report needs a join with a large table, the fact side is aggregated to
the join key first, so the join (and any skewed key) only sees one row per key and
period instead of every raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions.labels import label_score
from callpulse.functions.numeric import month_start, rounded_mean
from callpulse.operators.insights import with_profiles


def _negative():
    return F.col("overall_sentiment") == "negative"


def _score():
    return label_score(F.col("overall_sentiment"))


def _mean_score(alias: str = "avg_sentiment"):
    return rounded_mean(F.sum(_score()), F.count(_score()), 4).alias(alias)


def category_sentiment_by_month(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where(F.col("call_date").isNotNull() & F.col("call_category").isNotNull())
        .groupBy(month_start(F.col("call_date")).alias("month"), "call_category")
        .agg(F.count(F.lit(1)).alias("total_calls"), _mean_score(),
             F.count_if(_negative()).alias("negative_call_count"))
    )


def complaints_by_tier_month(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where(F.col("call_date").isNotNull())
        .groupBy(month_start(F.col("call_date")).alias("month"), "loyalty_tier")
        .agg(F.count_if(_negative()).alias("complaints"), F.count(F.lit(1)).alias("calls"))
        .where(F.col("complaints") > 0)
        .withColumn("complaint_share", F.col("complaints") / F.col("calls"))
    )


def customer_monthly_sentiment(labelled: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer and month, with the change from the latest earlier month that
    has a mean. The window runs over the per-month rows (at most one per month),
    never over raw calls, so a very large account stays small here."""
    monthly = (
        labelled.where(F.col("customer_id").isNotNull() & F.col("call_date").isNotNull())
        .groupBy("customer_id", month_start(F.col("call_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("calls"), _mean_score(),
             F.count_if(_negative()).alias("negative_calls"))
    )
    monthly = with_profiles(monthly, customers, ["calls", "negative_calls"]).select(*monthly.columns)
    earlier = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.last("avg_sentiment", ignorenulls=True).over(earlier)
    return monthly.withColumn(
        "change_from_prior", (F.col("avg_sentiment") - prior).cast("decimal(5,2)"))


def call_volume_by_month(calls: DataFrame) -> DataFrame:
    return (
        calls.groupBy(month_start(F.col("call_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("call_rows"),
             F.count_distinct("call_id").alias("distinct_calls"),
             F.count_distinct("customer_id").alias("distinct_callers"))
    )


def spend_by_tier_month(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases paired with every customer row of their id, per tier and month.

    Purchases are first reduced to one row per (customer, month); only those rows
    meet the customer table, of which equal rows of an id are counted first, so that
    a customer is one row per tier and month and buyers are counted without
    gathering their ids again.
    """
    per_customer = (
        transactions.where(F.col("purchase_date").isNotNull())
        .groupBy("customer_id", month_start(F.col("purchase_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spend"))
    )
    tiers = (customers.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id", "loyalty_tier").agg(F.count(F.lit(1)).cast("int").alias("copies")))
    copies = F.coalesce("copies", F.lit(1))
    return (
        per_customer.join(tiers, on="customer_id", how="left")
        .groupBy("month", "loyalty_tier")
        .agg(F.sum(F.col("n") * copies).cast("long").alias("transactions"),
             F.sum(F.col("spend") * copies).cast("decimal(20,2)").alias("total_spend"),
             F.count("customer_id").alias("buyers"))
    )


def customers_without_calls(customers: DataFrame, calls: DataFrame, transactions: DataFrame) -> DataFrame:
    profiles = (customers.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id")
                .agg(F.min(F.struct("customer_name", "region", "loyalty_tier")).alias("p")))
    callers = calls.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    purchases = transactions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_transactions"))
    return (
        profiles.join(callers, on="customer_id", how="left_anti")
        .join(purchases, on="customer_id", how="left")
        .select("customer_id", F.col("p.customer_name").alias("customer_name"),
                F.col("p.region").alias("region"), F.col("p.loyalty_tier").alias("loyalty_tier"),
                F.coalesce("total_transactions", F.lit(0)).cast("long").alias("total_transactions"))
    )


def tier_health(insights: DataFrame) -> DataFrame:
    return (
        insights.groupBy("loyalty_tier")
        .agg(F.count(F.lit(1)).alias("total_customers"),
             rounded_mean(F.sum("total_spend"), F.count("total_spend"), 21).alias("avg_total_spend"),
             rounded_mean(F.sum("total_transactions"), F.count("total_transactions"), 21)
             .alias("avg_transactions"),
             F.sum("negative_call_count").cast("long").alias("total_negative_calls"),
             F.count_if(F.col("sentiment_trend") == "TRENDING DOWN").alias("trending_down"),
             rounded_mean(F.sum("avg_sentiment_score"), F.count("avg_sentiment_score"), 4)
             .alias("avg_customer_sentiment"))
    )


def label_drift_by_month(enriched: DataFrame) -> DataFrame:
    """Per month and label field, each label's calls and share of the month's calls
    (NULL labels form their own row), so a shift after a lexicon change or in the
    call mix shows up month by month. Calls are read once and counted by both labels;
    the fields are told apart and the window runs over the aggregated rows."""
    both = (enriched.where(F.col("call_date").isNotNull())
            .groupBy(month_start(F.col("call_date")).alias("month"), "overall_sentiment", "call_category")
            .agg(F.count(F.lit(1)).alias("n")))
    labels = F.array(*[F.struct(F.lit(field).alias("label_field"), F.col(column).alias("label"))
                       for field, column in (("sentiment", "overall_sentiment"), ("category", "call_category"))])
    counted = (both.select("month", "n", F.inline(labels))
               .groupBy("month", "label_field", "label").agg(F.sum("n").alias("calls")))
    month_total = F.sum("calls").over(Window.partitionBy("month", "label_field"))
    return counted.withColumn("share", F.col("calls") / month_total)
