"""Customer rollup: one row per calling customer.

The whole call side is one ``groupBy(customer_id)``: counts, the exact score sum,
and the latest and latest-negative calls as ``max`` over ordered structs. Partial
aggregation therefore reduces even a customer that holds a third of all calls to
one row per input partition before the shuffle; no window has to sort a hot
customer's calls in one task. Purchases are aggregated per customer the same way
and joined on the already co-partitioned key. Calls that carry no profile yet get
it after they are summed, so the customer table too meets one row per caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.functions.labels import label_score
from callpulse.functions.numeric import rounded_mean, trend
from callpulse.sources.schemas import CUSTOMER_INSIGHTS


PROFILE = ["customer_name", "region", "loyalty_tier"]


def with_profiles(per_customer: DataFrame, customers: DataFrame, counts: list[str]) -> DataFrame:
    """Attach ``customer_name`` and ``profile`` to calls summed per customer.

    An enriched call repeats for each row of its customer id, so the sums named in
    ``counts`` are multiplied by the number of those rows.
    """
    profiles = (customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                .agg(F.min(F.struct(*PROFILE)).alias("profile"), F.min("customer_name").alias("customer_name"),
                     F.count(F.lit(1)).alias("copies")))
    copies = F.coalesce("copies", F.lit(1))
    return (per_customer.join(profiles, on="customer_id", how="left")
            .withColumns({c: F.col(c) * copies for c in counts}).drop("copies"))


def scored_calls(enriched: DataFrame) -> DataFrame:
    """Enriched rows with the numeric ``sentiment_score`` of their label."""
    return enriched.withColumn("sentiment_score", label_score(F.col("overall_sentiment")))


def latest_of(*fields: str, where=None):
    """``max`` of ``struct(call_date, call_id, *fields)``: the latest call by date,
    then id, with NULL dates ranking below every date."""
    s = F.struct(F.col("call_date").alias("call_date"), F.col("call_id").alias("call_id"),
                 *[F.col(f).alias(f) for f in fields])
    return F.max(s if where is None else F.when(where, s))


COUNTS = ["total_calls", "score_sum", "score_count", "negative_call_count"]


def sum_calls(calls: DataFrame, *more: Column) -> DataFrame:
    """Per non-NULL customer: call count, score sums and latest calls, and ``more`` aggregates."""
    negative = F.col("overall_sentiment") == "negative"
    return (
        scored_calls(calls)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *more,
            F.count(F.lit(1)).alias("total_calls"),
            F.sum("sentiment_score").alias("score_sum"),
            F.count("sentiment_score").alias("score_count"),
            F.sum(F.when(negative, 1).otherwise(0)).cast("long").alias("negative_call_count"),
            latest_of("overall_sentiment", "call_category").alias("latest"),
            latest_of("call_category", "transcript", where=negative).alias("latest_negative"),
        )
    )


def merge_sums(one: DataFrame, other: DataFrame) -> DataFrame:
    """The sums over the calls of both."""
    return (one.unionByName(other).groupBy("customer_id")
            .agg(*[F.sum(c).alias(c) for c in COUNTS], *[F.max(c).alias(c) for c in ("latest", "latest_negative")]))


def call_rollup(calls: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Per non-NULL customer: profile, call count, score sums, latest calls.

    ``calls`` are enriched, or only labelled when ``customers`` is given.
    """
    if customers is None:
        return sum_calls(calls, F.min(F.struct(*PROFILE)).alias("profile"))
    return with_profiles(sum_calls(calls), customers, COUNTS)


def spend_metrics(transactions: DataFrame) -> DataFrame:
    """Per non-NULL customer: purchases, exact spend, rounded mean spend, last date."""
    return (
        transactions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("amount").alias("amount_sum"),
            F.count("amount").alias("amount_count"),
            F.max("purchase_date").alias("last_purchase_date"),
        )
        .select(
            "customer_id",
            "total_transactions",
            F.col("amount_sum").cast("decimal(21,2)").alias("total_spend"),
            rounded_mean(F.col("amount_sum"), F.col("amount_count"), 11).alias("avg_spend_per_txn"),
            "last_purchase_date",
        )
    )


def customer_insights(calls: DataFrame, transactions: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """The customer insights table from raw purchases and enriched calls, or from calls
    that are only labelled when ``customers`` is given."""
    return insights_of(call_rollup(calls, customers), spend_metrics(transactions))


def insights_of(calls: DataFrame, spend: DataFrame) -> DataFrame:
    """The customer insights table from calls and purchases that are summed per customer."""
    avg = rounded_mean(F.col("score_sum"), F.col("score_count"), 4)
    latest_score = label_score(F.col("latest.overall_sentiment"))
    out = (
        calls.join(spend, on="customer_id", how="left")
        .withColumn("avg_sentiment_score", avg)
        .select(
            "customer_id",
            F.col("profile.customer_name").alias("customer_name"),
            F.col("profile.region").alias("region"),
            F.col("profile.loyalty_tier").alias("loyalty_tier"),
            "total_calls",
            "avg_sentiment_score",
            F.col("latest.overall_sentiment").alias("latest_call_sentiment"),
            F.col("latest.call_date").alias("latest_call_date"),
            F.col("latest.call_category").alias("latest_call_category"),
            trend(latest_score, F.col("avg_sentiment_score")).alias("sentiment_trend"),
            "negative_call_count",
            F.col("latest_negative.call_date").alias("last_negative_date"),
            F.col("latest_negative.call_category").alias("last_negative_category"),
            F.col("latest_negative.transcript").alias("last_negative_transcript"),
            "total_transactions",
            "total_spend",
            "avg_spend_per_txn",
            "last_purchase_date",
        )
    )
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CUSTOMER_INSIGHTS.fields])
