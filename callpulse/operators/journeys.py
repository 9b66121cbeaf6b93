"""What happens around a call: repeat calls, spend before and after it, and the purchase it is about.

Calls and purchases are first reduced to one row per customer and day. The windows over days then
sort at most one row per day of a customer, however many calls or purchases an account has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions.text import tokens
from callpulse.session import new_work_path
from callpulse.sources.tables import store_table


def _day(date: str) -> Column:
    return F.unix_date(F.col(date))


def distinct_labelled(labelled: DataFrame) -> DataFrame:
    """Labelled calls without repeated rows. Transcripts are compared by their SHA-256, so that no
    text is shuffled."""
    return (labelled.select("call_id", "customer_id", "call_date", "overall_sentiment", "call_category",
                            F.sha2("transcript", 256).alias("_text")).distinct().drop("_text"))


def repeat_contact_rate(labelled: DataFrame, days: int = 30) -> DataFrame:
    """Per category, the calls after which the customer calls again about it within ``days``.

    On one day every call but those with the greatest id has a later one. Those count as repeated
    if a following day holds a call with another id.
    """
    known = distinct_labelled(labelled).dropna(subset=["call_id", "customer_id", "call_date", "call_category"])
    by_call = known.groupBy("customer_id", "call_category", "call_date", "call_id").agg(F.count("*").alias("n"))
    by_day = by_call.groupBy("customer_id", "call_category", "call_date").agg(
        F.sum("n").alias("calls"), F.min("call_id").alias("first_id"), F.max(F.struct("call_id", "n")).alias("last"))
    after = Window.partitionBy("customer_id", "call_category").orderBy(_day("call_date")).rangeBetween(1, days)
    last_id = F.col("last.call_id")
    followed = (F.min("first_id").over(after) != last_id) | (F.max("last.call_id").over(after) != last_id)
    return (by_day.withColumn("open", F.when(F.coalesce(followed, F.lit(False)), 0).otherwise(F.col("last.n")))
            .groupBy("call_category").agg(F.sum("calls").alias("total_calls"),
                                          F.sum(F.col("calls") - F.col("open")).alias("repeated_calls"))
            .withColumn("repeat_rate", F.col("repeated_calls") / F.col("total_calls")))


def spend_around_calls(labelled: DataFrame, transactions: DataFrame, days: int = 90) -> DataFrame:
    """Each distinct call with its customer's purchases and spend in the ``days`` before and after it.

    ``after_complete`` tells whether the purchases reach to the end of the days after the call.
    """
    # Stored, as the calls are read for their days and again for the result: labelling them is the costly part.
    calls = store_table(distinct_labelled(labelled).dropna(subset=["customer_id", "call_date"]),
                        new_work_path(labelled.sparkSession, "distinct_calls"))
    bought = (transactions.dropna(subset=["customer_id", "purchase_date"])
              .groupBy("customer_id", F.col("purchase_date").alias("call_date"))
              .agg(F.count("*").alias("purchases"), F.sum("amount").alias("spend")))
    called = calls.select("customer_id", "call_date", F.lit(True).alias("called")).distinct()
    by_day = bought.unionByName(called, allowMissingColumns=True).groupBy("customer_id", "call_date").agg(
        F.max("called").alias("called"), F.sum("purchases").alias("purchases"), F.sum("spend").alias("spend"))
    order = Window.partitionBy("customer_id").orderBy(_day("call_date"))
    sides = {"before": order.rangeBetween(-days, -1), "after": order.rangeBetween(1, days)}
    sums = {f"{what}_{side}": F.coalesce(F.sum(what).over(frame), F.lit(0)).cast(kind)
            for side, frame in sides.items() for what, kind in (("purchases", "long"), ("spend", "decimal(20,2)"))}
    around = by_day.withColumns(sums).filter("called").select("customer_id", "call_date", *sums)
    last = transactions.select(F.max("purchase_date")).scalar()
    return calls.join(around, ["customer_id", "call_date"]).select(
        "call_id", "customer_id", "call_date", "overall_sentiment", "call_category", *sums,
        F.coalesce(F.date_add("call_date", days) <= last, F.lit(False)).alias("after_complete"))


def mean_spend_by_sentiment(around: DataFrame) -> DataFrame:
    """Mean spend before and after calls of each sentiment, over calls whose days are complete."""
    return around.filter("after_complete").groupBy("overall_sentiment").agg(
        F.count("*").alias("calls"), F.avg("spend_before").alias("mean_spend_before"),
        F.avg("spend_after").alias("mean_spend_after"))


def match_purchases(calls: DataFrame, transactions: DataFrame) -> DataFrame:
    """Calls (``call_id``, ``customer_id``, ``call_date``, ``product_name``) with the customer's latest
    purchase of that product up to the day of the call. Product names match by their words."""
    words = F.array_join(tokens(F.col("product_name")), " ")
    keys = ["customer_id", "product", "call_date"]
    calls = calls.select("call_id", "customer_id", "call_date", "product_name", words.alias("product"))
    bought = (transactions.select("customer_id", words.alias("product"), F.col("purchase_date").alias("call_date"),
                                  "transaction_id").dropna(subset=keys)
              .groupBy(*keys).agg(F.max("transaction_id").alias("transaction_id"))
              .withColumn("purchase", F.struct(F.col("call_date").alias("purchase_date"), "transaction_id")))
    called = calls.select(*keys, F.lit(True).alias("called")).dropna(subset=keys).distinct()
    by_day = bought.drop("transaction_id").unionByName(called, allowMissingColumns=True).groupBy(*keys).agg(
        F.max("called").alias("called"), F.max("purchase").alias("purchase"))
    so_far = Window.partitionBy("customer_id", "product").orderBy("call_date") \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = by_day.withColumn("purchase", F.max("purchase").over(so_far)).filter("called").drop("called")
    return calls.join(latest, keys, "left").select(
        "call_id", "customer_id", "call_date", "product_name", "purchase.transaction_id", "purchase.purchase_date",
        F.datediff("call_date", "purchase.purchase_date").cast("long").alias("days_since_purchase"))
