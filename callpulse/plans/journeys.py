"""Jobs about what happens around a call.

* ``repeat_contact_rate``: how often customers call again about the same kind of issue.
* ``spend_around_calls``: spend in the 90 days before and after each call; also stores the means per
  sentiment.
* ``match_calls_to_purchases``: the purchase each call is about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callpulse.operators import journeys
from callpulse.operators.enrich import label_calls
from callpulse.operators.products import attach_product
from callpulse.plans.common import raw, raw_calls
from callpulse.session import new_work_path
from callpulse.sources.tables import store_table


def repeat_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.repeat_contact_rate(label_calls(raw_calls(spark, data_dir)))


def spend_around_calls(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """The calls with the spend around them; their means per sentiment are written to ``summary_path``."""
    around = store_table(journeys.spend_around_calls(label_calls(raw_calls(spark, data_dir)),
                                                     raw(spark, data_dir, "transactions")),
                         new_work_path(spark, "spend_around_calls"))
    store_table(journeys.mean_spend_by_sentiment(around), summary_path or new_work_path(spark, "spend_by_sentiment"))
    return around


def match_calls_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = raw_calls(spark, data_dir).select("call_id", "customer_id", "call_date", "transcript").distinct()
    named = attach_product(calls, raw(spark, data_dir, "products"))
    return journeys.match_purchases(named, raw(spark, data_dir, "transactions"))
