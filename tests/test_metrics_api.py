"""Named metrics through synonyms, at each grain, against the dedicated jobs."""

import pytest
from pyspark.sql import functions as F

from callpulse.functions.labels import first_label
from callpulse.operators import metrics as m
from callpulse.plans.common import enriched_calls, raw
from callpulse.operators.insights import customer_insights
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def tables(spark, odd):
    enriched = enriched_calls(spark, odd).cache()
    return enriched, customer_insights(enriched, raw(spark, odd, "transactions")).cache()


def test_synonyms_resolve_and_ambiguity_is_an_error():
    assert m.resolve("Topic") == "call_category" and m.resolve("complaints") == "negative_call_count"
    with pytest.raises(KeyError):
        m.resolve("customer")
    with pytest.raises(KeyError):
        m.resolve("no such thing")


def test_call_metrics_by_call_dimension(tables):
    enriched, insights = tables
    got = m.evaluate_metrics(enriched, insights, ["call count", "mean sentiment"], ["category"])
    want = m.call_metrics(enriched, ["call_category"], ["total_calls", "avg_sentiment"])
    assert rows_of(got) == rows_of(want)


def test_customer_metrics_by_call_dimension_count_customers_once(tables):
    enriched, insights = tables
    got = m.evaluate_metrics(enriched, insights, ["total_calls", "average spend"], ["call_category"])
    want = m.metrics_across_grain(enriched, insights, ["call_category"], ["total_calls"], ["avg_total_spend"])
    assert rows_of(got) == rows_of(want)


def test_ungrouped_and_filtered(tables):
    enriched, insights = tables
    all8 = m.CALL_METRICS + m.CUSTOMER_METRICS
    assert rows_of(m.evaluate_metrics(enriched, insights, all8)) == rows_of(m.metrics_over_both(enriched, insights))
    got = m.evaluate_metrics(enriched, insights, ["total_customers"], ["trend"],
                             where=F.col("negative_call_count") > 0, where_on="customers")
    want = insights.where("negative_call_count > 0").groupBy("sentiment_trend").agg(
        F.count("customer_id").alias("total_customers"))
    assert rows_of(got) == rows_of(want)


def test_call_metric_by_customer_dimension(tables):
    enriched, insights = tables
    got = {r.sentiment_trend: r.total_calls
           for r in m.evaluate_metrics(enriched, insights, ["total_calls"], ["trend"]).collect()}
    assert sum(got.values()) == enriched.where("call_id is not null").count()


def test_first_label_of_json_results(spark):
    # Made-up model outputs for the test.
    df = spark.createDataFrame([('{"labels": ["Billing or Refund", "Cancellation"]}',), ("{}",), ("not json",)],
                               "r string")
    assert [r.x for r in df.select(first_label(F.col("r")).alias("x")).collect()] == ["Billing or Refund", None, None]
