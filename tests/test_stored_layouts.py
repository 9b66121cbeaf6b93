"""Tables stored as folders of part files, over-long records, and metrics across both tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callpulse.operators.checks import multiset_difference
from callpulse.operators.metrics import call_metrics, evaluate_metrics
from callpulse.operators.rollup import read_rollup
from callpulse.plans import metrics, streams
from callpulse.plans.common import enriched_calls
from callpulse.sources.tables import load_table
from callpulse.streaming.sinks import replace_rows
from tests.helpers import rows_of


@pytest.mark.parametrize("job", [streams.stream_spend_totals, streams.stream_apply_call_updates])
def test_streams_read_folders_like_files(spark, sf001, workdir, job):
    for table in ("transactions", "call_updates", "call_transcripts", "customers"):
        load_table(spark, sf001, table).repartition(3).write.parquet(f"{workdir}/{table}.parquet")
    one, many = job(spark, sf001), job(spark, workdir)
    assert one.count() == many.count() > 0 and one.exceptAll(many).isEmpty()


def test_metric_filters_and_mixed_dimensions(spark):
    # Made-up calls and customers; customer 3 has no billing call, the last call no customer.
    calls = spark.createDataFrame(
        [(1, 1, "Billing", "negative"), (2, 1, "Other", "positive"), (3, 2, "Billing", "positive"),
         (4, 3, "Other", "negative"), (5, None, "Billing", "negative")],
        "call_id long, customer_id long, call_category string, overall_sentiment string")
    customers = spark.createDataFrame(
        [(1, 1, "declining", "10", 2), (2, 0, "stable", "20", 3), (3, 1, "stable", "30", 4)],
        "customer_id long, negative_call_count long, sentiment_trend string, total_spend string, total_transactions long") \
        .withColumn("total_spend", F.col("total_spend").cast("decimal(10,2)"))
    billing = F.col("call_category") == "Billing"
    assert evaluate_metrics(calls, customers, ["total_customers"], where=billing).first()[0] == 2
    stable = F.col("sentiment_trend") == "stable"
    assert evaluate_metrics(calls, customers, ["total_calls"], where=stable, where_on="customers").first()[0] == 2
    only = evaluate_metrics(calls, customers, ["avg_total_spend"], by=["call_category"])
    assert only.columns == ["call_category", "avg_total_spend"]
    mixed = evaluate_metrics(calls, customers, ["total_calls"], by=["call_category", "sentiment_trend"])
    assert {tuple(row) for row in mixed.collect()} == {
        ("Billing", "declining", 1), ("Other", "declining", 1), ("Billing", "stable", 1), ("Other", "stable", 1),
        ("Billing", None, 1)}


def test_counts_of_groups_without_customers_are_zero(spark):
    # Made-up calls: the only billing call has no customer.
    calls = spark.createDataFrame([(1, None, "Billing", "negative"), (2, 1, "Other", "positive")],
                                  "call_id long, customer_id long, call_category string, overall_sentiment string")
    customers = spark.createDataFrame([(1, "stable", 0)], "customer_id long, sentiment_trend string, negative_call_count long") \
        .selectExpr("*", "CAST(5 AS DECIMAL(10,2)) AS total_spend", "2L AS total_transactions")
    for by, key in (("call_category", "Billing"), ("sentiment_trend", None)):
        found = evaluate_metrics(calls, customers, ["total_calls", "total_customers"], by=[by]).where(F.col(by).eqNullSafe(key))
        assert [tuple(r) for r in found.collect()] == [(key, 1, 0)]


def test_equal_tables_have_no_differing_rows_and_unequal_ones_few(spark):
    a = spark.createDataFrame([(1, None, "x"), (None, 1, "x"), (2, 2, None), (2, 2, None)], "a long, b long, c string")
    b = spark.createDataFrame([(None, 1, "x"), (None, 1, "x"), (2, 2, None), (3, 3, "y")], a.schema)
    assert multiset_difference(a, a.repartition(3)).isEmpty() and multiset_difference(a.limit(0), a.limit(0)).isEmpty()
    assert rows_of(multiset_difference(a, b)) == {("only_a", 1, 1, None, "x"): 1, ("only_b", 1, None, 1, "x"): 1,
                                                  ("only_a", 1, 2, 2, None): 1, ("only_b", 1, 3, 3, "y"): 1}


def test_rollup_answers_groupings_like_the_calls(spark, odd):
    rollup = metrics.build_metrics_rollup(spark, odd)
    enriched = enriched_calls(spark, odd)
    for by in ([], ["region"], ["loyalty_tier", "call_category"]):
        assert rows_of(read_rollup(rollup, by)) == rows_of(call_metrics(enriched, by))
    with pytest.raises(KeyError):
        read_rollup(rollup, ["transcript"])
