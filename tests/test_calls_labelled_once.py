"""Jobs over labelled calls read each of them once. All calls and reviews here are made up."""

import pytest
from pyspark.sql import functions as F

from callpulse.operators import enrich
from callpulse.operators.checks import accepted_values
from callpulse.operators.enrich import label_calls
from callpulse.operators.journeys import spend_around_calls
from callpulse.operators.reports import label_drift_by_month
from callpulse.operators.reviews import enrichment_accuracy
from callpulse.operators.topics import discover_topics
from callpulse.plans import text


@pytest.fixture()
def counted(spark):
    """Lets a test count how often the values of a column are worked out."""
    seen = spark.sparkContext.accumulator(0)

    def look(value):
        seen.add(1)
        return value
    return (lambda df, column: df.withColumn(column, F.udf(look, "string").asNondeterministic()(column))), seen


def labelled(spark):
    said = ["My kettle leaks water again.", "The parcel went to another street.", "The parcel went to another street."]
    rows = [(k, f"Agent: Hello.\nCustomer: {said[k % 3]}\nCustomer: Goodbye now.", ["negative", "positive"][k % 2],
             ["Product Issue", "Shipping or Tracking"][k % 3 > 0]) for k in range(30)]
    return spark.createDataFrame(rows, "call_id long, transcript string, overall_sentiment string, call_category string")


def test_values_of_several_columns_are_checked_in_one_reading(spark, counted):
    watch, seen = counted
    calls = watch(labelled(spark), "call_category")
    bad = accepted_values(calls, {"call_category": ["Product Issue", "Other"], "overall_sentiment": ["positive", "negative"]})
    assert [tuple(r) for r in bad.collect()] == [("call_category", "Shipping or Tracking", 20)]
    assert seen.value == 30


def test_accuracy_reads_calls_once(spark, counted):
    watch, seen = counted
    reviews = spark.createDataFrame([(1, 0, 7, None, " Negative", "product issue"), (2, 0, 8, None, "positive", None),
                                     (3, 99, 7, None, "negative", "Product Issue")],
                                    "review_id long, call_id long, reviewer_id long, reviewed_at timestamp, sentiment string, category string")
    found = enrichment_accuracy(watch(labelled(spark), "call_category"), reviews).collect()
    assert sorted(map(tuple, found)) == [("category", "product issue", 1, 1, 1.0), ("sentiment", "negative", 1, 1, 1.0),
                                         ("sentiment", "positive", 1, 0, 0.0)]
    assert seen.value == 30


def test_topics_read_what_callers_say_once(spark, counted):
    watch, seen = counted
    said = watch(labelled(spark).select(F.regexp_replace(F.lower("transcript"), "(?m)^[a-z]+: ", "").alias("text")), "text")
    assert {r.calls for r in discover_topics(said, "text", most_share=0.9).collect()} == {10, 20}
    assert seen.value == 30


def test_summaries_label_calls_once(spark, counted, monkeypatch):
    watch, seen = counted
    monkeypatch.setattr(text, "enriched_calls", lambda *_: watch(labelled(spark), "call_category"))
    found = {r.call_category: r for r in text.summarize_calls_by_category(spark, "").collect()}
    assert {name: r.total_calls for name, r in found.items()} == {"Product Issue": 10, "Shipping or Tracking": 20}
    assert found["Product Issue"].key_sentences == ["My kettle leaks water again."]
    assert seen.value == 30


def relabelled(watch, calls):
    """Calls whose labels come from their transcripts, which are watched."""
    return label_calls(watch(calls.withColumns({"call_date": F.lit("2024-05-09").cast("date"), "customer_id": F.col("call_id") % 5}),
                             "transcript"))


def test_label_drift_labels_calls_once(spark, counted):
    watch, seen = counted
    found = label_drift_by_month(relabelled(watch, labelled(spark))).collect()
    assert {(r.label, r.calls, r.share) for r in found if r.label_field == "category"} == \
        {("Product Issue", 10, 10 / 30), ("Shipping or Tracking", 20, 20 / 30)}
    assert sum(r.calls for r in found if r.label_field == "sentiment") == 30
    assert seen.value == 30


def test_spend_around_calls_labels_calls_once(spark, counted):
    watch, seen = counted
    bought = spark.sql("SELECT 2L customer_id, DATE'2024-05-01' purchase_date, CAST(3.5 AS DECIMAL(10,2)) amount")
    found = spend_around_calls(relabelled(watch, labelled(spark)), bought).collect()
    assert sorted(float(r.spend_before) for r in found) == [0.0] * 24 + [3.5] * 6
    assert seen.value == 30


def test_tasks_that_label_calls_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(enrich, "ROWS_PER_TASK", 50)
    cores = spark.sparkContext.defaultParallelism
    spread = enrich.spread_for_cpu(spark.range(0, 100 * cores, numPartitions=cores))
    sizes = [len(rows) for rows in spread.rdd.glom().collect()]
    assert len(sizes) == 2 * cores and sum(sizes) == 100 * cores and max(sizes) < 100
