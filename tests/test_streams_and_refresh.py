"""Streaming jobs fed in parts with restarts, and incremental refresh."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from callpulse.operators import changes
from callpulse.operators.enrich import attach_customer, enrich_calls, label_calls
from callpulse.operators.insights import customer_insights
from callpulse.operators.reports import call_volume_by_month
from callpulse.plans import changes as change_jobs
from callpulse.plans.common import raw
from callpulse.sources.schemas import CALL_TRANSCRIPTS, CALL_UPDATES, CUSTOMER_UPDATES, TRANSACTIONS
from callpulse.streaming import jobs
from callpulse.streaming.jobs import RUN_ONCE, StreamTarget
from tests.helpers import rows_of


def _split(data_dir, table, folder, parts, reverse=False):
    """Write ``table`` as ``parts`` files into ``folder``, yielding after each one."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    os.makedirs(folder, exist_ok=True)
    size = -(-t.num_rows // parts)
    order = list(range(parts))
    if reverse:
        order.reverse()
    for i, p in enumerate(order):
        pq.write_table(t.slice(p * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
        yield i


def _target(workdir, name):
    return StreamTarget(os.path.join(workdir, name, "sink"), os.path.join(workdir, name, "checkpoint"))


def _run(query):
    query.awaitTermination()


def test_stream_enrich_in_parts_equals_batch(spark, odd, workdir):
    src = os.path.join(workdir, "calls")
    target = _target(workdir, "enrich")
    for _ in _split(odd, "call_transcripts", src, 3):
        _run(jobs.start_label_calls(jobs.read_stream(spark, src, CALL_TRANSCRIPTS), target, RUN_ONCE))
    # A restart with nothing new must not repeat anything.
    _run(jobs.start_label_calls(jobs.read_stream(spark, src, CALL_TRANSCRIPTS), target, RUN_ONCE))
    customers = raw(spark, odd, "customers")
    got = jobs.read_enriched(spark, target, customers)
    assert rows_of(got) == rows_of(enrich_calls(raw(spark, odd, "call_transcripts"), customers))


def test_stream_counts_and_alerts_equal_batch(spark, odd, workdir):
    src = os.path.join(workdir, "calls")
    counts_t, alerts_t = _target(workdir, "counts"), _target(workdir, "alerts")
    customers = raw(spark, odd, "customers")
    for _ in _split(odd, "call_transcripts", src, 3):
        _run(jobs.start_category_daily_counts(jobs.read_stream(spark, src, CALL_TRANSCRIPTS), counts_t, RUN_ONCE))
        _run(jobs.start_complaint_alerts(jobs.read_stream(spark, src, CALL_TRANSCRIPTS), customers, alerts_t,
                                         RUN_ONCE))
    batch = enrich_calls(raw(spark, odd, "call_transcripts"), customers)
    # Counts are over call rows: no customer join, so repeated customer ids do not multiply them.
    want_counts = label_calls(raw(spark, odd, "call_transcripts")).groupBy("call_date", "call_category").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("overall_sentiment") == "negative").alias("negative_calls"))
    assert rows_of(jobs.read_category_daily_counts(spark, counts_t)) == rows_of(want_counts)
    want_alerts = batch.where("overall_sentiment = 'negative'").select(*jobs.ALERT_COLUMNS)
    assert rows_of(jobs.read_alerts(spark, alerts_t)) == rows_of(want_alerts)


def test_stream_spend_totals_equal_batch(spark, odd, workdir):
    src = os.path.join(workdir, "tx")
    target = _target(workdir, "spend")
    for _ in _split(odd, "transactions", src, 4):
        _run(jobs.start_spend_totals(jobs.read_stream(spark, src, TRANSACTIONS), target, RUN_ONCE))
    want = (raw(spark, odd, "transactions").where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_transactions"), F.sum("amount").cast("decimal(20,2)").alias("total_spend"),
                 F.max("purchase_date").alias("last_purchase_date")))
    assert rows_of(jobs.read_spend_totals(spark, target)) == rows_of(want)


def test_change_streams_out_of_order_equal_batch(spark, odd, workdir):
    calls_src, cust_src = os.path.join(workdir, "cu"), os.path.join(workdir, "ku")
    calls_t, cust_t = _target(workdir, "calls"), _target(workdir, "customers")
    base_calls, base_customers = raw(spark, odd, "call_transcripts"), raw(spark, odd, "customers")
    for _ in _split(odd, "call_updates", calls_src, 3, reverse=True):
        _run(jobs.start_call_updates(jobs.read_stream(spark, calls_src, CALL_UPDATES), base_calls, calls_t, RUN_ONCE))
    for _ in _split(odd, "customer_updates", cust_src, 3, reverse=True):
        _run(jobs.start_customer_updates(jobs.read_stream(spark, cust_src, CUSTOMER_UPDATES), base_customers, cust_t, RUN_ONCE))
    assert rows_of(jobs.read_calls(spark, calls_t)) == rows_of(
        changes.apply_call_updates(base_calls, raw(spark, odd, "call_updates")))
    assert rows_of(jobs.read_customers(spark, cust_t)) == rows_of(
        changes.apply_customer_updates(base_customers, raw(spark, odd, "customer_updates")))


def test_apply_customer_updates_brute_force(spark, odd):
    base = [r.asDict() for r in raw(spark, odd, "customers").collect()]
    feed = {r.update_id: r.asDict() for r in raw(spark, odd, "customer_updates").collect()}
    latest = {}
    for u in feed.values():
        k = u["customer_id"]
        if k not in latest or (u["changed_at"], u["update_id"]) > (latest[k]["changed_at"], latest[k]["update_id"]):
            latest[k] = u
    want = [tuple(r.values()) for r in base if r["customer_id"] is None or r["customer_id"] not in latest]
    for k, u in latest.items():
        if u["op"] in ("insert", "update"):
            fixed = sorted([(r["age_group"] is not None, r["age_group"], r["signup_date"] is not None,
                             r["signup_date"]) for r in base if r["customer_id"] == k])
            age, signup = (fixed[0][1], fixed[0][3]) if fixed else (None, None)
            want.append((k, u["customer_name"], u["email"], age, u["region"], u["loyalty_tier"], signup))
    got = changes.apply_customer_updates(raw(spark, odd, "customers"), raw(spark, odd, "customer_updates"))
    from collections import Counter
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)


def test_refresh_reuses_stored_labels_and_labels_the_rest(spark, odd, workdir):
    calls = raw(spark, odd, "call_transcripts")
    table = change_jobs.labelled_table(spark, os.path.join(workdir, "labelled"))
    # Stored labels are replaced by markers: kept rows must carry them.
    table.replace(label_calls(calls).withColumn("overall_sentiment", F.lit("marker")).withColumn("call_category", F.lit("Marker")))
    refreshed = change_jobs.refresh_enrichment(spark, odd, table.root)
    calls_now = changes.apply_call_updates(calls, raw(spark, odd, "call_updates"))
    customers_now = changes.apply_customer_updates(raw(spark, odd, "customers"), raw(spark, odd, "customer_updates"))
    old = calls.select("call_id", "transcript").distinct().withColumn("known", F.lit(True)).toDF("i", "t", "known")
    labelled = label_calls(calls_now).join(old, F.col("call_id").eqNullSafe(F.col("i")) & F.col("transcript").eqNullSafe(F.col("t")), "left")
    expected = labelled.withColumn("overall_sentiment", F.when(F.col("known"), "marker").otherwise(F.col("overall_sentiment"))) \
        .withColumn("call_category", F.when(F.col("known"), "Marker").otherwise(F.col("call_category")))
    assert rows_of(refreshed) == rows_of(attach_customer(expected, customers_now))


def test_stream_refreshes_insights_after_each_batch(spark, odd, workdir):
    src, target = os.path.join(workdir, "calls"), _target(workdir, "insights")
    customers, transactions = raw(spark, odd, "customers"), raw(spark, odd, "transactions")

    def run():
        _run(jobs.start_refresh_insights(jobs.read_stream(spark, src, CALL_TRANSCRIPTS, arrival=True, max_files_per_trigger=1),
                                         customers, transactions, target, RUN_ONCE))
    for part in _split(odd, "call_transcripts", src, 4):
        if part != 1:
            run()
    # A restart that repeats the last batch, as after a stop before its end was recorded.
    last = max(os.listdir(f"{target.checkpoint}/commits"), key=lambda name: int(name) if name.isdigit() else -1)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{target.checkpoint}/commits/{name}"):
            os.remove(f"{target.checkpoint}/commits/{name}")
    run()
    expected = customer_insights(enrich_calls(raw(spark, odd, "call_transcripts"), customers), transactions)
    assert rows_of(jobs.read_insights(spark, target)) == rows_of(expected)
    fresh = jobs.read_freshness(spark, target).collect()
    assert sum(r["calls"] for r in fresh) == raw(spark, odd, "call_transcripts").count()
    assert all(0 <= r["delay_seconds"] and r["in_time"] == (r["delay_seconds"] <= 60) for r in fresh)


def test_call_volume_counts_repeats(spark, odd):
    got = {r.month: r for r in call_volume_by_month(raw(spark, odd, "call_transcripts")).collect()}
    assert sum(r.call_rows for r in got.values()) == raw(spark, odd, "call_transcripts").count()


def test_refreshed_labels_are_kept_by_the_next_run(spark, odd, workdir):
    root = os.path.join(workdir, "labels")
    first = change_jobs.refresh_stored_labels(spark, odd, root)
    again = change_jobs.refresh_stored_labels(spark, odd, root)
    assert first.where("relabelled").count() > 0 and again.where("relabelled").count() == 0
    assert rows_of(first.drop("relabelled")) == rows_of(again.drop("relabelled"))
    calls = change_jobs.apply_call_updates(spark, odd)
    assert first.count() == calls.select("call_id", "transcript").distinct().count()
