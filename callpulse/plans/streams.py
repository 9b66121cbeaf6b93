"""Streaming jobs run as catch-up runs over the raw tables.

Each function starts its stream over ``<data_dir>/<table>.parquet`` with a fresh
sink and checkpoint in the work folder, processes everything available, stops,
and returns the job's result read as a batch DataFrame. A scheduler keeping the
tables fresh calls the ``callpulse.streaming.jobs.start_*`` functions directly
with the one-minute trigger and a fixed target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callpulse.plans.common import raw
from callpulse.session import new_work_path
from callpulse.sources.tables import table_path
from callpulse.streaming import jobs
from callpulse.streaming.jobs import RUN_ONCE, SOURCE_SCHEMAS, StreamTarget


def _target(spark: SparkSession, name: str) -> StreamTarget:
    return StreamTarget(new_work_path(spark, f"{name}-sink"), new_work_path(spark, f"{name}-checkpoint"))


def _source(spark: SparkSession, data_dir: str, table: str, arrival: bool = False) -> DataFrame:
    """The table, a folder of part files or a single file, read as a stream of arriving files.

    A plain path must be a folder, so the table is named by a pattern that matches it alone.
    """
    return jobs.read_stream(spark, table_path(data_dir, f"{{{table}}}"), SOURCE_SCHEMAS[table], arrival=arrival)


def _finish(query) -> None:
    query.awaitTermination()


def stream_enrich_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream_enrich_calls")
    _finish(jobs.start_label_calls(_source(spark, data_dir, "call_transcripts"), target, RUN_ONCE))
    return jobs.read_enriched(spark, target, raw(spark, data_dir, "customers"))


def stream_complaint_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream_complaint_alerts")
    _finish(jobs.start_complaint_alerts(_source(spark, data_dir, "call_transcripts"),
                                        raw(spark, data_dir, "customers"), target, RUN_ONCE))
    return jobs.read_alerts(spark, target)


def stream_category_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream_category_daily_counts")
    _finish(jobs.start_category_daily_counts(_source(spark, data_dir, "call_transcripts"),
                                             target, RUN_ONCE))
    return jobs.read_category_daily_counts(spark, target)


def stream_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream_spend_totals")
    _finish(jobs.start_spend_totals(_source(spark, data_dir, "transactions"), target, RUN_ONCE))
    return jobs.read_spend_totals(spark, target)


def stream_apply_call_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream_apply_call_updates")
    _finish(jobs.start_call_updates(_source(spark, data_dir, "call_updates"),
                                    raw(spark, data_dir, "call_transcripts"), target, RUN_ONCE))
    return jobs.read_calls(spark, target)


def stream_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream_customer_updates")
    _finish(jobs.start_customer_updates(_source(spark, data_dir, "customer_updates"),
                                        raw(spark, data_dir, "customers"), target, RUN_ONCE))
    return jobs.read_customers(spark, target)


def stream_refresh_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream_refresh_insights")
    _finish(jobs.start_refresh_insights(_source(spark, data_dir, "call_transcripts", arrival=True),
                                        raw(spark, data_dir, "customers"), raw(spark, data_dir, "transactions"),
                                        target, RUN_ONCE))
    return jobs.read_insights(spark, target)
