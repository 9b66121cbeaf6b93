"""Structured Streaming jobs.

Every job reads a folder of arriving Parquet files (optionally narrowed by a file
name glob), checkpoints its progress, and writes either to an append-only file
sink (exactly-once, for row streams) or merges each batch into a stored table
(:mod:`callpulse.streaming.sinks`; for running aggregates, change feeds and insights).
Restarting a job with the same checkpoint resumes where it stopped, with no row
lost or repeated. No watermark is set: calls and purchases with old dates are
valid input and must still update their day or customer.

The default trigger runs a micro-batch every minute, the freshness target of the
enrichment. ``run_once`` processes everything available and stops, which is how
a scheduled catch-up run (and a test) drives the same job.

``start_*`` functions return the running query; ``read_*`` functions read a job's
result as a batch DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callpulse.operators.changes import CALL_PAYLOAD, CHANGE, CUSTOMER_PAYLOAD, merge_changes, without_deleted
from callpulse.operators.enrich import Labeller, attach_customer, label_calls, spread_for_cpu
from callpulse.operators.insights import COUNTS, insights_of, merge_sums, spend_metrics, sum_calls, with_profiles
from callpulse.session import new_work_path
from callpulse.sources.buckets import BucketedTable
from callpulse.sources.schemas import (CALL_SUMS, CALL_TRANSCRIPTS, CALL_UPDATES, CUSTOMER_INSIGHTS, CUSTOMER_UPDATES,
                                       CUSTOMERS, TRANSACTIONS)
from callpulse.sources.tables import store_table
from callpulse.streaming import sinks

EVERY_MINUTE = {"processingTime": "1 minute"}
RUN_ONCE = {"availableNow": True}


@dataclass(frozen=True)
class StreamTarget:
    """Where a streaming job keeps its output and its checkpoint."""

    sink: str
    checkpoint: str


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                file_glob: str | None = None, max_files_per_trigger: int | None = None,
                arrival: bool = False) -> DataFrame:
    """A folder of arriving files as a stream; ``arrival`` adds ``arrived_at``, the time of a row's file."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    when = [F.col("_metadata.file_modification_time").alias("arrived_at")] if arrival else []
    return stream.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *when)


# Labelled calls -----------------------------------------------------------------

def start_label_calls(calls: DataFrame, target: StreamTarget, trigger: dict | None = None,
                      labeller: Labeller | None = None) -> StreamingQuery:
    """Label arriving calls and append them to the sink.

    Only the call and its labels are stored; the customer profile is joined when
    the table is read, so later profile changes show on old calls without
    relabelling anything.
    """
    return (label_calls(spread_for_cpu(calls), labeller).writeStream.format("parquet")
            .option("checkpointLocation", target.checkpoint)
            .trigger(**(trigger or EVERY_MINUTE)).start(target.sink))


def read_enriched(spark: SparkSession, target: StreamTarget, customers: DataFrame) -> DataFrame:
    return attach_customer(spark.read.parquet(target.sink), customers)


# Complaint alerts ----------------------------------------------------------------

ALERT_COLUMNS = ["call_id", "customer_id", "call_date", "customer_name", "loyalty_tier", "call_category"]


def start_complaint_alerts(calls: DataFrame, customers: DataFrame, target: StreamTarget,
                           trigger: dict | None = None) -> StreamingQuery:
    """One alert per arriving negative call, with the caller's name and tier.

    A stream-static left join attaches the profile; the file sink's commit log
    delivers each alert exactly once across restarts.
    """
    negative = label_calls(spread_for_cpu(calls)).where(F.col("overall_sentiment") == "negative")
    alerts = attach_customer(negative, customers).select(*ALERT_COLUMNS)
    return (alerts.writeStream.format("parquet").option("checkpointLocation", target.checkpoint)
            .trigger(**(trigger or EVERY_MINUTE)).start(target.sink))


def read_alerts(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return spark.read.parquet(target.sink).select(*ALERT_COLUMNS)


# Running aggregates --------------------------------------------------------------

CATEGORY_DAY_SCHEMA = T.StructType([
    T.StructField("call_date", T.DateType()), T.StructField("call_category", T.StringType()),
    T.StructField("calls", T.LongType()), T.StructField("negative_calls", T.LongType()),
])

SPEND_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("total_transactions", T.LongType()),
    T.StructField("total_spend", T.DecimalType(20, 2)), T.StructField("last_purchase_date", T.DateType()),
])


#: Buckets of small tables: one row per day and category.
FEW_BUCKETS = 4


def category_counts_table(target: StreamTarget) -> BucketedTable:
    return BucketedTable(target.sink, ("call_date", "call_category"), CATEGORY_DAY_SCHEMA, FEW_BUCKETS)


def spend_table(target: StreamTarget) -> BucketedTable:
    return BucketedTable(target.sink, ("customer_id",), SPEND_SCHEMA)


def _start_merging(rows: DataFrame, table: BucketedTable, merge, target: StreamTarget, trigger: dict | None,
                   mode: str = "update") -> StreamingQuery:
    return (rows.writeStream.outputMode(mode).foreachBatch(sinks.table_writer(table, merge))
            .option("checkpointLocation", target.checkpoint)
            .trigger(**(trigger or EVERY_MINUTE)).start())


def start_category_daily_counts(calls: DataFrame, target: StreamTarget,
                                trigger: dict | None = None) -> StreamingQuery:
    """Running calls and complaints per call day and category."""
    counts = (label_calls(spread_for_cpu(calls)).groupBy("call_date", "call_category")
              .agg(F.count(F.lit(1)).alias("calls"),
                   F.count_if(F.col("overall_sentiment") == "negative").alias("negative_calls")))
    table = category_counts_table(target)
    return _start_merging(counts, table, sinks.replace_rows(table.keys), target, trigger)


def read_category_daily_counts(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return category_counts_table(target).read(spark)


def start_spend_totals(transactions: DataFrame, target: StreamTarget,
                       trigger: dict | None = None) -> StreamingQuery:
    """Running purchase count, spend and last purchase date per customer."""
    totals = (transactions.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("total_transactions"),
                   F.sum("amount").cast("decimal(20,2)").alias("total_spend"),
                   F.max("purchase_date").alias("last_purchase_date")))
    table = spend_table(target)
    return _start_merging(totals, table, sinks.replace_rows(table.keys), target, trigger)


def read_spend_totals(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return spend_table(target).read(spark)


# Change feeds --------------------------------------------------------------------

def _changing_table(target: StreamTarget, key: str, table: T.StructType) -> BucketedTable:
    """A copy of a raw table that also holds the change each row comes from."""
    change = [f for f in CALL_UPDATES.fields if f.name in CHANGE]
    return BucketedTable(target.sink, (key,), T.StructType([*table.fields, *change]))


def _start_changes(updates: DataFrame, base: DataFrame, table: BucketedTable, merge, target: StreamTarget,
                   trigger: dict | None) -> StreamingQuery:
    """Merge arriving changes into the stored table, which starts as ``base``.

    For each key the change with the greatest ``(changed_at, update_id)`` decides, so redelivered and
    superseded changes never win, whatever order they arrive in.
    """
    if table.latest(base.sparkSession) is None:
        table.replace(base.withColumns({f.name: F.lit(None).cast(f.dataType) for f in table.schema.fields
                                        if f.name in CHANGE}), sinks.BASE_VERSION)
    return _start_merging(updates, table, merge, target, trigger, "append")


def calls_table(target: StreamTarget) -> BucketedTable:
    return _changing_table(target, "call_id", CALL_TRANSCRIPTS)


def start_call_updates(updates: DataFrame, base_calls: DataFrame, target: StreamTarget,
                       trigger: dict | None = None) -> StreamingQuery:
    return _start_changes(updates, base_calls, calls_table(target), merge_changes("call_id", CALL_PAYLOAD), target, trigger)


def read_calls(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The call table with every applied change."""
    return without_deleted(calls_table(target).read(spark))


def customers_table(target: StreamTarget) -> BucketedTable:
    return _changing_table(target, "customer_id", CUSTOMERS)


def start_customer_updates(updates: DataFrame, base_customers: DataFrame, target: StreamTarget,
                           trigger: dict | None = None) -> StreamingQuery:
    merge = merge_changes("customer_id", CUSTOMER_PAYLOAD, ("age_group", "signup_date"))
    return _start_changes(updates, base_customers, customers_table(target), merge, target, trigger)


def read_customers(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The customer table with every applied change."""
    return without_deleted(customers_table(target).read(spark))


# Customer insights ---------------------------------------------------------------

#: Seconds within which an arrived call should show in the insights.
FRESHNESS_TARGET = 60


def _sums_table(target: StreamTarget) -> BucketedTable:
    return BucketedTable(f"{target.sink}/call_sums", ("customer_id",), CALL_SUMS)


def insights_table(target: StreamTarget) -> BucketedTable:
    return BucketedTable(f"{target.sink}/insights", ("customer_id",), CUSTOMER_INSIGHTS)


def start_refresh_insights(calls: DataFrame, customers: DataFrame, transactions: DataFrame, target: StreamTarget,
                           trigger: dict | None = None, labeller: Labeller | None = None) -> StreamingQuery:
    """Keep the customer insights fresh from arriving calls (read with ``arrival``).

    Each batch is labelled once and stored. Its calls are summed per customer and merged into the sums
    of all calls before it; then the insights of the buckets that changed are published. So a refresh
    costs work by the customers who called, not by the calls so far. Purchases are summed when the
    stream starts.
    """
    spark = calls.sparkSession
    spend = store_table(spend_metrics(transactions), new_work_path(spark, "spend"))
    sums, insights, made = _sums_table(target), insights_table(target), {"sums": [], "insights": []}

    def write(batch: DataFrame, batch_id: int) -> None:
        version = sinks.batch_version(batch_id)
        labelled = store_table(label_calls(spread_for_cpu(batch), labeller), f"{target.sink}/calls/batch_id={batch_id}", "overwrite")
        made["sums"].append(sums.update(sum_calls(labelled), merge_sums, version))
        changed = with_profiles(sums.written(spark, version), customers, COUNTS)
        made["insights"].append(insights.update(sums.written(spark, version).select("customer_id"),
                                                lambda old, ids: insights_of(changed, spend), version))
        (batch.agg(F.count(F.lit(1)).alias("calls"), F.min("arrived_at").alias("first_arrival"))
         .withColumn("published_at", F.current_timestamp())
         .withColumn("delay_seconds", F.unix_timestamp("published_at") - F.unix_timestamp("first_arrival"))
         .withColumn("in_time", F.col("delay_seconds") <= FRESHNESS_TARGET)
         .write.mode("overwrite").parquet(f"{target.sink}/freshness/batch_id={batch_id}"))
        made["sums"], made["insights"] = sums.retire(spark, made["sums"]), insights.retire(spark, made["insights"])
    return (calls.writeStream.foreachBatch(write).option("checkpointLocation", target.checkpoint)
            .trigger(**(trigger or EVERY_MINUTE)).start())


def read_insights(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return insights_table(target).read(spark)


def read_freshness(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """For each batch: its calls, when the first of them arrived, and how long it took until the insights showed them."""
    return spark.read.parquet(f"{target.sink}/freshness")


SOURCE_SCHEMAS = {
    "call_transcripts": CALL_TRANSCRIPTS,
    "transactions": TRANSACTIONS,
    "call_updates": CALL_UPDATES,
    "customer_updates": CUSTOMER_UPDATES,
}
