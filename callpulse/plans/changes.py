"""Change feeds and refreshes of the derived tables.

* ``apply_call_updates`` / ``apply_customer_updates``: the current call and
  customer tables after their change feeds.
* ``refresh_enrichment``: the enriched table after those changes. The labelled calls
  are stored in buckets by call; the buckets of changed calls are written to a new
  location, with only new or edited transcripts labelled, and the others stay.
* ``refresh_insights``: the customer insights recomputed in full from the refreshed
  enrichment and published atomically as a new table version.
* ``refresh_stored_labels``: a standing table of call labels brought up to date.
* ``insights_change_report``: which customers' insight rows the refresh added,
  removed or changed, and which columns changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callpulse.operators import changes, refresh
from callpulse.operators.enrich import attach_customer, spread_for_cpu
from callpulse.operators.insights import customer_insights
from callpulse.plans.common import labelled_calls, raw, raw_calls
from callpulse.session import new_work_path
from callpulse.sources import versioned
from callpulse.sources.buckets import BucketedTable
from callpulse.sources.schemas import LABELLED_CALLS
from callpulse.sources.tables import store_table

#: Version of the labeller; labels stored under another one are made anew.
LABELLER_VERSION = 3
LABELLED_BUCKETS = 64


def apply_call_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.apply_call_updates(raw(spark, data_dir, "call_transcripts"),
                                      raw(spark, data_dir, "call_updates"))


def apply_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.apply_customer_updates(raw(spark, data_dir, "customers"),
                                          raw(spark, data_dir, "customer_updates"))


def labelled_table(spark: SparkSession, root: str | None = None) -> BucketedTable:
    """The stored table of labelled calls at ``root``."""
    return BucketedTable(root or new_work_path(spark, "labelled_calls"), ("call_id",), LABELLED_CALLS, LABELLED_BUCKETS)


def refresh_labelled_calls(spark: SparkSession, data_dir: str, table: BucketedTable) -> None:
    """Publish the labelled calls after the call change feed as the next version of ``table``.

    The first version is built from the raw calls.
    """
    if table.latest(spark) is None:
        table.replace(labelled_calls(spark, data_dir))
    latest = changes.latest_changes(raw(spark, data_dir, "call_updates"), "call_id", changes.CALL_PAYLOAD)
    latest = store_table(latest, new_work_path(spark, "latest_call_changes"))
    table.update(spread_for_cpu(latest), refresh.merge_labelled())


def refresh_enrichment(spark: SparkSession, data_dir: str, labels_root: str | None = None) -> DataFrame:
    table = labelled_table(spark, labels_root)
    refresh_labelled_calls(spark, data_dir, table)
    return attach_customer(table.read(spark), apply_customer_updates(spark, data_dir))


def publish_insights(calls: DataFrame, spark: SparkSession, data_dir: str, table_root: str | None = None,
                     customers: DataFrame | None = None) -> DataFrame:
    """Recompute customer insights in full and publish them as a new version of the
    table at ``table_root``; returns a scan of the published version. ``calls`` are
    enriched, or only labelled when ``customers`` is given."""
    root = table_root or new_work_path(spark, "customer_insights_table")
    versioned.publish(customer_insights(calls, raw(spark, data_dir, "transactions"), customers), root)
    return versioned.read_current(spark, root)


def refresh_insights(spark: SparkSession, data_dir: str, table_root: str | None = None,
                     labels_root: str | None = None) -> DataFrame:
    """Publish the refreshed insights as the next version of the table at ``table_root``."""
    table = labelled_table(spark, labels_root)
    refresh_labelled_calls(spark, data_dir, table)
    return publish_insights(table.read(spark), spark, data_dir, table_root, apply_customer_updates(spark, data_dir))


def refresh_stored_labels(spark: SparkSession, data_dir: str, table_root: str | None = None,
                          version: int = LABELLER_VERSION) -> DataFrame:
    """Refresh the labels published at ``table_root``, or ``stored_labels`` before the first publication,
    and publish the result as the table's next version."""
    root = table_root or new_work_path(spark, "stored_labels")
    stored = versioned.read_current(spark, root)
    if stored is None:
        stored = raw(spark, data_dir, "stored_labels")
    calls = changes.apply_call_updates(raw_calls(spark, data_dir), raw(spark, data_dir, "call_updates"))
    versioned.publish(refresh.refresh_labels(stored, calls, version), root)
    return versioned.read_current(spark, root)


def insights_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = labelled_table(spark)
    table.replace(labelled_calls(spark, data_dir))
    before = publish_insights(table.read(spark), spark, data_dir, customers=raw(spark, data_dir, "customers"))
    after = refresh_insights(spark, data_dir, labels_root=table.root)
    return refresh.changed_rows(before, after, "customer_id")
