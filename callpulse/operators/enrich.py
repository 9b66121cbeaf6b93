"""Call enrichment: label every call, then attach the caller's profile.

Labels are computed on the call rows before the join, so a call is labelled once
however many customer rows match it. The join is a plain left equi-join on
``customer_id``: a call with no matching (or a NULL) customer keeps NULL profile
columns, and repeated customer ids multiply the call, as the table definition
says. Adaptive execution picks broadcast or sort-merge from runtime sizes and
splits the partition of a very large account when it is skewed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.functions.labels import add_labels
from callpulse.sources.schemas import ENRICHED_CALLS

# A labeller adds ``overall_sentiment`` and ``call_category`` to a DataFrame that
# holds a ``transcript`` column; the rest of the pipeline only sees those columns.
Labeller = Callable[[DataFrame], DataFrame]

#: Most rows that one task should label.
ROWS_PER_TASK = 250_000


def lexicon_labeller(df: DataFrame) -> DataFrame:
    """The default labeller: native regex expressions, no Python per row."""
    return add_labels(df, "transcript")


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a raw table scan evenly over tasks when it has fewer partitions than
    the session has cores, or so few that a task would get over 250,000 rows.

    Text labelling is CPU-bound per row. Short transcripts compress well, so even a
    file split of usual size can hold millions of them, and a file written as one row
    group is read by a single task. A table that arrives in enough splits is left
    alone. Rows are spread by their position in the scan, not by a key, so even a
    call repeated a million times is split evenly; for a file scan the position is
    the same on every retry. Only pass plain scans: they are counted from the files'
    metadata, while counting a plan with shuffles would run it.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = cores * max(1, -(-df.count() // (cores * ROWS_PER_TASK)))
    if df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks, F.monotonically_increasing_id())
    return df


def label_calls(calls: DataFrame, labeller: Labeller | None = None) -> DataFrame:
    """Raw call rows with ``overall_sentiment`` and ``call_category`` added."""
    base = calls.select("call_id", "customer_id", "call_date", "transcript")
    return (labeller or lexicon_labeller)(base)


def attach_customer(labelled: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join of labelled calls to the customer profile, in table column order."""
    profile = customers.select("customer_id", "customer_name", "region", "loyalty_tier")
    joined = labelled.join(profile, on="customer_id", how="left")
    return joined.select(*[f.name for f in ENRICHED_CALLS.fields])


def enrich_calls(calls: DataFrame, customers: DataFrame,
                 labeller: Labeller | None = None) -> DataFrame:
    """The enriched calls table: call, caller profile, sentiment and category."""
    return attach_customer(label_calls(calls, labeller), customers)
