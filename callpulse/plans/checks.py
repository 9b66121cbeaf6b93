"""Data checks and load reports over the raw tables and the built models.

* ``check_raw_not_null``: primary key columns hold no NULL.
* ``check_keys``: repeated primary keys and references to unknown customers.
* ``check_min_children``: customers with fewer than 10 purchases or 2 calls.
* ``check_category_values``: enrichment labels outside their accepted sets.
* ``check_same_output``: two independent enrichment builds hold the same rows.
* ``call_data_issues``: raw call rows that will enrich badly.
* ``load_sanity_check`` and ``preview_tables``: what a person looks at after a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.operators import checks
from callpulse.operators.enrich import enrich_calls
from callpulse.plans.common import enriched_calls, raw, stored_enriched_calls
from callpulse.session import new_work_path
from callpulse.sources.schemas import CATEGORIES, RAW_KEYS, SENTIMENTS
from callpulse.sources.tables import store_table


def _raw_three(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: raw(spark, data_dir, name) for name in RAW_KEYS}


def check_raw_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.null_key_counts(_raw_three(spark, data_dir))


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _raw_three(spark, data_dir)
    return checks.key_problems(t["customers"], t["transactions"], t["call_transcripts"])


def check_min_children(spark: SparkSession, data_dir: str, min_transactions: int = 10,
                       min_calls: int = 2) -> DataFrame:
    t = _raw_three(spark, data_dir)
    return checks.min_children(t["customers"], t["transactions"], t["call_transcripts"],
                               min_transactions, min_calls)


def check_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.accepted_values(enriched_calls(spark, data_dir),
                                  {"call_category": CATEGORIES, "overall_sentiment": SENTIMENTS})


def check_same_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched table twice, the second time from differently partitioned
    input, store both, and report every row whose count differs."""
    first = stored_enriched_calls(spark, data_dir)
    calls = raw(spark, data_dir, "call_transcripts")
    shuffled = calls.repartition(max(2, spark.sparkContext.defaultParallelism * 2 + 1),
                                 F.col("transcript"))
    second = store_table(enrich_calls(shuffled, raw(spark, data_dir, "customers")),
                         new_work_path(spark, "enriched_calls_rebuild"))
    return checks.multiset_difference(first, second)


def call_data_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.call_issues(raw(spark, data_dir, "call_transcripts"), raw(spark, data_dir, "customers"))


def load_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.load_health(_raw_three(spark, data_dir))


def preview_tables(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return checks.preview(_raw_three(spark, data_dir), n)

