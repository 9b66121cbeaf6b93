"""The two models of the pipeline and their declared tests.

* ``enrich_calls``: every call labelled with sentiment and category, with the
  caller's name, region and tier; written to the enriched calls table.
* ``customer_insights``: one row per calling customer with sentiment, latest call,
  trend, latest complaint and spend; written to the customer insights table.
* ``build_and_test_models``: builds both and runs the not-NULL and accepted-values
  tests; the models are published only when every test passes.
* ``export_insights_csv``: writes the insights as a CSV folder and reads it back.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from callpulse.operators import checks
from callpulse.plans.common import insights_from, stored_customer_insights, stored_enriched_calls
from callpulse.session import new_work_path
from callpulse.sources import csv_io, versioned
from callpulse.sources.tables import store_table
from callpulse.sources.schemas import CATEGORIES, CUSTOMER_INSIGHTS, SENTIMENTS

log = logging.getLogger(__name__)


def enrich_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every call and attach the caller's profile; returns the stored table."""
    return stored_enriched_calls(spark, data_dir)


def customer_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll calls and purchases up per calling customer; returns the stored table."""
    return stored_customer_insights(spark, data_dir)


class ModelTestFailure(RuntimeError):
    """Raised when a declared data test of a built model fails."""


def build_and_test_models(spark: SparkSession, data_dir: str, models_root: str | None = None,
                          raise_on_failure: bool = False) -> DataFrame:
    """Build both models, run their four declared tests, and publish the models only
    when every test passes.

    The models are built into the work folder first. A failing test fails the
    build: nothing is published to ``models_root`` (readers keep the previous
    versions) and, with ``raise_on_failure``, :class:`ModelTestFailure` is raised.
    The returned report has one row per test with its failure count and status.
    """
    enriched = stored_enriched_calls(spark, data_dir)
    insights = insights_from(enriched, spark, data_dir)
    report = store_table(checks.model_tests(enriched, insights, CATEGORIES, SENTIMENTS),
                         new_work_path(spark, "model_tests"))
    failed = report.where("status = 'fail'").count()
    if failed:
        log.warning("model build failed: %d test(s) failed; models not published", failed)
        if raise_on_failure:
            raise ModelTestFailure(f"{failed} model test(s) failed")
        return report
    root = models_root or new_work_path(spark, "models")
    versioned.publish(enriched, os.path.join(root, "enriched_calls"))
    versioned.publish(insights, os.path.join(root, "customer_insights"))
    return report


def export_insights_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write customer insights as CSV with a header and read the files back."""
    insights = stored_customer_insights(spark, data_dir)
    target = path or new_work_path(spark, "customer_insights_csv")
    csv_io.write_csv(insights, target)
    return csv_io.read_csv(spark, target, CUSTOMER_INSIGHTS)
