"""Jobs over the human review labels.

* ``reviewer_agreement``: how often two reviewers of a call agree.
* ``reviewer_workload``: reviews and agreement per reviewer and month.
* ``evaluate_enrichment_accuracy``: how often the labeller agrees with reviews.
* ``label_disagreement_queue``: reviews that disagree with the labeller.
* ``sample_calls_for_review``: a random sample of unreviewed calls per category,
  written to the review queue table.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from callpulse.operators import reviews
from callpulse.plans.common import enriched_calls, raw
from callpulse.session import new_work_path
from callpulse.sources.tables import store_table


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.reviewer_agreement(raw(spark, data_dir, "call_labels"))


def reviewer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.reviewer_workload(raw(spark, data_dir, "call_labels"))


def evaluate_enrichment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.enrichment_accuracy(enriched_calls(spark, data_dir), raw(spark, data_dir, "call_labels"))


def label_disagreement_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.disagreement_queue(enriched_calls(spark, data_dir), raw(spark, data_dir, "call_labels"))


def sample_calls_for_review(spark: SparkSession, data_dir: str, per_category: int = 20,
                            seed: int | None = None) -> DataFrame:
    """Draw the sample (a fresh seed per run unless one is given) and store it."""
    seed = random.randrange(1 << 31) if seed is None else seed
    sample = reviews.sample_for_review(enriched_calls(spark, data_dir), raw(spark, data_dir, "call_labels"),
                                       per_category, seed)
    return store_table(sample, new_work_path(spark, "review_queue"))
