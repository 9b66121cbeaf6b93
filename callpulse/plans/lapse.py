"""``predict_lapsing_customers``: whom to contact before they stop buying."""

from __future__ import annotations

import datetime
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.operators import lapse
from callpulse.plans.common import raw
from callpulse.session import new_work_path
from callpulse.sources.tables import store_table

log = logging.getLogger(__name__)
CUTOFF = datetime.date(2026, 4, 1)


def predict_lapsing_customers(spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """The chance that each customer buys nothing in the 90 days from ``cutoff`` on.

    Only rows dated before the cut-off are learned from and scored. The fitted model, the
    predictions and their ``quality``, measured on the purchases that followed, are stored in one
    folder; the quality is logged too. Without any earlier period to learn from, every chance is 0.5.
    """
    transactions = raw(spark, data_dir, "transactions")
    before = transactions.filter(F.col("purchase_date") < F.lit(cutoff))
    calls = raw(spark, data_dir, "call_transcripts").filter(F.col("call_date") < F.lit(cutoff))
    root = new_work_path(spark, "lapse-model")
    past = store_table(lapse.customer_snapshots(before, calls, lapse.training_days(cutoff)), os.path.join(root, "snapshots"))
    today = lapse.customer_snapshots(before, calls, [cutoff])
    if past.isEmpty():
        scored = today.select("customer_id", F.lit(0.5).alias("lapse_probability"))
    else:
        model = lapse.fit_lapse_model(past)
        model.write().save(os.path.join(root, "model"))
        scored = lapse.lapse_probabilities(model, today)
    predictions = store_table(scored, os.path.join(root, "predictions"))
    quality = lapse.ranking_quality(predictions, transactions, cutoff)
    spark.createDataFrame([(cutoff, quality)], "cutoff date, quality double").write.parquet(os.path.join(root, "quality"))
    log.info("lapse model of %s: %.3f of pairs in the right order", cutoff, quality)
    return predictions
