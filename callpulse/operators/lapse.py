"""How likely each customer is to stop buying, learned from earlier periods.

A snapshot describes a customer by what was known at the start of a day: purchases, spend and
calls until then, and whether no purchase followed within the horizon. A model fitted on snapshots
whose horizon has passed then scores those of today.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 90
FEATURES = ["chance_of_none", "many", "many_in_90_days", "many_in_365_days", "since_last", "since_first", "overdue",
            "spent", "called", "called_in_90_days"]


def _days_before(dates: str, days: list[datetime.date]) -> tuple[Column, Column]:
    """A row for each of ``days``, and how many days before it the date lies."""
    return F.explode(F.array(*[F.lit(day) for day in days])).alias("as_of"), F.datediff("as_of", dates)


def customer_snapshots(transactions: DataFrame, calls: DataFrame, days: list[datetime.date],
                       horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per customer and day of ``days`` before which the customer bought something.

    Returns ``customer_id``, ``as_of``, the model's features and ``lapsed``: no purchase from that
    day on for ``horizon`` days. Rows without a customer or date are left out. Both tables are
    aggregated before they are joined, so a customer with most rows costs no more than others.
    """
    day, ago = _days_before("purchase_date", days)
    bought = (transactions.filter("customer_id is not null and purchase_date is not null")
              .select("customer_id", "purchase_date", "amount", day).withColumn("ago", ago)
              .groupBy("customer_id", "as_of").agg(
                  F.count_if(F.col("ago") > 0).alias("n"),
                  F.count_if(F.col("ago").between(1, 90)).alias("n_90"),
                  F.count_if(F.col("ago").between(1, 365)).alias("n_365"),
                  F.min(F.when(F.col("ago") > 0, F.col("ago"))).alias("last"),
                  F.max("ago").alias("first"),
                  F.sum(F.when(F.col("ago") > 0, F.col("amount"))).cast("double").alias("amount"),
                  (F.count_if(F.col("ago").between(1 - horizon, 0)) == 0).alias("lapsed"))
              .filter("n > 0"))
    day, ago = _days_before("call_date", days)
    called = (calls.filter("customer_id is not null and call_date is not null").select("customer_id", "call_date", day)
              .withColumn("ago", ago).filter("ago > 0")
              .groupBy("customer_id", "as_of").agg(F.count("*").alias("calls"), F.count_if(F.col("ago") <= 90).alias("calls_90")))
    log = lambda amount: F.log1p(F.greatest(F.coalesce(amount, F.lit(0)).cast("double"), F.lit(0.0)))
    rate = F.col("n") / F.col("first")
    return bought.join(called, ["customer_id", "as_of"], "left").select(
        "customer_id", "as_of", "lapsed", F.exp(-rate * horizon).alias("chance_of_none"), log(F.col("n")).alias("many"),
        log(F.col("n_90")).alias("many_in_90_days"), log(F.col("n_365")).alias("many_in_365_days"),
        log(F.col("last")).alias("since_last"), log(F.col("first")).alias("since_first"),
        log(F.col("last") * rate).alias("overdue"), log(F.col("amount")).alias("spent"),
        log(F.col("calls")).alias("called"), log(F.col("calls_90")).alias("called_in_90_days"))


def training_days(cutoff: datetime.date, periods: int = 4, horizon: int = HORIZON_DAYS) -> list[datetime.date]:
    """The latest days whose horizons had passed by the cut-off and do not overlap."""
    return [cutoff - datetime.timedelta(days=horizon * k) for k in range(1, periods + 1)]


def fit_lapse_model(snapshots: DataFrame) -> PipelineModel:
    """Fit the chance of ``lapsed``. ``snapshots`` must not be empty."""
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
              LogisticRegression(labelCol="label", regParam=0.001, maxIter=50)]
    return Pipeline(stages=stages).fit(snapshots.withColumn("label", F.col("lapsed").cast("double")))


def lapse_probabilities(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """``customer_id`` and ``lapse_probability`` of each snapshot."""
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return model.transform(snapshots).select("customer_id", chance.alias("lapse_probability"))


def ranking_quality(predictions: DataFrame, transactions: DataFrame, cutoff: datetime.date,
                    horizon: int = HORIZON_DAYS) -> float:
    """Share of pairs of a lapsed customer and one who bought in which the lapsed one has the higher
    probability, equal ones counting half."""
    end = cutoff + datetime.timedelta(days=horizon)
    bought = (transactions.filter((F.col("purchase_date") >= F.lit(cutoff)) & (F.col("purchase_date") < F.lit(end)))
              .select("customer_id", F.lit(0.0).alias("bought")).distinct())
    judged = predictions.join(bought, "customer_id", "left").withColumn("label", F.coalesce("bought", F.lit(1.0)))
    return BinaryClassificationEvaluator(rawPredictionCol="lapse_probability", numBins=0).evaluate(judged)
