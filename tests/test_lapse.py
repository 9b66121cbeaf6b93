"""Chances that customers stop buying."""

import datetime

from callpulse.operators import lapse
from callpulse.plans.common import raw
from callpulse.plans.lapse import CUTOFF, predict_lapsing_customers

DAY = datetime.date(2026, 4, 1)
BOUGHT = "customer_id long, purchase_date date, amount decimal(10,2)"
CALLED = "customer_id long, call_date date"


def ago(days):
    return DAY - datetime.timedelta(days=days)


def test_snapshots_look_back_from_their_day_and_ninety_days_ahead(spark):
    bought = spark.createDataFrame(
        [(1, ago(10), None), (1, ago(-89), None), (2, ago(1), None), (2, ago(-90), None), (3, ago(0), None),
         (4, None, None), (None, ago(5), None), (5, ago(400), None), (5, ago(400), None)], BOUGHT)
    called = spark.createDataFrame([(1, ago(0)), (2, ago(1)), (2, None), (9, ago(3))], CALLED)
    rows = {r.customer_id: r for r in lapse.customer_snapshots(bought, called, [DAY]).collect()}
    assert {k: r.lapsed for k, r in rows.items()} == {1: False, 2: True, 5: True}
    assert rows[1].called == 0 and rows[2].called > 0 and rows[5].many_in_365_days == 0 < rows[5].many
    assert lapse.customer_snapshots(bought.limit(0), called, [DAY]).isEmpty()


def test_quality_counts_ties_half(spark):
    predictions = spark.createDataFrame([(1, 0.9), (2, 0.5), (3, 0.5), (4, 0.1)], "customer_id long, lapse_probability double")
    bought = spark.createDataFrame([(3, DAY, None), (4, ago(-89), None), (1, ago(-90), None), (2, ago(1), None)], BOUGHT)
    assert lapse.ranking_quality(predictions, bought, DAY) == (2 + 0.5 + 1) / 4


def test_predictions_ignore_what_follows_the_cutoff(spark, sf001, tmp_path):
    found = {r.customer_id: r.lapse_probability for r in predict_lapsing_customers(spark, sf001).collect()}
    for name, date in (("transactions", "purchase_date"), ("call_transcripts", "call_date")):
        raw(spark, sf001, name).filter(f"{date} < '{CUTOFF}'").write.parquet(str(tmp_path / f"{name}.parquet"))
    alone = {r.customer_id: r.lapse_probability for r in predict_lapsing_customers(spark, str(tmp_path)).collect()}
    assert set(found) == set(alone) and all(abs(found[k] - alone[k]) < 1e-6 for k in found)
    assert all(0 <= p <= 1 for p in found.values())


def test_lapsed_customers_rank_first(spark, sf01):
    assert lapse.ranking_quality(predict_lapsing_customers(spark, sf01), raw(spark, sf01, "transactions"), CUTOFF) >= 0.75
