"""Relational rules of the customer rollup and the metrics on a hand-worked case,
and exact rounding of means."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from callpulse.functions.numeric import rounded_mean
from callpulse.operators.insights import customer_insights
from callpulse.operators.metrics import metrics_over_both
from callpulse.operators.reports import spend_by_tier_month
from tests.helpers import rows_of


def d(month, day):
    return datetime.date(2024, month, day)


def hand_worked(spark):
    customers = {1: ("Ada One", "West", "gold"), 2: ("Sam Twin", "West", "bronze"),
                 3: ("Sam Twin", "Midwest", "silver"), 4: ("Kim Quiet", "Northeast", "gold"),
                 5: ("Lee Blank", "Southeast", "bronze")}
    calls = [(10, 1, d(3, 1), "positive", "Order Status"), (11, 1, d(1, 5), "negative", "Billing or Refund"),
             (12, 1, d(2, 1), "negative", "Product Issue"), (20, 2, d(3, 2), "positive", "Product Inquiry"),
             (21, 2, d(3, 2), "negative", "Billing or Refund"), (30, 3, d(2, 10), "mixed", "Return or Exchange"),
             (50, 5, d(1, 1), "positive", "Order Status"), (51, 5, d(3, 3), None, None),
             (90, 9, d(3, 4), "negative", "Website Issue"), (99, None, d(3, 5), "negative", "Billing or Refund")]
    rows = [(cid, cust, dt, f"t{cid}", *(customers.get(cust) or (None, None, None)), s, c)
            for cid, cust, dt, s, c in calls]
    enriched = spark.createDataFrame(rows, "call_id long, customer_id long, call_date date, transcript string, "
                                           "customer_name string, region string, loyalty_tier string, "
                                           "overall_sentiment string, call_category string")
    tx = spark.createDataFrame(
        [(1, 1, d(1, 1), "x", "p", Decimal("10.00"), 3), (2, 1, d(2, 1), "x", "p", Decimal("10.01"), 1),
         (3, 2, d(1, 15), "x", "p", Decimal("50.00"), 2), (4, 4, d(1, 20), "x", "p", Decimal("99.00"), 1)],
        "transaction_id long, customer_id long, purchase_date date, product_category string, "
        "product_name string, amount decimal(10,2), quantity long")
    return enriched, tx


def test_hand_worked_insights(spark):
    enriched, tx = hand_worked(spark)
    got = {r.customer_id: r for r in customer_insights(enriched, tx).collect()}
    assert sorted(got) == [1, 2, 3, 5, 9]
    expect = {
        1: (3, "-0.33", "positive", "TRENDING UP", 2, "t12", 2, "20.01", "10.01"),
        2: (2, "0.00", "negative", "TRENDING DOWN", 1, "t21", 1, "50.00", "50.00"),
        3: (1, "0.00", "mixed", "STABLE", 0, None, None, None, None),
        5: (2, "1.00", None, "STABLE", 0, None, None, None, None),
        9: (1, "-1.00", "negative", "STABLE", 1, "t90", None, None, None),
    }
    for cid, (calls, mean, latest, trend, negs, last_neg, n_tx, spend, avg_spend) in expect.items():
        r = got[cid]
        assert r.total_calls == calls and str(r.avg_sentiment_score) == mean
        assert r.latest_call_sentiment == latest and r.sentiment_trend == trend
        assert r.negative_call_count == negs and r.last_negative_transcript == last_neg
        assert r.total_transactions == n_tx
        assert (str(r.total_spend) if r.total_spend is not None else None) == spend
        assert (str(r.avg_spend_per_txn) if r.avg_spend_per_txn is not None else None) == avg_spend
    assert got[9].customer_name is None


def test_profiles_joined_after_the_sums_give_the_same_insights(spark):
    enriched, tx = hand_worked(spark)
    profile = ["customer_name", "region", "loyalty_tier"]
    customers = enriched.select("customer_id", *profile).distinct().where("customer_name is not null")
    customers = customers.union(customers.where("customer_id = 1")).union(customers.where("customer_id = 1"))
    labelled = enriched.drop(*profile)
    joined = labelled.join(customers, "customer_id", "left")
    got = customer_insights(labelled, tx, customers)
    assert rows_of(got) == rows_of(customer_insights(joined, tx))
    assert got.where("customer_id = 1").first().total_calls == 9


def test_hand_worked_metrics(spark):
    enriched, tx = hand_worked(spark)
    m = metrics_over_both(enriched, customer_insights(enriched, tx)).first()
    assert (m.total_calls, str(m.avg_sentiment), m.negative_call_count, m.positive_call_count) == (10, "-0.22", 5, 3)
    assert (m.total_customers, str(m.avg_total_spend), str(m.avg_transactions), m.total_negative_calls) == \
        (5, "35.01", "1.50", 4)


def _mean(spark, values, precision=4):
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "v decimal(10,2)")
    return df.agg(rounded_mean(F.sum("v"), F.count("v"), precision).alias("m")).first().m


def test_rounding_is_exact_half_away_from_zero(spark):
    assert str(_mean(spark, [1] * 199 + [0])) == "1.00"
    assert str(_mean(spark, [1] * 50 + [0] * 9951)) == "0.00"
    assert str(_mean(spark, [-1] + [0] * 7)) == "-0.13"
    assert str(_mean(spark, [Decimal("1.00"), Decimal("1.01")], 11)) == "1.01"
    assert str(_mean(spark, [Decimal("-1.00"), Decimal("-1.01")], 11)) == "-1.01"
    assert _mean(spark, [None]) is None


def test_buyers_are_counted_without_gathering_their_ids(spark):
    bought = spark.sql("""SELECT * FROM VALUES (1L, DATE'2024-05-01', 2.50BD), (1L, DATE'2024-05-09', 1.00BD), (2L, DATE'2024-05-09', NULL),
                          (NULL, DATE'2024-05-09', 4.00BD), (3L, DATE'2024-05-09', 8.00BD) AS t(customer_id, purchase_date, amount)""")
    customers = spark.createDataFrame([(1, "gold"), (1, "gold"), (1, None), (2, "gold"), (None, "gold")], "customer_id long, loyalty_tier string")
    found = spend_by_tier_month(bought, customers)
    assert {(r.loyalty_tier, r.transactions, float(r.total_spend), r.buyers) for r in found.collect()} == \
        {("gold", 5, 7.0, 2), (None, 4, 15.5, 2)}
    assert "distinct" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
