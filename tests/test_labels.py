"""The default labeller: review agreement, determinism and hand-built cases."""

import re

from pyspark.sql import functions as F

from callpulse.functions.labels import add_labels, add_sentiment_score
from callpulse.functions.text import any_of, caller_text, token_string, word_string
from callpulse.plans import text
from callpulse.plans.common import enriched_calls, raw


def _label(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "transcript string")
    return [(r.overall_sentiment, r.call_category) for r in add_labels(df).collect()]


def test_review_agreement_at_least_70_percent(spark, sf01):
    enriched = enriched_calls(spark, sf01).select("call_id", "overall_sentiment", "call_category")
    reviews = raw(spark, sf01, "call_labels").select(
        "call_id", F.lower(F.trim("sentiment")).alias("s"), F.lower(F.trim("category")).alias("c"))
    joined = reviews.join(enriched, "call_id")
    per_call = joined.groupBy("call_id").agg(
        F.max(F.when(F.col("s").isNotNull(), (F.col("s") == F.col("overall_sentiment")).cast("int"))).alias("s_ok"),
        F.max(F.when(F.col("c").isNotNull(), (F.col("c") == F.lower("call_category")).cast("int"))).alias("c_ok"))
    s_rate, c_rate = per_call.agg(F.avg("s_ok"), F.avg("c_ok")).first()
    assert s_rate >= 0.7 and c_rate >= 0.7, (s_rate, c_rate)


def test_equal_transcripts_get_equal_labels(spark, odd):
    enriched = enriched_calls(spark, odd)
    per_text = enriched.groupBy("transcript").agg(
        F.count_distinct("overall_sentiment").alias("s"), F.count_distinct("call_category").alias("c"))
    assert per_text.where("s > 1 or c > 1").count() == 0


def test_hand_built_transcripts(spark):
    # Made-up calls for the test, one per rule.
    rows = _label(spark, [
        None,
        "",
        "   \t ",
        "Agent: Great to hear from you!\nCustomer: My parcel never came.\nCustomer: Okay, noted.",
        "Agent: Sorry.\nCustomer: I was charged twice. This is terrible and I'm angry.",
        "Customer: I'm not unhappy at all, that was easy. Thank you!",
        "Customer: It's not great, and I'm not satisfied at all.",
        "Customer: The product itself is great, but the delivery was a disaster.",
        "CUSTOMER : please cancel my order.\nCustomer: Also, the tracking number is stuck.",
        "Caller: My checkout page keeps freezing. Wonderful service though, thanks!",
    ])
    assert rows[0] == (None, None)
    assert rows[1] == ("neutral", None)
    assert rows[2] == ("neutral", None)
    assert rows[3] == ("neutral", "Shipping or Tracking")
    assert rows[4] == ("negative", "Billing or Refund")
    assert rows[5][0] == "positive"
    assert rows[6][0] == "negative"
    assert rows[7] == ("mixed", "Shipping or Tracking")
    assert rows[8] == ("neutral", "Cancellation")
    assert rows[9] == ("positive", "Website Issue")


def test_graded_score_bounds_and_order(spark, sf01):
    scores = text.score_sentiment(spark, sf01)
    assert scores.where("score < -1 or score > 1").count() == 0
    assert scores.where("transcript is null and score is not null").count() == 0
    reviews = (raw(spark, sf01, "call_labels").where(F.col("sentiment").isNotNull())
               .groupBy("call_id").agg(F.min(F.lower(F.trim("sentiment"))).alias("s"),
                                      F.max(F.lower(F.trim("sentiment"))).alias("s2"))
               .where("s = s2"))
    j = reviews.join(scores, "call_id")
    stats = {r.s: r for r in j.groupBy("s").agg(
        F.avg("score").alias("mean"), F.avg((F.col("score") > 0).cast("int")).alias("pos"),
        F.avg((F.col("score") < 0).cast("int")).alias("neg")).collect()}
    assert stats["positive"].pos >= 0.7 and stats["negative"].neg >= 0.7
    assert stats["positive"].mean > stats["neutral"].mean > stats["negative"].mean


def test_blank_text_scores_zero(spark):
    df = spark.createDataFrame([("",), (" ",), (None,)], "transcript string")
    assert [r.score for r in add_sentiment_score(df).collect()] == [0.0, 0.0, None]


def test_a_turn_goes_on_until_the_next_speaker(spark):
    # Made-up turns for this test.
    short = "Agent: Hello\r\nCustomer: It broke\r\nagain today\n\nand smokes\nRep: Sorry\nnoted\nCaller: Bye"
    long = "Customer: a" + "\nb" * 50_000
    got = [r[0] for r in spark.createDataFrame([(short,), (long,)], "t string").select(caller_text(F.col("t"))).collect()]
    assert got[0].split() == "it broke again today and smokes bye".split()
    assert got[1].count("b") == 50_000


def test_the_first_cue_decides_and_declared_order_breaks_ties(spark):
    # Made-up cues and words for this test.
    cues = {"Late": ["late", "very late"], "Odd": ["very", "very late today", "od"], "Lost": ["lost"]}
    df = spark.createDataFrame([(t,) for t in ["very late", "a very late today", "lost, very late", "lateral odd", "late lost", None]],
                               "transcript string")
    got = [r.call_category for r in add_labels(df, cues=cues, labels=["Late", "Odd", "Lost"]).collect()]
    assert got == ["Late", "Late", "Lost", None, "Late", None]


def test_words_that_share_beginnings_share_a_pattern():
    assert any_of(["bill", "billed", "bills", "card"]) == "(?:bill(?:ed|s)?|card)"
    found = re.findall(rf"\b{any_of(['no', 'not', 'nothing', 'a.b'])}\b", "no nothing not note a.b axb")
    assert found == ["no", "nothing", "not", "a.b"]


def test_tokens_and_marks_stand_between_single_spaces(spark):
    # Made-up texts for this test.
    texts = ["so,  it's \t(not) good.Really?!\r\n", "é9 -- x", "", " ", "...", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(token_string(F.col("t")).alias("s"))
    got = [tuple(r) for r in df.select("s", word_string(F.col("s"))).collect()]
    assert got == [(" so it's not good . Really ? ! \r \n ", " so it's not good Really "), (" é9 x ", " é9 x "),
                   (" ", " "), (" ", " "), (" . . . ", " "), (None, None)]
