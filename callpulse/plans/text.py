"""Transcript analysis jobs.

* ``score_sentiment``: a graded sentiment in [-1, 1] per distinct call text.
* ``extract_call_product``: the catalog product each call names.
* ``split_transcript_turns``: one row per speaker turn.
* ``recent_billing_summary``: a digest of the latest billing or refund calls.
* ``summarize_calls_by_category``: an extractive summary per support category.
* ``discover_categories``: support topics found in the corpus, each with its phrases.
* ``approx_frequent_complaint_terms``: the words found in most complaint calls.
* ``approx_distinct_callers`` / ``approx_spend_quantiles``: sketch-based estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.functions.labels import add_sentiment_score, label_score
from callpulse.functions.numeric import month_start, rounded_mean
from callpulse.functions.text import caller_text
from callpulse.operators import text as tx
from callpulse.operators.products import attach_product
from callpulse.operators.ranking import top_k
from callpulse.operators.topics import discover_topics, without_names
from callpulse.plans.common import enriched_calls, raw, raw_calls
from callpulse.session import checkpoint_base, new_work_path
from callpulse.sources.tables import store_table


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_calls(spark, data_dir).select("call_id", "transcript").distinct()


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_sentiment_score(_pairs(spark, data_dir), "transcript", "score")


def extract_call_product(spark: SparkSession, data_dir: str) -> DataFrame:
    with_product = attach_product(_pairs(spark, data_dir), raw(spark, data_dir, "products"))
    return with_product.select("call_id", "transcript", "product_name", "product_category")


def split_transcript_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.speaker_turns(raw_calls(spark, data_dir))


def recent_billing_summary(spark: SparkSession, data_dir: str, n: int = 20,
                           category: str = "Billing or Refund") -> DataFrame:
    """Counts, date range, tone and three key sentences of the latest ``n`` calls
    of ``category`` (latest by date, then id; ties by text)."""
    calls = (enriched_calls(spark, data_dir).where(F.col("call_category") == category)
             .select("call_id", "call_date", "transcript", "overall_sentiment").distinct())
    checkpoint_base(spark)
    # The n latest calls feed both the counts and the sentences: checkpoint them once
    # (n rows) so the labelling and top-k run a single time.
    latest = calls.orderBy(F.col("call_date").desc_nulls_last(), F.col("call_id").desc(),
                           F.col("transcript").asc()).limit(n).withColumn("_g", F.lit(1)).checkpoint()
    score = label_score(F.col("overall_sentiment"))
    summary = latest.agg(
        F.count(F.lit(1)).alias("call_count"),
        F.min("call_date").alias("first_call_date"),
        F.max("call_date").alias("last_call_date"),
        F.count_if(F.col("overall_sentiment") == "negative").alias("negative_count"),
        F.count_if(F.col("overall_sentiment") == "positive").alias("positive_count"),
        rounded_mean(F.sum(score), F.count(score), 4).alias("avg_sentiment"))
    sentences = tx.key_sentences(latest.where(F.col("transcript").isNotNull()), ["_g"], 3)
    empty = F.array().cast("array<string>")
    return (summary.withColumn("_g", F.lit(1)).join(sentences, on="_g", how="left")
            .select("call_count", "first_call_date", "last_call_date", "negative_count", "positive_count",
                    "avg_sentiment", F.coalesce("key_sentences", empty).alias("key_sentences")))


def summarize_calls_by_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per category: call volume, tone, and ``k`` representative sentences. Calls are labelled
    once and stored, as are the distinct texts, which are read for terms and for sentences."""
    enriched = store_table(enriched_calls(spark, data_dir).where(F.col("call_category").isNotNull())
                           .select("call_id", "transcript", "overall_sentiment", "call_category"),
                           new_work_path(spark, "categorized_calls"))
    score = label_score(F.col("overall_sentiment"))
    stats = enriched.groupBy("call_category").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(F.col("overall_sentiment") == "negative").alias("negative_calls"),
        F.count_if(F.col("overall_sentiment") == "positive").alias("positive_calls"),
        rounded_mean(F.sum(score), F.count(score), 4).alias("avg_sentiment"))
    docs = store_table(enriched.where(F.col("transcript").isNotNull())
                       .select("call_category", "call_id", "transcript").distinct(),
                       new_work_path(spark, "categorized_texts"))
    return stats.join(tx.key_sentences(docs, ["call_category"], k), on="call_category", how="left")


def discover_categories(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` topics that most calls bring up, each with its phrases, names of products
    left out. A person reviews the list to seed the classification labels."""
    docs = _pairs(spark, data_dir).where(F.col("transcript").isNotNull()) \
        .select(caller_text(without_names(F.col("transcript"))).alias("text"))
    ranked = top_k(discover_topics(docs, "text"), [F.col("calls").desc(), F.col("topic").asc()], k)
    return ranked.select("rank", "topic", "phrases", "calls", "share")


def approx_frequent_complaint_terms(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Terms found in the most complaint calls.

    Counts are exact document frequencies from one partially aggregated pass: the
    map side reduces every partition to its vocabulary before the shuffle, so the
    cost grows with the vocabulary, not with the number of calls.
    """
    all_pairs = _pairs(spark, data_dir)
    negative = (enriched_calls(spark, data_dir).where(F.col("overall_sentiment") == "negative")
                .select("call_id", "transcript").distinct())
    total = all_pairs.select(F.count(F.lit(1))).scalar()
    common = tx.term_document_counts(all_pairs, "transcript").where(F.col("docs") * 2 > total)
    counts = tx.term_document_counts(negative, "transcript").join(common.select("term"), "term", "left_anti")
    best = counts.orderBy(F.col("docs").desc(), F.col("term").asc()).limit(k)
    return best.select("term", F.col("docs").cast("long").alias("approx_calls"))


def approx_distinct_callers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct callers per month (relative error ``rsd``)."""
    calls = raw(spark, data_dir, "call_transcripts").where(F.col("call_date").isNotNull())
    return calls.groupBy(month_start(F.col("call_date")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_callers"))


def approx_spend_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna estimates of the 50th, 90th and 99th percentile amount per
    category; the rank error is at most ``rows / accuracy``."""
    tx_rows = raw(spark, data_dir, "transactions").where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per = tx_rows.groupBy("product_category").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return per.select("product_category", "rows",
                      *[F.col("q")[i].cast("decimal(10,2)").alias(name)
                        for i, name in enumerate(["p50", "p90", "p99"])])
