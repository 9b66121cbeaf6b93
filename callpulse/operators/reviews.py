"""Human review labels: agreement between reviewers, agreement with the labeller,
the relabelling queue and sampling calls for review.

Pair counts are computed from group sizes, never by pairing rows: with ``n``
reviews of a call, ``n_r`` by reviewer ``r``, ``n_l`` with label ``l`` and
``n_lr`` with label ``l`` by reviewer ``r``, the pairs of reviews by different
reviewers number ``C(n,2) - sum C(n_r,2)`` and the agreeing ones
``sum_l [C(n_l,2) - sum_r C(n_lr,2)]``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = {"sentiment": "sentiment", "category": "category"}


def normalized_reviews(labels: DataFrame) -> DataFrame:
    """Reviews with ``sentiment`` trimmed and lower-cased and ``category`` trimmed."""
    return labels.select("review_id", "call_id", "reviewer_id", "reviewed_at",
                         F.lower(F.trim("sentiment")).alias("sentiment"),
                         F.trim("category").alias("category"))


def _pairs(n: Column) -> Column:
    return F.call_function("div", n * (n - 1), F.lit(2))


def reviewer_agreement(labels: DataFrame) -> DataFrame:
    reviews = normalized_reviews(labels)
    frames = []
    for field in FIELDS:
        rows = reviews.where(F.col(field).isNotNull()).select("call_id", "reviewer_id", F.col(field).alias("v"))
        by_reviewer = rows.groupBy("call_id", "reviewer_id").agg(F.count(F.lit(1)).alias("n_r"))
        by_label_reviewer = rows.groupBy("call_id", "v", "reviewer_id").agg(F.count(F.lit(1)).alias("n_lr"))
        by_label = rows.groupBy("call_id", "v").agg(F.count(F.lit(1)).alias("n_l"))
        by_call = rows.groupBy("call_id").agg(F.count(F.lit(1)).alias("n"))
        total = by_call.agg(F.sum(_pairs(F.col("n"))).alias("a"))
        same_reviewer = by_reviewer.agg(F.sum(_pairs(F.col("n_r"))).alias("b"))
        same_label = by_label.agg(F.sum(_pairs(F.col("n_l"))).alias("c"))
        same_both = by_label_reviewer.agg(F.sum(_pairs(F.col("n_lr"))).alias("d"))
        stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True),
                         [total, same_reviewer, same_label, same_both])
        sums = stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in "abcd"])
        frames.append(sums.select(
            F.lit(field).alias("label_field"),
            (F.col("a") - F.col("b")).alias("review_pairs"),
            (F.col("c") - F.col("d")).alias("agreeing_pairs")))
    out = reduce(lambda x, y: x.unionByName(y), frames)
    return out.withColumn("agreement", F.when(F.col("review_pairs") > 0,
                                              F.col("agreeing_pairs") / F.col("review_pairs")))


def reviewer_workload(labels: DataFrame) -> DataFrame:
    """Per reviewer and month (UTC): reviews, and how often they agree with other reviewers' of the
    same calls. A review pairs with all reviews of its call less those by its own reviewer."""
    month = F.trunc(F.to_utc_timestamp("reviewed_at", F.current_timezone()), "month")
    reviews = normalized_reviews(labels).withColumn("month", month)
    out = reviews.groupBy("reviewer_id", "month").agg(F.count(F.lit(1)).alias("reviews"))
    for field in FIELDS:
        mine = (reviews.where(F.col(field).isNotNull()).groupBy("call_id", "reviewer_id", "month", F.col(field).alias("v"))
                .agg(F.count(F.lit(1)).alias("n")))
        sized = mine
        for name, keys in {"all": ["call_id"], "own": ["call_id", "reviewer_id"], "alike": ["call_id", "v"],
                           "own_alike": ["call_id", "v", "reviewer_id"]}.items():
            sized = sized.join(mine.groupBy(*keys).agg(F.sum("n").alias(name)), keys)
        pairs, agreeing = F.sum(F.expr("n * (all - own)")), F.sum(F.expr("n * (alike - own_alike)"))
        per = sized.groupBy("reviewer_id", "month").agg(pairs.alias("pairs"), agreeing.alias("agreeing"))
        out = (out.join(per, ["reviewer_id", "month"], "left")
               .withColumn(f"{field}_pairs", F.coalesce("pairs", F.lit(0)).cast("long"))
               .withColumn(f"{field}_agreement", F.when(F.col("pairs") > 0, F.col("agreeing") / F.col("pairs")))
               .drop("pairs", "agreeing"))
    return out


def enrichment_accuracy(enriched: DataFrame, labels: DataFrame) -> DataFrame:
    """Per reviewed label value: reviews of enriched calls, and how many of them an
    enriched row of the call matches. The enriched calls are read once."""
    reviews = normalized_reviews(labels)
    review_labels = (reviews.select("review_id", "call_id", F.lit("sentiment").alias("label_field"),
                                    F.col("sentiment").alias("label"))
                     .unionByName(reviews.select("review_id", "call_id", F.lit("category").alias("label_field"),
                                                 F.lower(F.col("category")).alias("label")))
                     .where(F.col("label").isNotNull()))
    reviewed = enriched.join(reviews.select("call_id").distinct(), on="call_id", how="left_semi")
    known = reviewed.groupBy("call_id").agg(F.collect_set(F.lower(F.trim("overall_sentiment"))).alias("sentiments"),
                                            F.collect_set(F.lower(F.trim("call_category"))).alias("categories"))
    found = F.when(F.col("label_field") == "sentiment", F.col("sentiments")).otherwise(F.col("categories"))
    matched = review_labels.join(known, on="call_id").withColumn("_hit", F.array_contains(found, F.col("label")))
    return (matched.groupBy("label_field", "label")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("_hit").alias("matching"))
            .withColumn("accuracy", F.col("matching") / F.col("reviews")))


def disagreement_queue(enriched: DataFrame, labels: DataFrame) -> DataFrame:
    """Reviews whose sentiment or category differs from the enrichment of the call."""
    reviews = normalized_reviews(labels)
    one_row = (enriched.where(F.col("call_id").isNotNull()).groupBy("call_id")
               .agg(F.min(F.struct(F.lower(F.trim("overall_sentiment")).alias("s"),
                                   F.lower(F.trim("call_category")).alias("c"))).alias("e")))
    joined = reviews.join(one_row, on="call_id", how="inner")
    rs, rc = F.col("sentiment"), F.lower(F.col("category"))
    es, ec = F.col("e.s"), F.col("e.c")
    s_bad = rs.isNotNull() & (es.isNull() | (rs != es))
    c_bad = rc.isNotNull() & (ec.isNull() | (rc != ec))
    mismatch = (F.when(s_bad & c_bad, "both").when(s_bad, "sentiment").when(c_bad, "category"))
    return (joined.withColumn("mismatch", mismatch).where(F.col("mismatch").isNotNull())
            .select("review_id", "call_id", "mismatch", rs.alias("review_sentiment"),
                    es.alias("enriched_sentiment"), rc.alias("review_category"), ec.alias("enriched_category")))


def sample_for_review(enriched: DataFrame, labels: DataFrame, per_category: int, seed: int) -> DataFrame:
    """Up to ``per_category`` unreviewed calls per category, uniformly at random.

    Each eligible (category, call) gets a pseudo-random key from a seeded hash, so
    a retried task draws the same calls; ``row_number() <= m`` keeps the smallest
    keys per category, limited per partition before the shuffle.
    """
    eligible = (enriched.where(F.col("call_category").isNotNull() & F.col("call_id").isNotNull())
                .select("call_category", "call_id").distinct()
                .join(labels.select("call_id"), on="call_id", how="left_anti"))
    key = F.xxhash64(F.col("call_category"), F.col("call_id"), F.lit(seed))
    rank = F.row_number().over(Window.partitionBy("call_category").orderBy(key, F.col("call_id")))
    return eligible.withColumn("_r", rank).where(F.col("_r") <= per_category).select("call_category", "call_id")
