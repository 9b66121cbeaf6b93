"""Incremental refresh of labelled calls.

Labelling is the costly part of enrichment, so stored labels are kept wherever the transcript is the
same. A change feed names the calls that changed: only those are compared and, where their text is
new, labelled. Customer profiles are joined when the table is read, so changed names, regions and
tiers show on old calls without touching them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.operators.enrich import Labeller, label_calls, lexicon_labeller
from callpulse.session import new_work_path
from callpulse.sources.tables import store_table

LABELS = ["overall_sentiment", "call_category"]


def fingerprint(text: Column) -> Column:
    return F.sha2(text, 256)


def merge_labelled(labeller: Labeller | None = None) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge of the deciding changes of a call feed into labelled calls.

    An edited call whose ``(call_id, transcript)`` is already stored keeps its labels; other inserted
    and edited ones are labelled. Only rows of changed calls are compared by text.
    """
    def merge(old: DataFrame, latest: DataFrame) -> DataFrame:
        ids = latest.select("call_id")
        edited = latest.where(F.col("op").isin("insert", "update")).select("call_id", "customer_id", "call_date", "transcript")
        known = (old.join(ids, "call_id", "left_semi").groupBy("call_id", "transcript")
                 .agg(F.min(F.struct(*LABELS)).alias("labels")))
        matched = edited.join(known, ["call_id", "transcript"], "left")
        reused = matched.where("labels IS NOT NULL").select(*edited.columns, "labels.*")
        fresh = label_calls(matched.where("labels IS NULL"), labeller)
        return old.join(ids, "call_id", "left_anti").unionByName(reused).unionByName(fresh)
    return merge


def refresh_labels(stored: DataFrame, calls: DataFrame, version: int, labeller: Labeller | None = None) -> DataFrame:
    """The labels of each distinct ``(call_id, transcript)`` of ``calls`` under labeller ``version``.

    ``stored`` has ``call_id``, ``transcript_sha256``, ``labeller_version`` and both labels. Its labels
    of the same version stay; only the other calls are labelled (``relabelled``).
    """
    hashed = calls.select("call_id", "transcript", fingerprint(F.col("transcript")).alias("transcript_sha256"))
    valid = stored.where(F.col("labeller_version") == version).select(
        F.col("call_id").alias("_id"), F.col("transcript_sha256").alias("_fp"), F.struct(*LABELS).alias("_labels"))
    keys = hashed.select("call_id", "transcript_sha256").distinct()
    same = keys["call_id"].eqNullSafe(valid["_id"]) & keys["transcript_sha256"].eqNullSafe(valid["_fp"])
    kept = keys.join(valid, same)
    # Stored, so that its size is known: a short list is sent to the texts instead of shuffling them.
    outdated = store_table(keys.join(valid, same, "left_anti").toDF("_id", "_fp"), new_work_path(calls.sparkSession, "outdated_labels"))
    texts = hashed.join(outdated, hashed["call_id"].eqNullSafe(outdated["_id"])
                        & hashed["transcript_sha256"].eqNullSafe(outdated["_fp"]), "left_semi")
    fresh = (labeller or lexicon_labeller)(texts).drop("transcript").distinct()
    columns = ["call_id", "transcript_sha256", F.lit(version).cast("long").alias("labeller_version")]
    return kept.select(*columns, "_labels.*", F.lit(False).alias("relabelled")).unionByName(
        fresh.select(*columns, *LABELS, F.lit(True).alias("relabelled")))


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per key whose row differs: ``added``, ``removed`` or ``changed`` and the names
    of the differing columns in table order (NULLs compare equal).

    Both sides must be unique on ``key``; a full outer join pairs them.
    """
    cols = [c for c in before.columns if c != key]
    b = before.select(key, F.struct(*cols).alias("_b"))
    a = after.select(key, F.struct(*cols).alias("_a"))
    joined = b.join(a, on=key, how="full_outer")
    diff = F.filter(F.array(*[F.when(~F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}")), F.lit(c)) for c in cols]),
                    lambda x: x.isNotNull())
    change = (F.when(F.col("_b").isNull(), "added").when(F.col("_a").isNull(), "removed")
              .when(F.size(diff) > 0, "changed"))
    empty = F.array().cast("array<string>")
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select(key, "change",
                    F.when(F.col("change") == "changed", diff).otherwise(empty).alias("changed_columns")))
