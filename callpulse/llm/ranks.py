"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.llm.stored import stored

CHUNKS = 1024


def running_start(rows: DataFrame, group: str, order: list[str], amount: Column | int = 1) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over the rows of the same group that come before.

    Rows of a group are dealt into 1,024 chunks by a hash of ``order`` and sorted by it within
    each, so that a group holding most rows is still summed by many tasks. ``group`` must not be
    null. Rows equal in ``order`` get different, adjoining places.
    """
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(CHUNKS)).cast("int")) \
               .withColumn("amount", F.lit(amount).cast("long") if isinstance(amount, int) else amount)
    before = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(rows.groupBy(group, "chunk").agg(F.sum("amount").alias("chunk_total"))
                     .select(group, "chunk", F.coalesce(F.sum("chunk_total").over(before), F.lit(0)).alias("offset")),
                     "chunk-offsets")
    within = Window.partitionBy(group, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("amount").over(within), F.lit(0)))
            .join(offsets, [group, "chunk"])
            .withColumn("start", F.col("offset") + F.col("inside"))
            .drop("chunk", "amount", "inside", "offset"))
