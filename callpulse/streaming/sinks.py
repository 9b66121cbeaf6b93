"""Keyed streaming results, kept in bucketed tables.

Each micro-batch rewrites the buckets that its keys fall into and publishes the next version of the
table, so a reader scans current rows only, not the history of all batches. The version is named
after the batch: a batch that is repeated after a failure starts from the version before it and gives
the same table. Versions that this run wrote and no reader needs any more are removed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from callpulse.sources.buckets import BucketedTable


#: The version of a table before the first batch; it sorts before those of batches.
BASE_VERSION = "base"


def replace_rows(keys: tuple[str, ...]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge by which a changed row takes the place of the stored one with equal keys, NULLs equal."""
    def merge(old: DataFrame, changes: DataFrame) -> DataFrame:
        same = reduce(lambda a, b: a & b, [old[key].eqNullSafe(changes[key]) for key in keys])
        return old.join(changes, same, "left_anti").unionByName(changes)
    return merge


def batch_version(batch_id: int) -> str:
    return f"batch-{batch_id:020d}"


def table_writer(table: BucketedTable, merge: Callable[[DataFrame, DataFrame], DataFrame]):
    """A ``foreachBatch`` function that merges each batch into ``table``."""
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        made.append(table.update(batch, merge, batch_version(batch_id)))
        batch.unpersist()
        made[:] = table.retire(batch.sparkSession, made)
    return write
