"""Intermediate tables in the shared checkpoint folder.

Writing an intermediate result and scanning it back cuts its lineage: a lost executor costs a
re-read, numbers given to rows stay what they were, and later plans know the table's size.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from callpulse.session import new_work_path


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, *partition_by: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` under the shared folder and return a scan of it; the files go when Python ends.

    ``free_shuffles`` lets go of the shuffled data behind ``df`` once it is written, not at some later time.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    if free_shuffles:
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # The setting is read when a DataFrame is planned, so the one to write is made under it.
        df.select("*").write.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table that ``stored`` made in this run, if the session still lives."""
    context = spark.sparkContext
    if context._jsc is not None:
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
