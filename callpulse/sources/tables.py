"""Reading and storing the raw and derived tables.

Raw tables live as ``<data_dir>/<name>.parquet``. Reads project the declared columns
in declared order and cast to the declared types, so column pruning and filters
still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callpulse.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` to ``schema``: declared order, declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = RAW_TABLES.get(name)
    return conform(df, schema) if schema is not None else df


def store_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a scan of what was written.

    Reading the stored files back cuts the lineage: later plans start from the
    table instead of recomputing (and re-labelling) it, and a lost executor only
    costs a re-read.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
