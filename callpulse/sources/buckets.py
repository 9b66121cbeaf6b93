"""Stored tables of which a refresh rewrites only the parts that it touches.

Rows are dealt into buckets by a hash of their key. Every version of the table is a list saying, for
each bucket, the folder that holds its rows: a new version writes the buckets that changed and names
the old folders for all others. Like a table replaced in full, it is published by creating a marker
once everything is written, so readers see the old or the new version, never a mix.

    <root>/data/<version>/bucket=<n>/   rows of the buckets written by a version
    <root>/_lists/<version>             where the rows of each bucket are
    <root>/_published/<version>         marker
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callpulse.sources.versioned import file_system, new_version, published_versions


@dataclass(frozen=True)
class BucketedTable:
    """A table at ``root`` dealt into ``buckets`` by its ``keys``; null keys share one."""
    root: str
    keys: tuple[str, ...]
    schema: T.StructType
    buckets: int = 32

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def folders(self, spark: SparkSession, version: str | None) -> dict[int, str]:
        """The version that wrote each bucket's rows; buckets without rows are missing."""
        if version is None:
            return {}
        fs, path = file_system(spark, f"{self.root}/_lists/{version}")
        stream = fs.open(path)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {int(bucket): wrote for bucket, wrote in json.loads(text).items()}

    def latest(self, spark: SparkSession, before: str | None = None) -> str | None:
        """The newest published version, or the newest one older than ``before``."""
        versions = [v for v in published_versions(spark, self.root) if before is None or v < before]
        return versions[-1] if versions else None

    def _scan(self, spark: SparkSession, folders: dict[int, str]) -> DataFrame:
        paths = [f"{self.root}/data/{wrote}/bucket={bucket}" for bucket, wrote in folders.items()]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of the newest version; none before the first one."""
        return self._scan(spark, self.folders(spark, self.latest(spark)))

    def written(self, spark: SparkSession, version: str) -> DataFrame:
        """The rows of the buckets that a version wrote, which hold all that it changed."""
        return self._scan(spark, {b: wrote for b, wrote in self.folders(spark, version).items() if wrote == version})

    def _publish(self, rows: DataFrame, version: str, others: dict[int, str]) -> None:
        spark = rows.sparkSession
        rows.select(*self.schema.names, self.bucket().alias("bucket")).write.mode("overwrite") \
            .partitionBy("bucket").parquet(f"{self.root}/data/{version}")
        fs, data = file_system(spark, f"{self.root}/data/{version}")
        names = [status.getPath().getName() for status in fs.listStatus(data)]
        folders = others | {int(name.removeprefix("bucket=")): version for name in names if name.startswith("bucket=")}
        stream = fs.create(file_system(spark, f"{self.root}/_lists/{version}")[1], True)
        stream.write(bytearray(json.dumps(folders), "utf-8"))
        stream.close()
        fs.create(file_system(spark, f"{self.root}/_published/{version}")[1], True).close()

    def replace(self, rows: DataFrame, version: str | None = None) -> str:
        """Write all rows anew; large buckets are split over tasks."""
        version = version or new_version()
        dealt = rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
        self._publish(dealt, version, {})
        return version

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
               version: str | None = None) -> str:
        """Bring the table up to date with ``changes``, which have the key columns.

        ``merge(old, changes)`` gives the new rows of the buckets that the changes fall into, from
        their old ones; no other bucket is read or written. A ``version`` written again, as when a
        stream repeats its last batch, starts from the version before it and gives the same table.
        """
        spark, version = changes.sparkSession, version or new_version()
        folders = self.folders(spark, self.latest(spark, before=version))
        touched = {row[0] for row in changes.select(self.bucket()).distinct().collect()}
        old = self._scan(spark, {bucket: wrote for bucket, wrote in folders.items() if bucket in touched})
        self._publish(merge(old, changes), version, {b: wrote for b, wrote in folders.items() if b not in touched})
        return version

    def retire(self, spark: SparkSession, made: list[str], keep: int = 3) -> list[str]:
        """Remove what only outdated versions among ``made``, those that this run wrote, still hold.

        The newest ``keep`` versions stay readable, and so does whatever other runs wrote. Returns the
        versions of ``made`` that still have files.
        """
        published = published_versions(spark, self.root)
        needed = {(bucket, wrote) for version in published[-keep:] for bucket, wrote in self.folders(spark, version).items()}
        left = []
        for version in made:
            if version in published[-keep:]:
                left.append(version)
                continue
            fs, marker = file_system(spark, f"{self.root}/_published/{version}")
            fs.delete(marker, False)
            fs.delete(file_system(spark, f"{self.root}/_lists/{version}")[1], False)
            folder = file_system(spark, f"{self.root}/data/{version}")[1]
            buckets = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("bucket=")]
            unused = [path for path in buckets if (int(path.getName().removeprefix("bucket=")), version) not in needed]
            for path in unused if len(unused) < len(buckets) else [folder]:
                fs.delete(path, True)
            if len(unused) < len(buckets):
                left.append(version)
        return left
