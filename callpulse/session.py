"""Session construction and the shared work folder.

Jobs that store tables (enrichment, insights, streaming sinks and checkpoints) write
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage on a cluster. Only a local-mode session without the setting gets a
private temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "callpulse", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes, coalesces small shuffle
    partitions and splits skewed join partitions; the session time zone is UTC so
    that dates and timestamps read the same everywhere.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The session setting wins. If it is unset and the session runs in local mode, a
    private temporary folder is created and registered as the checkpoint folder.
    On a cluster an unset folder is an error, since a machine-local path would not
    survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="callpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run of a job."""
    return os.path.join(checkpoint_base(spark), "callpulse", f"{name}-{uuid.uuid4().hex[:12]}")
