"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: date parts are taken in UTC, stored timestamps stay
# plain microseconds so that file statistics can prune on them, and AQE may
# coalesce small shuffles and split skewed join partitions at run time.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task that writes a few days keeps their files open side by side, and need not sort its trips by day.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Rows hold whole documents; small batches bound the memory of Python workers.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply JOB_SETTINGS to a session and return it.

    Python workers also get the folder this package was imported from on
    their path, so they find it where it is neither installed nor shipped
    with --py-files but lies in the same place, as in local mode.
    """
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    folder = str(Path(__file__).resolve().parents[1])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*filter(None, paths), folder])
    return spark


def build_session(app_name: str = "skyfare", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by spark.checkpoint.dir.

    Jobs keep their layer tables and checkpoints below it, so every executor
    sees them and they outlive a lost executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach "
        "(for example an object-store or HDFS path) before running jobs that write tables"
    )


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/skyfare/{name}-{uuid.uuid4().hex[:12]}"
