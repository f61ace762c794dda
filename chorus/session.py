"""Spark session settings and shared work folders.

The library never picks a storage location on its own: jobs that persist
intermediate tables take a folder argument, and ``work_folder`` hands out
fresh sub-folders of the cluster's shared checkpoint directory
(``spark.checkpoint.dir``) for callers that want one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC calendar arithmetic and runtime
# re-planning of joins, partition counts and skewed partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "chorus",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the cluster configuration."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for the cluster")
    return root.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/chorus-{label}-{uuid.uuid4().hex[:12]}"
