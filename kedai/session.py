"""Spark session settings and the shared folder that jobs write into.

Jobs that persist intermediate tables (staging snapshots, quarantine, lineage cuts)
write below the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. The
folder is read from the session; it is never invented on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every kedai job relies on: UTC calendar days, ANSI arithmetic, and
# adaptive execution so joins re-plan at runtime and hot keys get split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
}


def build_session(master: str | None = None, app_name: str = "kedai",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with kedai's settings.

    ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    if checkpoint_dir and shared_dir(spark, required=False) is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared folder for checkpoints and job tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    if required:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job tables")
    return None


def new_job_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/kedai/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/kedai/rdd-checkpoints")
