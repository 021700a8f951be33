"""Session helpers: building a session for local runs and locating work folders.

Operators never create or stop a session; callers own it.  Jobs that write
intermediate or output data under a shared folder take it from the session's
``spark.checkpoint.dir`` setting, which on a cluster names a folder every
executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with adaptive execution and UTC session time.

    ``checkpoint_dir`` is applied only when the session has none yet.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cartlens")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir_setting(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir_setting(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts; fails when unset."""
    value = shared_dir_setting(spark)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder all executors can reach"
        )
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder, one per call."""
    return f"{shared_dir(spark)}/cartlens/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at the shared folder if needed."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
