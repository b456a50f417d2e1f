"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Window bounds are rendered as UTC text and month labels come from the
    report's own text, so every job runs in a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and lineage cuts go there, because every
    executor (and a restarted driver) must be able to reach them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below :func:`shared_dir`."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def table(spark: SparkSession, folder: str, name: str):
    """Read the Parquet table ``name`` from a folder of landed tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
