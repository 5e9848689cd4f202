"""Session settings the library relies on, and where it may write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every stored time is a UTC wall-clock value (``timestamp_ntz``). Casts to
    zoned timestamps, hour-of-day extraction and date truncation must all read
    those values as UTC, whatever zone the caller's session had.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state between runs write below it, so the
    folder must be visible to every executor (HDFS, S3, a shared mount).
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/changewatch/{name}-{uuid.uuid4().hex}"
