"""Session settings that the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Trip times carry no zone; every job pins the session to UTC so that dates,
#: hours and durations are plain wall-clock arithmetic.
SESSION_TIME_ZONE = "UTC"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs to a session it may not own."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    # A value too large for its stored type must fail the job, not turn null.
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a private folder, so tests can run anywhere; a cluster
    session without it is an error, because a machine-local folder would not
    be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="meterline-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/meterline/{name}-{uuid.uuid4().hex[:12]}"
