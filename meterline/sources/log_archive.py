"""A lasting copy of a message log whose broker deletes old messages.

An archive is a log folder with one folder for each run.  A run copies what it
still sees of its own hour and the hour before, and appends only messages that
the archive lacks.  So a run that stopped can be repeated at any time, and one
that was left out is made up for by the next.  What is archived is never
touched again.

:func:`meterline.sources.message_log.read_log` reads an archive like any log.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import MESSAGE_LOG_SCHEMA
from meterline.sources.message_log import path_exists, read_log

MESSAGE = ["topic", "partition_id", "msg_offset"]
HOUR = timedelta(hours=1)


def _run_folder(archive: str, hour: datetime) -> str:
    return f"{archive.rstrip('/')}/run_hour={hour:%Y-%m-%d_%H}"


def archive_run(log: DataFrame, archive: str, hour: datetime) -> None:
    """Archive the messages published in the clock hour that starts at ``hour`` or the one before.

    The same messages are seen only by this run and its neighbours, so no other
    part of the archive is read, however long it is.  A message that the log
    holds more than once is archived once.
    """
    spark = log.sparkSession
    published = F.col("publish_time").cast("timestamp_ntz")
    seen = log.withColumn("publish_time", published).where(
        (F.col("publish_time") >= F.lit(hour - HOUR).cast("timestamp_ntz"))
        & (F.col("publish_time") < F.lit(hour + HOUR).cast("timestamp_ntz"))).dropDuplicates(MESSAGE)
    near = [folder for run in (hour - HOUR, hour, hour + HOUR)
            if path_exists(spark, folder := _run_folder(archive, run))]
    if near:
        keys = T.StructType([MESSAGE_LOG_SCHEMA[name] for name in MESSAGE])
        seen = seen.join(spark.read.schema(keys).parquet(*near), MESSAGE, "left_anti")
    seen.select(*log.columns).write.mode("append").parquet(_run_folder(archive, hour))


def archive_hour_by_hour(log: DataFrame, archive: str) -> None:
    """Archive a log as scheduled runs would, one for each clock hour with messages."""
    hour = F.date_trunc("hour", F.col("publish_time")).cast("timestamp_ntz")
    for start in sorted(r[0] for r in log.select(hour).distinct().collect()):
        archive_run(log, archive, start)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived messages, each with the hour of the run that first saw it."""
    if not path_exists(spark, archive):
        return spark.createDataFrame([], MESSAGE_LOG_SCHEMA).withColumn("run_hour", F.lit(None).cast("timestamp_ntz"))
    return read_log(spark, archive).withColumn(
        "run_hour", F.to_timestamp_ntz(F.col("run_hour"), F.lit("yyyy-MM-dd_HH")))
