"""Jobs over the message log: reading, decoding, cleaning and statistics.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import cleaning, metrics
from meterline.plans.common import (MESSAGE_KEYS, clean_trips, message_log,
                                    parsed_messages, trip_values)
from meterline.session import new_work_dir
from meterline.sources import message_log as logs


def message_log_snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log as one bounded table, end offsets fixed at the start."""
    return logs.snapshot_read(message_log(spark, data_dir))


def require_nonempty_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the message count; raises on an empty log."""
    count = logs.require_nonempty(logs.snapshot_read(message_log(spark, data_dir)))
    return spark.createDataFrame([(count,)], "message_count bigint")


def message_partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset bounds, counts and publish times of each log partition."""
    return logs.partition_offsets(message_log(spark, data_dir))


def json_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine typed trip fields of every message."""
    from meterline.operators.decode import decode_messages
    return decode_messages(message_log(spark, data_dir))


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff timestamps of every message (null when invalid)."""
    return parsed_messages(message_log(spark, data_dir)).select(
        *MESSAGE_KEYS, "pickup_dt", "dropoff_dt")


def trip_validity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaning rule evaluated per message."""
    return cleaning.validity_flags(parsed_messages(message_log(spark, data_dir)))


def clean_trips_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trip rows of the log, keyed by message."""
    return clean_trips(message_log(spark, data_dir))


def _reasons(spark: SparkSession, data_dir: str, keep: tuple[str, ...]) -> DataFrame:
    parsed = parsed_messages(message_log(spark, data_dir), keep, with_object_flag=True)
    return parsed.withColumn("reason", cleaning.rejection_reason(F.col("is_object")))


def rejection_counts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages counted by the first cleaning rule they fail ('kept' if none)."""
    return (_reasons(spark, data_dir, MESSAGE_KEYS).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def quarantine_messages(log: DataFrame, folder: str) -> DataFrame:
    """Write every rejected message with its reason to ``folder``; return them."""
    parsed = parsed_messages(log, ("partition_id", "msg_offset", "msg_value"),
                             with_object_flag=True)
    rejected = (parsed.withColumn("reason", cleaning.rejection_reason(F.col("is_object")))
                .where(F.col("reason") != "kept")
                .select("partition_id", "msg_offset", "reason", "msg_value"))
    rejected.write.mode("append").partitionBy("reason").parquet(folder)
    return (log.sparkSession.read.schema(rejected.schema).parquet(folder)
            .select("partition_id", "msg_offset", "reason", "msg_value"))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set rejected messages aside in a quarantine folder, with reasons."""
    folder = new_work_dir(spark, "quarantine")
    return quarantine_messages(message_log(spark, data_dir), folder)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each load stage: read, decoded, with valid times, clean."""
    parsed = parsed_messages(message_log(spark, data_dir), (), with_object_flag=True)
    return parsed.agg(
        F.count(F.lit(1)).alias("messages_read"),
        F.count_if(F.col("is_object")).alias("decoded"),
        F.count_if(cleaning.complete_flag()).alias("complete"),
        F.count_if(cleaning.kept_flag()).alias("clean"))


def repeated_values(log: DataFrame) -> DataFrame:
    """Message values held more than once, with their publish-time range.

    Values are compared byte for byte, but first a 64-bit hash of each value
    is counted: only values whose hash repeats can repeat, so the exact
    grouping shuffles those few candidates instead of every value.
    """
    hashed = log.select(F.xxhash64("msg_value").alias("h"), "msg_value", "publish_time")
    candidates = (hashed.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= 2).select("h"))
    return (hashed.join(candidates, "h", "left_semi").groupBy("msg_value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"))
        .where(F.col("copies") >= 2))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values held more than once, with their publish-time range."""
    return repeated_values(message_log(spark, data_dir))


def hourly_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics of the clean trips of the log."""
    return metrics.hourly_trip_stats(trip_values(message_log(spark, data_dir), ()))


def hourly_stats_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics ordered by date, then hour."""
    return metrics.sorted_hourly(hourly_trip_stats(spark, data_dir))


def daily_summary_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary a fresh load of the log would serve."""
    return metrics.daily_summary(hourly_trip_stats(spark, data_dir))


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: trips, trip-weighted mean fare and revenue."""
    return metrics.daily_trip_summary(clean_trips(message_log(spark, data_dir), ()))
