"""Structured Streaming loads of the message log.

The log is read as a stream (a Kafka topic, or a folder of log files), so a
load keeps up with new messages instead of re-reading everything.  Progress
lives in a checkpoint folder: a restart on the same checkpoint resumes after
the last committed batch, and the file sink's commit log makes the output
exactly-once, so restarts neither lose nor repeat messages.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators import metrics
from meterline.operators.cleaning import conform_trips, derive_trip_values
from meterline.operators.decode import decode_trips
from meterline.schemas import DURATION, HOURLY_STAT_COLUMNS, MESSAGE_LOG_SCHEMA
from meterline.session import prepare_session, shared_dir
from meterline.sources.message_log import path_exists

MESSAGE_KEYS = ("partition_id", "msg_offset")


def read_log_stream(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    """Stream the files of a Parquet log folder, a few files per micro-batch."""
    prepare_session(spark)
    return (spark.readStream.schema(MESSAGE_LOG_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      max_offsets_per_batch: int = 1_000_000) -> DataFrame:
    """Stream a Kafka topic in the log's column layout."""
    prepare_session(spark)
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .option("maxOffsetsPerTrigger", max_offsets_per_batch).load())
    return raw.select(F.col("topic"), F.col("partition").alias("partition_id"),
                      F.col("offset").alias("msg_offset"),
                      F.col("timestamp").cast("timestamp_ntz").alias("publish_time"),
                      F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))


def clean_trip_stream(messages: DataFrame) -> DataFrame:
    """Clean trip rows of a message stream, keyed by message.

    A trip of any duration has its place, so that no message stops the stream.
    """
    return conform_trips(derive_trip_values(decode_trips(messages, MESSAGE_KEYS), MESSAGE_KEYS),
                         MESSAGE_KEYS, DURATION)


def load_clean_trips(messages: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append the clean trips of a message stream to a date-partitioned folder.

    Runs every message available now, in bounded batches, then stops; run
    it again on the same checkpoint to pick up what arrived since.
    """
    query = (clean_trip_stream(messages).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).partitionBy("pickup_date")
             .outputMode("append").trigger(availableNow=True).start(out_path))
    query.awaitTermination()


def hourly_stats_stream(messages: DataFrame) -> DataFrame:
    """Running hourly statistics of a message stream (no watermark).

    The exact sums and counts per date and hour are the streaming state; the
    rounded means are derived from them, so the final table equals the batch
    result whatever the arrival order.
    """
    values = derive_trip_values(decode_trips(messages, ()))
    return metrics.hourly_trip_stats(values)


def update_hourly_stats(messages: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep an hourly table current: each batch rewrites the changed hours.

    The aggregation runs in update mode; every batch merges the hours it
    changed into the table at ``out_path`` (rewriting the affected date
    folders only), and the aggregation state lives in ``checkpoint``.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*HOURLY_STAT_COLUMNS).persist()
        try:
            dates = changed.select("pickup_date").distinct()
            rows = changed
            if path_exists(spark, out_path):
                current = spark.read.parquet(out_path).select(*HOURLY_STAT_COLUMNS)
                keep = (current.join(dates, "pickup_date", "left_semi")
                        .join(changed, ["pickup_date", "pickup_hour"], "left_anti"))
                rows = keep.unionByName(changed).checkpoint(eager=True)
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("pickup_date").parquet(out_path))
        finally:
            changed.unpersist()

    shared_dir(messages.sparkSession)
    query = (hourly_stats_stream(messages).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(merge)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def trip_layout() -> Column:
    """The layout a trip was recorded in: zone ids are positive, and the
    longitudes of the other layout are negative or, if unknown, 0."""
    located = F.greatest("pickup_location", "dropoff_location") > 0
    return F.when(located, F.lit("zone")).otherwise(F.lit("longitude"))


def emit_hourly_with_watermark(messages: DataFrame, out_path: str, checkpoint: str,
                               delay: timedelta = timedelta(hours=2), reached: float = 0.97) -> None:
    """Write each hour's statistics exactly once, when the watermark passes its end.

    Each layout has its own publisher, which can be years behind the other, so
    each has a watermark and hours of its own.  The watermark is the time that
    the share ``reached`` of a batch's pickups does not exceed, minus ``delay``;
    single trips with a wrong date do not move it unless a batch is tiny.

    Below ``out_path``, ``trips`` holds every clean trip once; those that came
    after their hour had been written are marked ``late`` and are in no
    statistics.  ``hourly`` holds the hours written, by ``layout``.  Trips that
    are neither late nor in a written hour are still open.  ``closed`` holds,
    for each batch and layout, the time before which all hours are written.

    A batch writes folders of its own and replaces them when it is repeated
    after a stop, so nothing is lost or written twice.
    """
    values = (derive_trip_values(decode_trips(messages, MESSAGE_KEYS), MESSAGE_KEYS)
              .withColumn("layout", trip_layout()))

    def place(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closed = closed_before(spark, out_path, batch_id - 1)
        own = f"{out_path}/trips/batch={batch_id}"
        late = _any_of((F.col("layout") == layout) & (F.col("pickup_dt") < _wall_clock(time))
                       for layout, time in closed.items())
        (batch.withColumn("late", late)
         .write.mode("overwrite").partitionBy("late", "pickup_date").parquet(own))
        now_closed = dict(closed)
        for layout, time in (spark.read.schema(batch.schema).parquet(own).groupBy("layout")
                             .agg(F.percentile_approx("pickup_dt", reached)).collect()):
            passed = (time - delay).replace(minute=0, second=0, microsecond=0)
            now_closed[layout] = max(closed.get(layout, passed), passed)
        closing = (placed_trips(spark, out_path, batch.schema)
                   .where((F.col("batch") <= batch_id) & ~F.col("late"))
                   .where(_any_of(_between(layout, closed.get(layout, datetime(1, 1, 1)), time)
                                  for layout, time in now_closed.items())))
        (metrics.hourly_trip_stats(closing, ["layout", "pickup_date", "pickup_hour"])
         .write.mode("overwrite").parquet(f"{out_path}/hourly/batch={batch_id}"))
        (spark.createDataFrame(list(now_closed.items()), "layout string, closed_before timestamp_ntz")
         .write.mode("overwrite").parquet(f"{out_path}/closed/batch={batch_id}"))

    query = (values.writeStream.option("checkpointLocation", checkpoint).foreachBatch(place)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def closed_before(spark: SparkSession, out_path: str, batch_id: int) -> dict[str, datetime]:
    """For each layout seen, the time before which all hours were written when a batch was done."""
    if batch_id < 0:
        return {}
    return dict(map(tuple, spark.read.parquet(f"{out_path}/closed/batch={batch_id}").collect()))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def _between(layout: str, start: datetime, end: datetime) -> Column:
    """Trips of a layout from ``start`` to before ``end``; the dates prune folders."""
    first, last = _wall_clock(start), _wall_clock(end)
    return ((F.col("layout") == layout) & F.col("pickup_date").between(first.cast("date"), last.cast("date"))
            & (F.col("pickup_dt") >= first) & (F.col("pickup_dt") < last))


def placed_trips(spark: SparkSession, out_path: str, trip_schema: T.StructType) -> DataFrame:
    """The trips that a watermarked stream has stored, with ``batch`` and ``late``."""
    schema = T.StructType([*trip_schema.fields, T.StructField("batch", T.LongType()),
                           T.StructField("late", T.BooleanType())])
    return spark.read.schema(schema).parquet(f"{out_path}/trips")


def _wall_clock(time: datetime) -> Column:
    """A time without a zone; as text, it passes no zone on its way."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")
