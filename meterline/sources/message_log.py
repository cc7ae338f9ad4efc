"""The message log: a topic of keyless JSON trip records.

A log is read either from Kafka or from a folder of Parquet files holding the
same columns a Kafka read gives (``topic``, ``partition_id``, ``msg_offset``,
``publish_time``, ``msg_key``, ``msg_value`` and optional ``headers``).  The
batch load reads the log as one bounded snapshot whose end offsets are fixed
once, when the read starts, so every later use in the job sees the same
messages even if the log keeps growing.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_COLUMNS = ["topic", "partition_id", "msg_offset", "publish_time",
               "msg_key", "msg_value"]

#: Kafka message headers, used to carry where a published record came from.
HEADERS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))


class EmptyLogError(RuntimeError):
    """Raised when a load is asked to run on a log without messages."""


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet message log folder (or file)."""
    return spark.read.parquet(path)


def broker_offsets(spark: SparkSession, servers: str, topic: str) -> dict[int, tuple[int, int]]:
    """First and end offset of every partition of a topic, empty ones included.

    The brokers answer from their metadata; no message is read.
    """
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.HashMap()
    settings.put("bootstrap.servers", servers)
    for role in ("key", "value"):
        settings.put(f"{role}.deserializer", "org.apache.kafka.common.serialization.ByteArrayDeserializer")
    consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(settings)
    try:
        partitions = jvm.java.util.ArrayList()
        for info in consumer.partitionsFor(topic):
            partitions.add(jvm.org.apache.kafka.common.TopicPartition(topic, info.partition()))
        first, end = consumer.beginningOffsets(partitions), consumer.endOffsets(partitions)
        return {p.partition(): (first[p], end[p]) for p in partitions}
    finally:
        consumer.close()


def offset_options(topic: str, offsets: dict[int, tuple[int, int]]) -> dict[str, str]:
    """Reader options for exactly the messages between fixed offsets.

    Both ends name every partition, as the reader refuses a partial list.
    """
    return {option: json.dumps({topic: {str(p): bounds[end] for p, bounds in sorted(offsets.items())}})
            for end, option in enumerate(("startingOffsets", "endingOffsets"))}


def read_kafka_log(spark: SparkSession, servers: str, topic: str,
                   min_partitions: int | None = None) -> DataFrame:
    """Read a Kafka topic as a log table, with its offsets fixed at the start.

    A recomputed task never sees messages that arrived after the job began,
    and fails if retention has since deleted some that belong to it.
    """
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .options(**offset_options(topic, broker_offsets(spark, servers, topic))))
    if min_partitions:
        # Split large topic partitions into several Spark tasks.
        reader = reader.option("minPartitions", str(min_partitions))
    raw = reader.load()
    return raw.select(
        F.col("topic"), F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("publish_time"),
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))


def partition_offsets(log: DataFrame) -> DataFrame:
    """Per topic and partition: offset bounds, message count, publish times."""
    return (log.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish")))


def snapshot(log: DataFrame) -> DataFrame:
    """Bound the log at the end offsets it has now, partition by partition.

    The bounds are one small row per partition, gathered once to the driver
    and applied as a literal map, so the snapshot needs no join and a
    partition created later is excluded as well.
    """
    return up_to(log, log.groupBy("topic", "partition_id")
                 .agg(F.max("msg_offset").alias("last_offset")).collect())


def up_to(log: DataFrame, ends: list) -> DataFrame:
    """The messages up to the ``last_offset`` of each listed topic partition."""
    if not ends:
        return log.limit(0)
    pairs: list[Column] = []
    for end in ends:
        pairs += [F.lit(f"{end['topic']}\u0000{end['partition_id']}"), F.lit(end["last_offset"])]
    key = F.concat_ws("\u0000", F.col("topic"), F.col("partition_id").cast("string"))
    return log.where(F.col("msg_offset") <= F.element_at(F.create_map(*pairs), key))


def snapshot_read(log: DataFrame) -> DataFrame:
    """The snapshot columns a load works on."""
    return snapshot(log).select("partition_id", "msg_offset", "publish_time",
                                "msg_value")


def require_nonempty(log: DataFrame) -> int:
    """Count the messages of a log, raising :class:`EmptyLogError` if none."""
    count = log.count()
    if count == 0:
        raise EmptyLogError("the message log holds no messages; nothing to load")
    return count


def append_messages(messages: DataFrame, path: str, topic: str,
                    partitions: int = 4) -> None:
    """Append keyless messages to a Parquet log folder.

    ``messages`` holds ``msg_value`` (binary) and may hold ``headers``.  Each
    Spark partition publishes to one log partition, and offsets continue after
    the largest offset already in the log, so they are unique and increase
    within every log partition.
    """
    spark = messages.sparkSession
    start = 0
    if path_exists(spark, path):
        last = spark.read.parquet(path).agg(F.max("msg_offset")).first()[0]
        start = 0 if last is None else last + 1
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    if "headers" not in messages.columns:
        messages = messages.withColumn("headers", F.lit(None).cast(HEADERS_TYPE))
    out = messages.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition_id"),
        (F.lit(start) + F.monotonically_increasing_id()).alias("msg_offset"),
        F.lit(now).cast("timestamp_ntz").alias("publish_time"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("msg_value"),
        F.col("headers"),
    )
    out.write.mode("append").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def header_value(name: str) -> Column:
    """The text of one message header, by key."""
    hit = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.element_at(hit, 1)["value"].cast("string")


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish keyless messages (``msg_value``, optional ``headers``) to Kafka.

    Every message is acknowledged by all in-sync replicas before the write
    counts as done; Spark retries failed tasks, so a message may be sent
    again after a failure, never lost.
    """
    cols = [F.col("msg_value").alias("value")]
    if "headers" in messages.columns:
        cols.append(F.col("headers"))
    (messages.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic)
     .option("kafka.acks", "all").option("kafka.retries", "5").save())
