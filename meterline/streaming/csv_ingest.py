"""Incremental ingest: publish landed files as they arrive.

Landed files of one layout are read as a file stream, a bounded number of
files per micro-batch.  Each batch is mapped, pre-filtered, filled, encoded
and appended to the message log before the next batch starts.  The stream's
checkpoint records which files are done, so a restart publishes only files
not yet processed, and a file added later is picked up by the next run.

A batch's messages go to their own folder of the log, named by batch id and
overwritten if the batch is replayed after a failure, so a replay never
publishes a record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators import ingest
from meterline.session import prepare_session
from meterline.sources import csv_files
from meterline.sources.message_log import path_exists

LOG_PARTITIONS = 4
#: First log partition of each layout; no two layouts share one.
FIRST_PARTITION = {"lonlat": 0, "zone": LOG_PARTITIONS}


def landed_row_schema(columns: list[str]) -> T.StructType:
    """All-text schema of a layout's raw rows, with their origin columns."""
    fields = [T.StructField(c, T.StringType()) for c in columns if c not in csv_files.ROW_KEYS]
    return T.StructType(fields + [T.StructField("source_file", T.StringType()),
                                  T.StructField("line_no", T.LongType())])


def read_landed_rows(spark: SparkSession, folder: str, schema: T.StructType,
                     files_per_batch: int = 4) -> DataFrame:
    """Stream the raw-row files landed in ``folder`` (Parquet, all text)."""
    prepare_session(spark)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def next_offset(spark: SparkSession, log_path: str, batch_id: int) -> int:
    """The offset after those of all batches before ``batch_id``; a batch that
    is published again after a stop gets the same offsets as before.

    Offsets grow from batch to batch, so only the last batch that published
    anything is read, however long the log is."""
    for earlier in range(batch_id - 1, -1, -1):
        folder = f"{log_path}/batch={earlier}"
        if path_exists(spark, folder):
            last = spark.read.schema("msg_offset bigint").parquet(folder).agg(F.max("msg_offset")).first()[0]
            if last is not None:
                return last + 1
    return 0


def publish_batches(rows: DataFrame, layout: str, landing: DataFrame, log_path: str,
                    checkpoint: str, topic: str) -> None:
    """Publish every landed file available now; stop when all are done.

    ``landing`` is the catalog of landed files with their header lines; a
    batch holding rows of a file whose header is not ok fails the stream
    before anything of that batch is published.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        mapped = csv_files.mapped_rows(batch, layout)
        csv_files.refuse_bad_files(mapped, landing)
        records = ingest.default_fill(ingest.prefilter(mapped))
        messages = records.select(
            F.lit(topic).alias("topic"),
            (F.pmod(F.spark_partition_id(), F.lit(LOG_PARTITIONS)) + FIRST_PARTITION[layout]).cast("int").alias("partition_id"),
            (F.lit(next_offset(batch.sparkSession, f"{log_path}/layout={layout}", batch_id))
             + F.monotonically_increasing_id()).alias("msg_offset"),
            F.localtimestamp().alias("publish_time"),
            F.lit(None).cast("binary").alias("msg_key"),
            ingest.encode_value().alias("msg_value"),
            ingest.origin_headers().alias("headers"))
        messages.write.mode("overwrite").parquet(f"{log_path}/layout={layout}/batch={batch_id}")

    query = (rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
