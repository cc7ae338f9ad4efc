"""Reading real CSV files: header mapping, strict layouts and file streams."""

import os

import pytest
from pyspark.sql import functions as F
from meterline.plans import csv_jobs
from meterline.streaming import csv_ingest


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)
    return os.path.join(folder, name)


def test_published_log_holds_exactly_the_filled_records(spark, sf001, scratch):
    from meterline.plans import csv_jobs
    published = csv_jobs.publish_csv(spark, sf001, f"{scratch}/log")
    records = csv_jobs.record_default_fill(spark, sf001)
    assert published.count() == records.count()
    assert published.exceptAll(records.select(*published.columns)).count() == 0
    log = spark.read.parquet(f"{scratch}/log")
    assert log.where(F.col("msg_key").isNotNull()).count() == 0
    assert log.select("partition_id", "msg_offset").distinct().count() == log.count()


def test_manifest_accounts_for_every_row(spark, sf001):
    from meterline.plans import csv_jobs
    manifest = csv_jobs.file_ingest_manifest(spark, sf001)
    total = sum(r["rows_read"] for r in manifest.collect())
    assert total == csv_jobs.csv_scan_mapped(spark, sf001).count()
    assert manifest.where(F.col("rows_read") != F.col("rows_published") + F.col("rows_dropped")).count() == 0


def test_offsets_continue_after_the_last_batch_that_published(spark, scratch):
    log = f"{scratch}/layout=zone"
    # Made up for the test: an old batch that cannot be read, as it need not be.
    os.makedirs(f"{log}/batch=0")
    with open(f"{log}/batch=0/part-0.parquet", "w") as broken:
        broken.write("not a Parquet file")
    spark.range(5, 9).toDF("msg_offset").write.parquet(f"{log}/batch=1")
    spark.range(0).toDF("msg_offset").write.parquet(f"{log}/batch=2")
    assert csv_ingest.next_offset(spark, log, 3) == 9
    assert csv_ingest.next_offset(spark, log, 2) == 9
    assert csv_ingest.next_offset(spark, log, 0) == 0
