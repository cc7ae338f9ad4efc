"""Jobs that keep a trip store or a log archive up to date.

Every job works in a fresh store or archive below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import month_reload, store_updates
from meterline.plans.common import message_log, table
from meterline.plans.csv_jobs import scan_mapped
from meterline.session import new_work_dir
from meterline.sources import log_archive
from meterline.sources.trip_store import TripStore


def _new_store(spark: SparkSession, name: str) -> TripStore:
    return TripStore(spark, new_work_dir(spark, name))


def message_log_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log hour by hour, each time only what is new; one row per load."""
    return store_updates.load_hour_by_hour(message_log(spark, data_dir), _new_store(spark, "incremental"))


def quarantined_messages_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log, then store the quarantined trips whose numbers were only mistyped."""
    store = _new_store(spark, "replay")
    store_updates.load_new_messages(message_log(spark, data_dir), store)
    return store_updates.replay_quarantine(store)


def stored_tables_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the copies that reruns stored, and recompute the hourly table from what is left."""
    store = _new_store(spark, "repair")
    store_updates.adopt_tables(store, table(spark, data_dir, "stored_trips"), table(spark, data_dir, "stored_hourly"))
    return store_updates.repair_tables(store)


def corrected_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored months that the CSV files cover; trips and revenue before and after."""
    store = _new_store(spark, "months")
    store_updates.adopt_tables(store, table(spark, data_dir, "stored_trips"), table(spark, data_dir, "stored_hourly"))
    return month_reload.reload_months(store, scan_mapped(spark, data_dir))


def message_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log hour by hour, as a broker that deletes old messages requires; the archive."""
    archive = new_work_dir(spark, "archive")
    log_archive.archive_hour_by_hour(message_log(spark, data_dir), archive)
    return log_archive.read_archive(spark, archive).select(
        "topic", "partition_id", "msg_offset", "publish_time", "msg_value", "run_hour")
