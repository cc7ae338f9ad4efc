"""Jobs over the stored trip and hourly tables: lookups and upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import lookups, maintenance, metrics
from meterline.plans.common import table
from meterline.schemas import STORED_TRIP_SCHEMA
from meterline.session import new_work_dir
from meterline.sources import stored_tables as tables


def daily_summary_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored hourly row rolled up to its date."""
    return metrics.daily_summary(table(spark, data_dir, "stored_hourly"))


def daily_summary_lookup(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """The daily summary of the latest 30 dates, newest first."""
    return lookups.summary_lookup(table(spark, data_dir, "stored_hourly"), date)


def hourly_lookup(spark: SparkSession, data_dir: str, date: str | None = None,
                  hour: int | None = None, limit: int = lookups.HOURLY_DEFAULT_LIMIT) -> DataFrame:
    """Stored hourly rows, newest date first, optionally for a date and hour."""
    return lookups.hourly_lookup(table(spark, data_dir, "stored_hourly"), date, hour, limit)


def hourly_lookup_hour_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour 0 of every date, at the largest allowed limit."""
    return hourly_lookup(spark, data_dir, None, 0, lookups.HOURLY_MAX_LIMIT)


def hourly_lookup_for_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hours of 2019-03-10, at the largest allowed limit."""
    return hourly_lookup(spark, data_dir, "2019-03-10", None, lookups.HOURLY_MAX_LIMIT)


def recent_trips(spark: SparkSession, data_dir: str, date: str | None = None,
                 limit: int = lookups.TRIPS_DEFAULT_LIMIT) -> DataFrame:
    """The most recent stored trips by pickup time."""
    return lookups.recent_trips(table(spark, data_dir, "stored_trips"), date, limit)


def recent_trips_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stored trips of 2016-03-15, at the largest allowed limit."""
    return recent_trips(spark, data_dir, "2016-03-15", lookups.TRIPS_MAX_LIMIT)


def hourly_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored date and hour, the row of the latest run."""
    return maintenance.hourly_latest_run(table(spark, data_dir, "stored_hourly"))


def stored_trips_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips without the copies reruns left, first copy kept."""
    return maintenance.dedupe_trips(table(spark, data_dir, "stored_trips"))


def stored_trip_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: stored rows, distinct trips and surplus copies."""
    return maintenance.trip_duplicate_counts(table(spark, data_dir, "stored_trips"))


def hourly_vs_trips_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest hourly counts against stored trip rows, per date and hour."""
    return maintenance.hourly_vs_trips(table(spark, data_dir, "stored_hourly"),
                                       table(spark, data_dir, "stored_trips"))


def date_partitioned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips written partitioned by pickup date and read back."""
    path = new_work_dir(spark, "trips_by_date")
    tables.write_partitioned(table(spark, data_dir, "stored_trips")
                             .select(*STORED_TRIP_SCHEMA.fieldNames()), path, "overwrite")
    return tables.read_trips(spark, path)


def hourly_stats_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-hours whose latest stored statistics differ from the log's."""
    from meterline.plans.message_jobs import hourly_trip_stats
    latest = maintenance.hourly_latest_run(table(spark, data_dir, "stored_hourly"))
    return maintenance.hourly_drift(latest, hourly_trip_stats(spark, data_dir))
