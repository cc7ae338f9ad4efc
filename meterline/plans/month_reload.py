"""Replace whole months of a trip store by corrected editions of their CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators import conform, ingest, metrics
from meterline.operators.cleaning import conform_trips, kept_flag, trip_value_columns
from meterline.operators.decode import parse_times
from meterline.plans.store_updates import hourly_rows
from meterline.schemas import DAILY_REVENUE, HOURLY_COLUMNS, TRIP_COLUMNS
from meterline.session import prepare_session, shared_dir
from meterline.sources.trip_store import SET_ASIDE_SCHEMA, TripStore

#: A year and month in a file's own name, whatever its folders are called.
_NAMED_MONTH = r"(?<![0-9])([0-9]{4}-(?:0[1-9]|1[0-2]))(?![0-9])[^/]*$"
NO_MONTH = "none"


def file_month(file_name: Column) -> Column:
    """The month in a file's name, such as ``2016-03``, or ``none``."""
    month = F.regexp_extract(file_name, _NAMED_MONTH, 1)
    return F.when(month != "", month).otherwise(NO_MONTH)


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def _by_date(trips: DataFrame, suffix: str) -> DataFrame:
    revenue = F.coalesce(F.sum("total_amount"), F.lit(0)).cast(DAILY_REVENUE)
    return trips.groupBy(F.to_date("pickup_dt").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias(f"trips_{suffix}"), revenue.alias(f"revenue_{suffix}"))


def judge_rows(mapped: DataFrame) -> DataFrame:
    """Clean trips of CSV rows, with their file's month and the ``reason`` not to store them.

    ``outside_month`` marks a trip picked up outside the month of its file,
    ``too_big`` one with a value that its column cannot hold.
    """
    records = parse_times(ingest.default_fill(ingest.prefilter(mapped))).where(kept_flag())
    values = records.select("source_file", "line_no", file_month(F.col("source_file")).alias("file_month"),
                            ingest.encode_value().alias("record"), *trip_value_columns(checked_later=True))
    reason = (F.when(_month(F.col("pickup_date")) != F.col("file_month"), F.lit("outside_month"))
              .when(conform.any_out_of_range(conform.TRIP_CHECKS), F.lit("too_big")))
    return values.withColumn("reason", reason).withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))


def reload_months(store: TripStore, mapped: DataFrame) -> DataFrame:
    """Replace every month that CSV files are named for by the trips of these files.

    ``mapped`` holds the raw rows of the files under canonical field names.  All
    files of a month together are its new edition: stored trips picked up in the
    month go, the clean trips of the files are stored, and its hourly rows are
    computed from them.  Trips that cannot be stored are set aside with the
    reason, in place of what earlier editions of the month set aside.  Other
    months stay as they are and are not rewritten.  Everything changes in one
    commit; an hourly value too big for its column raises and changes nothing.

    Returns trips and revenue before and after, for each date with a trip
    removed or stored.
    """
    spark = prepare_session(store.spark)
    shared_dir(spark)
    before = store.latest()
    # A few months, however many files and rows there are.
    named = sorted(r[0] for r in mapped.select(file_month(F.col("source_file"))).distinct().collect())
    months = [m for m in named if m != NO_MONTH]
    judged = judge_rows(mapped).checkpoint(eager=True)
    fit = F.col("reason").isNull()
    values = judged.where(fit).select(*TRIP_COLUMNS, "trip_seconds", "exact_fare", "exact_tip", "exact_distance", "exact_total")
    removed = _by_date(store.trips_of_months(before, months), "before").checkpoint(eager=True)

    replaced = _month(F.col("pickup_date")).isin(months)
    sums = metrics.hourly_sums(values).checkpoint(eager=True)
    earlier = store.hourly(before)
    fresh = hourly_rows(sums, conform.next_id(earlier))
    changes = {"hourly": store.write(earlier.where(~replaced).unionByName(fresh), "hourly", "pickup_date")}
    kept_sums = store.sums(before)
    all_sums = kept_sums.where(~replaced).unionByName(sums) if kept_sums is not None else sums
    changes["sums"] = store.write(all_sums, "sums")

    trips = conform.with_audit_columns(conform_trips(values), before.next_id, conform.load_time(), TRIP_COLUMNS)
    withdrawn = {folder: sorted({*before.withdrawn.get(folder, []), *months}) for folder in before.trips}
    changes |= {"withdrawn": withdrawn, "trips": list(before.trips)}
    if not sums.isEmpty():
        folder = store.write(trips, "trips", "pickup_date")
        changes["trips"].append(folder)
        changes["next_id"] = conform.next_id(spark.read.schema("id long").parquet(f"{store.root}/{folder}"))

    aside = judged.where(~fit)
    with_some = [r[0] for r in aside.select("file_month").distinct().collect()]
    changes["set_aside"] = {month: place for month, place in before.set_aside.items() if month not in named}
    if with_some:
        folder = store.write(aside.select(*SET_ASIDE_SCHEMA.names), "set_aside", "file_month")
        changes["set_aside"] |= {month: f"{folder}/file_month={month}" for month in with_some}
    store.commit(before, **changes)

    stored = _by_date(conform_trips(values), "after")
    counts = [F.coalesce(F.col(f"trips_{when}"), F.lit(0)).cast("long").alias(f"trips_{when}") for when in ("before", "after")]
    revenue = [F.coalesce(F.col(f"revenue_{when}"), F.lit(0)).cast(DAILY_REVENUE).alias(f"revenue_{when}")
               for when in ("before", "after")]
    return removed.join(stored, "pickup_date", "full").select("pickup_date", *counts, *revenue)
