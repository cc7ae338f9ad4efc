"""Corrected files replace their months and nothing else."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from meterline.plans import month_reload, store_updates
from meterline.plans.common import table
from meterline.plans.csv_jobs import csv_trip_values, scan_mapped
from meterline.operators import metrics
from meterline.schemas import HOURLY_STAT_COLUMNS, STORED_HOURLY_SCHEMA, STORED_TRIP_SCHEMA
from meterline.sources.trip_store import TripStore

MAPPED = ("source_file string, line_no long, pickup_datetime string, dropoff_datetime string, passenger_count string, "
          "trip_distance string, pickup_location string, dropoff_location string, fare_amount string, "
          "tip_amount string, total_amount string")


def edition(spark, rows):
    """CSV rows, made up for the test, from (file, pickup time, total)."""
    return spark.createDataFrame([(file, n, at, at[:14] + "59:00", "1", "2", "132", "5", "10", "0", total)
                                  for n, (file, at, total) in enumerate(rows)], MAPPED)


def rows_of(frame):
    return Counter(map(str, frame.collect()))


def adopted(spark, folder, scratch):
    """A store of the given tables, and of copies of their rows four months later."""
    later = {c: F.expr(f"{c} + interval 4 months") for c in ("pickup_dt", "dropoff_dt")}
    day = {"pickup_date": F.add_months("pickup_date", 4), "id": F.col("id") + 10 ** 9}
    trips, hourly = table(spark, folder, "stored_trips"), table(spark, folder, "stored_hourly")
    store = TripStore(spark, scratch)
    store_updates.adopt_tables(store, trips.unionByName(trips.withColumns(later | {"id": day["id"]}).withColumn("pickup_date", F.to_date("pickup_dt"))),
                               hourly.unionByName(hourly.withColumns(day)))
    return store


def test_other_months_stay_and_a_second_run_changes_nothing(spark, sf001, scratch):
    store = adopted(spark, sf001, scratch)
    trips, hourly, mapped = rows_of(store.trips()), rows_of(store.hourly()), scan_mapped(spark, sf001)
    covered = F.date_format("pickup_date", "yyyy-MM").isin("2016-03", "2019-03")
    other_trips, other_hours = rows_of(store.trips().where(~covered)), rows_of(store.hourly().where(~covered))
    assert other_trips and trips != other_trips and hourly
    month_reload.reload_months(store, mapped)
    assert rows_of(store.trips().where(~covered)) == other_trips
    assert rows_of(store.hourly().where(~covered)) == other_hours
    fresh = metrics.hourly_trip_stats(csv_trip_values(spark, sf001).where(covered))
    assert rows_of(store.hourly().where(covered).select(*HOURLY_STAT_COLUMNS)) == rows_of(fresh.select(*HOURLY_STAT_COLUMNS))
    for stored in (store.trips(), store.hourly()):
        assert stored.select("id").distinct().count() == stored.count()
    aside = rows_of(store.set_aside())
    assert aside and {r.reason for r in store.set_aside().collect()} <= {"outside_month", "too_big"}
    again = month_reload.reload_months(store, mapped).collect()
    assert again and all((r.trips_before, r.revenue_before) == (r.trips_after, r.revenue_after) for r in again)
    assert rows_of(store.set_aside()) == aside
    assert rows_of(store.trips().where(~covered)) == other_trips


def test_editions_of_a_month_follow_each_other(spark, scratch):
    store = TripStore(spark, scratch)
    first = edition(spark, [("x/2016-03/a_2016-03_1.csv", "2016-03-01 10:00:00", "5"), ("x/2016-03/a_2016-03_2.csv", "2016-03-02 10:00:00", "6"),
                            ("a_2016-03.csv", "2016-04-01 10:00:00", "7"), ("a_2016-04.csv", "2016-04-02 10:00:00", "8"),
                            ("2016-04/unnamed.csv", "2016-04-03 10:00:00", "9"), ("a_2016-04.csv", "2016-04-03 10:00:00", "1000000")])
    month_reload.reload_months(store, first)
    assert sorted(int(r.total_amount) for r in store.trips().collect()) == [5, 6, 8]
    assert sorted((r.line_no, r.reason) for r in store.set_aside().collect()) == [(2, "outside_month"), (4, "outside_month"), (5, "too_big")]
    second = edition(spark, [("b_2016-03.csv", "2016-03-02 11:00:00", "16")])
    counts = {r.pickup_date: tuple(map(int, r[1:])) for r in month_reload.reload_months(store, second).collect()}
    assert counts == {date(2016, 3, 1): (1, 0, 5, 0), date(2016, 3, 2): (1, 1, 6, 16)}
    assert sorted(int(r.total_amount) for r in store.trips().collect()) == [8, 16]
    assert sorted((str(r.pickup_date), r.pickup_hour) for r in store.hourly().collect()) == [("2016-03-02", 11), ("2016-04-02", 10)]
    assert sorted(r.line_no for r in store.set_aside().collect()) == [4, 5]
    # An edition without a single clean trip empties its month; no files change nothing.
    month_reload.reload_months(store, edition(spark, [("c_2016-04.csv", "never at all, ", "1")]))
    assert [int(r.total_amount) for r in store.trips().collect()] == [16]
    assert month_reload.reload_months(store, edition(spark, [("c", "x" * 14, "1")]).limit(0)).count() == 0
    assert [int(r.total_amount) for r in store.trips().collect()] == [16]


def test_trips_without_a_stored_date_go_by_their_pickup_time(spark, scratch):
    at = [datetime(2016, 3, 5, 1), datetime(2016, 5, 5, 1)]
    names = STORED_TRIP_SCHEMA.names
    trips = spark.createDataFrame([tuple({"id": n, "pickup_dt": t, "dropoff_dt": t, "inserted_at": t}.get(c) for c in names)
                                   for n, t in enumerate(at)], STORED_TRIP_SCHEMA)
    store = TripStore(spark, scratch)
    store_updates.adopt_tables(store, trips, spark.createDataFrame([], STORED_HOURLY_SCHEMA))
    month_reload.reload_months(store, edition(spark, [("a_2016-03.csv", "2016-03-05 10:00:00", "5")]))
    assert sorted(r.pickup_dt for r in store.trips().collect()) == [datetime(2016, 3, 5, 10), at[1]]
