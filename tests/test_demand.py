"""Demand over long and odd trips, and exact map cells."""

from datetime import datetime

from pyspark.sql import functions as F

from meterline.operators import demand, load_history

# Made-up trips: (pickup, dropoff).
NOON = datetime(2016, 3, 10, 12)


def test_a_trip_of_months_is_under_way_in_every_hour(spark):
    trips = [(NOON.replace(month=1), NOON.replace(month=9)), (NOON, NOON.replace(minute=5)), (NOON.replace(minute=5), NOON.replace(minute=6)),
             (NOON.replace(hour=15, minute=30), NOON.replace(hour=15, minute=31)), (NOON, NOON), (NOON, NOON.replace(day=9))]
    found = demand.peak_trips_under_way(spark.createDataFrame(trips, "pickup_dt timestamp_ntz, dropoff_dt timestamp_ntz")).collect()
    assert sorted((r.pickup_date.month, r.pickup_hour, r.trips_started, r.peak_trips, r.peak_at) for r in found) == [
        (1, 12, 1, 1, NOON.replace(month=1)), (3, 12, 2, 2, NOON), (3, 15, 1, 2, NOON.replace(hour=15, minute=30))]


def test_the_busiest_moment_can_be_the_full_hour(spark):
    trips = [(NOON.replace(hour=11, minute=50), NOON.replace(minute=1)), (NOON.replace(hour=11, minute=51), NOON.replace(minute=1)),
             (NOON.replace(minute=30), NOON.replace(minute=40))]
    found = demand.peak_trips_under_way(spark.createDataFrame(trips, "pickup_dt timestamp_ntz, dropoff_dt timestamp_ntz"))
    assert found.where("pickup_hour = 12").select("peak_trips", "peak_at").first() == (2, NOON)


def test_loads_are_told_apart_by_gaps(spark, sf001):
    hourly = spark.read.parquet(f"{sf001}/stored_hourly.parquet")
    runs = load_history.load_run_history(hourly).collect()
    assert all(r.new_hours + r.changed_hours + r.repeated_hours == r.hours for r in runs)
    assert sum(r.new_hours for r in runs) == hourly.select("pickup_date", "pickup_hour").distinct().count()
    # Exactly half an hour later is still the same load, a microsecond more is not.
    first = hourly.limit(1)
    for micros, count in ((0, 1), (1, 2)):
        later = first.withColumn("inserted_at", F.expr(f"inserted_at + interval 30 minutes + interval {micros} microseconds"))
        assert load_history.load_run_history(first.unionByName(later)).count() == count
