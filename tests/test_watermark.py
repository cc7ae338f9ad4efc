"""Hours written by a watermarked stream.  The messages are made up."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterline.operators import metrics
from meterline.schemas import MESSAGE_LOG_SCHEMA
from meterline.streaming import trip_stream

#: Pickup times in the order in which their messages arrive, one file each.
FILES = (["2019-03-05 08:10:00", "2019-03-05 08:50:00"], ["2019-03-05 11:05:00"], ["2019-03-05 08:20:00", "2019-03-05 09:30:00"],
         [], ["2019-03-06 00:15:00"], ["2019-03-05 23:59:59", "2019-03-05 09:45:00"])


def land(spark, folder, files, first=0, location=1.0):
    for number, pickups in enumerate(files, first):
        rows = [("trips", 0, 10 * number + k, datetime(2019, 3, 6), None, bytearray(json.dumps(
            {"pickup_datetime": pickup, "dropoff_datetime": pickup, "passenger_count": 1, "trip_distance": 1.5,
             "pickup_location": location, "dropoff_location": location, "fare_amount": 9.0, "tip_amount": 1.0, "total_amount": 10.0}).encode()))
            for k, pickup in enumerate(pickups)] or [("trips", 0, 10 * number, datetime(2019, 3, 6), None, bytearray(b"no trip"))]
        spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(spark, scratch, files_per_batch):
    messages = trip_stream.read_log_stream(spark, f"{scratch}/log", files_per_batch)
    trip_stream.emit_hourly_with_watermark(messages, f"{scratch}/out", f"{scratch}/checkpoint")


def outcome(spark, scratch):
    hours = {(str(r.pickup_date), r.pickup_hour): r.trip_count for r in spark.read.parquet(f"{scratch}/out/hourly").collect()}
    trips = spark.read.parquet(f"{scratch}/out/trips").withColumn("late", F.col("late").cast("boolean"))
    late = {str(r.pickup_dt) for r in trips.where("late").collect()}
    open_trips = {str(r.pickup_dt) for r in trips.where("not late").collect()
                  if (str(r.pickup_date), r.pickup_dt.hour) not in hours}
    assert trips.count() == sum(hours.values()) + len(late) + len(open_trips) == sum(map(len, FILES))
    return hours, late, open_trips


def test_a_stopped_stream_accounts_for_every_trip(spark, scratch, monkeypatch):
    land(spark, f"{scratch}/log", FILES[:4])
    calls, stats = [], metrics.hourly_trip_stats

    def stop_once(trips, keys):
        calls.append(trips)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return stats(trips, keys)

    monkeypatch.setattr(metrics, "hourly_trip_stats", stop_once)
    with pytest.raises(Exception, match="stopped"):
        run(spark, scratch, 1)
    run(spark, scratch, 1)
    land(spark, f"{scratch}/log", FILES[4:], 4)
    run(spark, scratch, 1)
    hours, late, open_trips = outcome(spark, scratch)
    assert hours == {("2019-03-05", 8): 2, ("2019-03-05", 9): 1, ("2019-03-05", 11): 1}
    assert late == {"2019-03-05 08:20:00", "2019-03-05 09:45:00"}
    assert open_trips == {"2019-03-06 00:15:00", "2019-03-05 23:59:59"}


def test_one_large_batch_has_no_late_trips(spark, scratch):
    land(spark, f"{scratch}/log", FILES)
    run(spark, scratch, 10)
    hours, late, open_trips = outcome(spark, scratch)
    assert not late and len(open_trips) == 2 and sum(hours.values()) == 6


def test_layouts_years_apart_and_stray_dates_make_no_trip_late(spark, scratch):
    for day in range(1, 4):
        hours = [f"03-{day:02} {hour:02}:{minute}:00" for hour in range(24) for minute in (10, 40)]
        land(spark, f"{scratch}/log", [[f"2019-{h}" for h in hours] + ["2030-01-01 00:00:00"]], 20 * day)
        land(spark, f"{scratch}/log", [[f"2016-{h}" for h in hours]], 20 * day + 10, -73.9)
    run(spark, scratch, 1)
    trips = spark.read.parquet(f"{scratch}/out/trips")
    assert trips.count() == 3 * 97 and trips.where(F.col("late").cast("boolean")).count() == 0
    hours = spark.read.parquet(f"{scratch}/out/hourly")
    assert hours.where("trip_count = 2").groupBy("layout").count().where("count >= 68").count() == 2
