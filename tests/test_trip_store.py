"""Changes of a trip store are whole, whatever step they stop at."""

import json
from collections import Counter
from datetime import datetime, timedelta

import pytest
from meterline.plans import store_updates
from meterline.plans.common import table
from meterline.schemas import HOURLY_STAT_COLUMNS, TRIP_COLUMNS
from meterline.sources.trip_store import TripStore

START = datetime(2016, 4, 1)
# A made-up clean trip used to build small logs.
GOOD = {"pickup_datetime": "2016-03-10 07:00:00", "dropoff_datetime": "2016-03-10 07:10:00",
        "passenger_count": 1, "trip_distance": 2.5, "pickup_location": 132,
        "dropoff_location": 5, "fare_amount": 10.005, "tip_amount": 2.0, "total_amount": 12.8}


def log_of(spark, messages):
    """A log from (offset, minutes after the start, changes to a clean trip)."""
    rows = [("trips", 0, offset, START + timedelta(minutes=minutes), json.dumps({**GOOD, **changes}).encode())
            for offset, minutes, changes in messages]
    return spark.createDataFrame(rows, "topic string, partition_id int, msg_offset long, publish_time timestamp_ntz, msg_value binary")


def rows_of(frame, columns):
    return Counter(map(str, frame.select(*columns).collect()))


def contents(store):
    return (rows_of(store.trips(), TRIP_COLUMNS), rows_of(store.hourly(), HOURLY_STAT_COLUMNS),
            rows_of(store.quarantine(), ["topic", "partition_id", "msg_offset", "reason", "msg_value"]))


def test_a_load_that_stops_can_be_repeated(spark, scratch, monkeypatch):
    log = log_of(spark, [(1, 0, {}), (2, 5, {"fare_amount": -1}), (3, 70, {}), (4, 71, {"pickup_datetime": "x"})])
    whole, store = TripStore(spark, f"{scratch}/whole"), TripStore(spark, f"{scratch}/stopped")
    store_updates.load_hour_by_hour(log, whole)
    for target in (whole, store):  # both begin with the first hour
        store_updates.load_new_messages(log, target, START + timedelta(hours=1))
    for step in range(5):  # hourly rows, sums, trips, quarantine, commit
        seen = contents(store)

        def stop_at(name, real):
            def call(self, *args, **changes):
                stop_at.calls += 1
                if stop_at.calls > step:
                    raise InterruptedError(name)
                return real(self, *args, **changes)
            return call

        stop_at.calls = 0
        with monkeypatch.context() as patch:
            for name in ("write", "commit"):
                patch.setattr(TripStore, name, stop_at(name, getattr(TripStore, name)))
            with pytest.raises(InterruptedError):
                store_updates.load_new_messages(log, store)
        assert contents(store) == seen
    store_updates.load_new_messages(log, store)
    assert contents(store) == contents(whole)


def test_late_and_early_messages_are_loaded_once(spark, scratch):
    store = TripStore(spark, scratch)
    first = [(1, 0, {}), (2, 130, {}), (3, 10, {})]  # the second is published after the third
    assert store_updates.load_new_messages(log_of(spark, first), store, START + timedelta(hours=1))["messages_read"] == 2
    late = first + [(4, 20, {"fare_amount": 1}), (5, 131, {})]
    assert store_updates.load_new_messages(log_of(spark, late), store, START + timedelta(hours=2))["messages_read"] == 1
    assert store_updates.load_new_messages(log_of(spark, late), store)["messages_read"] == 2
    assert store_updates.load_new_messages(log_of(spark, late), store) is None
    hour = store.hourly().collect()
    assert [(r.trip_count, str(r.avg_fare)) for r in hour] == [(5, "8.20")]  # 41.02 / 5, rounded once


def test_replay_recovers_mistyped_numbers_once(spark, scratch):
    store = TripStore(spark, scratch)
    mistyped = [{"passenger_count": "1"}, {"passenger_count": 1.9}, {"fare_amount": " 7.5 ", "passenger_count": 2.0}]
    hopeless = [{"passenger_count": "one"}, {"fare_amount": [7]}, {"fare_amount": "1e7"}, {"passenger_count": "7"}, {"pickup_datetime": None}]
    log = log_of(spark, [(n, n, changes) for n, changes in enumerate([{}, *mistyped, *hopeless])])
    store_updates.load_new_messages(log, store)
    assert store.trips().count() == 1
    recovered = store_updates.replay_quarantine(store).orderBy("msg_offset").collect()
    assert [(r.msg_offset, r.passenger_count, str(r.fare_amount)) for r in recovered] == [(1, 1, "10.01"), (2, 1, "10.01"), (3, 2, "7.50")]
    assert sorted(r.msg_offset for r in store.quarantine().collect()) == [4, 5, 6, 7, 8]
    assert store.trips().count() == 4 and [r.trip_count for r in store.hourly().collect()] == [4]
    before = store.latest()
    assert store_updates.replay_quarantine(store).count() == 0 and store.latest() == before
