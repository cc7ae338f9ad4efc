import json

import pytest
from pyspark.sql import functions as F
from meterline.sources import message_log as logs

# A made-up clean trip used to build small logs.
GOOD = {"pickup_datetime": "2016-03-10 07:00:00", "dropoff_datetime": "2016-03-10 07:10:00",
        "passenger_count": 1, "trip_distance": 2.5, "pickup_location": 132,
        "dropoff_location": 5, "fare_amount": 10.0, "tip_amount": 2.0, "total_amount": 12.8}


def _log(spark, records):
    rows = [("trips", i % 2, i, json.dumps(r).encode()) for i, r in enumerate(records)]
    return (spark.createDataFrame(rows, "topic string, partition_id int, msg_offset bigint, "
                                        "msg_value binary")
            .withColumn("publish_time", F.localtimestamp())
            .withColumn("msg_key", F.lit(None).cast("binary")))


def test_snapshot_ignores_messages_appended_later(spark, scratch):
    folder = f"{scratch}/log"
    logs.append_messages(_log(spark, [GOOD, GOOD]).select("msg_value"), folder, "trips")
    snap = logs.snapshot_read(logs.read_log(spark, folder))
    before = snap.count()
    logs.append_messages(_log(spark, [GOOD]).select("msg_value"), folder, "trips")
    assert snap.count() == before == 2
    assert logs.snapshot_read(logs.read_log(spark, folder)).count() == 3
    offsets = logs.read_log(spark, folder).select("partition_id", "msg_offset").distinct().count()
    assert offsets == 3
