"""Schemas of the trip record, the message log and the two stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: The nine canonical fields of a trip record, in record order.
RECORD_FIELDS = [
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "pickup_location", "dropoff_location", "fare_amount", "tip_amount",
    "total_amount",
]

#: Fields published as numbers (all doubles except the passenger count).
NUMERIC_FIELDS = [
    "trip_distance", "pickup_location", "dropoff_location", "fare_amount",
    "tip_amount", "total_amount",
]

RECORD_SCHEMA = T.StructType([
    T.StructField("pickup_datetime", T.StringType()),
    T.StructField("dropoff_datetime", T.StringType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("pickup_location", T.DoubleType()),
    T.StructField("dropoff_location", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

#: Columns of a message log kept as a table (one row per message).
MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("publish_time", T.TimestampNTZType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

MONEY = T.DecimalType(8, 2)
REVENUE = T.DecimalType(12, 2)
PASSENGERS = T.DecimalType(4, 2)
#: Minutes between any two times; the stored trip table holds only ``MONEY``.
DURATION = T.DecimalType(12, 2)
DAILY_REVENUE = T.DecimalType(22, 2)

#: The twelve business columns of the stored trip table, in table order.
TRIP_COLUMNS = [
    "pickup_dt", "dropoff_dt", "pickup_location", "dropoff_location",
    "trip_distance", "trip_duration_mins", "fare_amount", "tip_amount",
    "total_amount", "passenger_count", "pickup_date", "pickup_hour",
]

STORED_TRIP_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pickup_dt", T.TimestampNTZType(), False),
    T.StructField("dropoff_dt", T.TimestampNTZType(), False),
    T.StructField("pickup_location", T.IntegerType()),
    T.StructField("dropoff_location", T.IntegerType()),
    T.StructField("trip_distance", MONEY),
    T.StructField("trip_duration_mins", MONEY),
    T.StructField("fare_amount", MONEY),
    T.StructField("tip_amount", MONEY),
    T.StructField("total_amount", MONEY),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("pickup_date", T.DateType()),
    T.StructField("pickup_hour", T.IntegerType()),
    T.StructField("inserted_at", T.TimestampNTZType()),
])

#: Hourly statistics columns as computed (before the stored extras).
HOURLY_STAT_COLUMNS = [
    "pickup_date", "pickup_hour", "trip_count", "avg_fare", "avg_tip",
    "avg_distance", "avg_duration_mins", "total_revenue", "avg_passengers",
]

STORED_HOURLY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pickup_date", T.DateType(), False),
    T.StructField("pickup_hour", T.IntegerType(), False),
    T.StructField("pickup_location", T.IntegerType()),
    T.StructField("trip_count", T.LongType()),
    T.StructField("avg_fare", MONEY),
    T.StructField("avg_tip", MONEY),
    T.StructField("avg_distance", MONEY),
    T.StructField("avg_duration_mins", MONEY),
    T.StructField("total_revenue", REVENUE),
    T.StructField("avg_passengers", PASSENGERS),
    T.StructField("inserted_at", T.TimestampNTZType()),
])

#: Business columns of the stored hourly table (all but id and inserted_at).
HOURLY_COLUMNS = [f.name for f in STORED_HOURLY_SCHEMA.fields
                  if f.name not in ("id", "inserted_at")]
