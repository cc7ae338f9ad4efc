"""Analyses of the clean trips of the message log.

Each job reads the log, keeps the clean trips (repeats included) and runs one
analysis from :mod:`meterline.operators.analytics`.  Values are narrowed to
their stored types as late as possible, only for the rows and columns a job
returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import analytics, metrics
from meterline.operators.cleaning import conform_trips
from meterline.plans.common import MESSAGE_KEYS, message_log, trip_values
from meterline.schemas import DURATION, MONEY


def _trips(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return trip_values(message_log(spark, data_dir), keep)


def peak_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest hour of each pickup date with its mean fare and revenue."""
    return analytics.peak_hour_per_day(metrics.hourly_trip_stats(_trips(spark, data_dir)))


def top_pickup_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest pickup locations of each date."""
    return analytics.top_pickup_locations_per_day(_trips(spark, data_dir))


def hourly_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics per pickup location."""
    keys = ["pickup_date", "pickup_hour", "pickup_location"]
    trips = _trips(spark, data_dir).withColumn(
        "pickup_location", F.col("pickup_location").cast("int"))
    stats = metrics.conform_hourly(metrics.hourly_stats_values(trips, keys), keys, DURATION)
    return stats.select("pickup_date", "pickup_hour", "trip_count", "avg_fare", "avg_tip",
                        "avg_distance", "avg_duration_mins", "total_revenue",
                        "avg_passengers", "pickup_location")


def rolling_7_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and the revenue of the seven days ending on each date."""
    return analytics.rolling_7_day_revenue(_trips(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per observed day by weekday and hour."""
    return analytics.weekday_hour_profile(_trips(spark, data_dir))


def fare_per_mile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per mile and tip share by hour of day."""
    return analytics.fare_per_mile_by_hour(_trips(spark, data_dir))


def longest_trips_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 longest clean trips by distance."""
    top = analytics.longest_trips(_trips(spark, data_dir, MESSAGE_KEYS), 20)
    return top.select("partition_id", "msg_offset",
                      F.col("trip_distance").cast(MONEY).alias("trip_distance"),
                      F.col("trip_duration_mins").cast(DURATION).alias("trip_duration_mins"),
                      F.col("fare_amount").cast(MONEY).alias("fare_amount"), "pickup_dt")


def trips_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean distance and mean fare per passenger count."""
    return analytics.trips_by_passenger_count(_trips(spark, data_dir))


def hot_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup locations with at least one percent of all clean trips."""
    return analytics.hot_pickup_locations(_trips(spark, data_dir))


def approx_distinct_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pickup locations per date."""
    return analytics.approx_distinct_locations_per_day(_trips(spark, data_dir))


def approx_distinct_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pickup/dropoff pairs per date."""
    return analytics.approx_distinct_routes_per_day(_trips(spark, data_dir))


def fare_quantiles_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile fare per hour of day."""
    return analytics.fare_quantiles_per_hour(_trips(spark, data_dir))


def median_duration_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median trip duration per pickup date and hour."""
    return analytics.median_duration_per_hour(_trips(spark, data_dir))


def trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of clean trips."""
    sample = analytics.trip_sample(_trips(spark, data_dir, MESSAGE_KEYS))
    return conform_trips(sample, MESSAGE_KEYS, DURATION)


def od_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and distance per origin/destination pair."""
    return analytics.od_flow_matrix(_trips(spark, data_dir))


def negative_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose dropoff is not after the pickup."""
    rows = analytics.negative_duration_trips(_trips(spark, data_dir, MESSAGE_KEYS))
    return rows.select(*MESSAGE_KEYS, "pickup_dt", "dropoff_dt",
                       F.col("trip_duration_mins").cast(DURATION).alias("trip_duration_mins"))


def message_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from pickup to publication, per pickup date."""
    return analytics.message_publish_lag(_trips(spark, data_dir, ("publish_time",)))


def tumbling_15min_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue in 15-minute pickup windows."""
    return analytics.tumbling_15min_counts(_trips(spark, data_dir))


def sliding_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips in one-hour pickup windows sliding every 15 minutes."""
    return analytics.sliding_hour_counts(_trips(spark, data_dir))


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a duration or fare far out of line for their length."""
    keys = ("topic", *MESSAGE_KEYS)
    return analytics.implausible_trips(_trips(spark, data_dir, keys), keys)
