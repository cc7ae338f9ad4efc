"""Jobs that learn from the trips: fare model and demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import maintenance, metrics, modeling
from meterline.plans.common import MESSAGE_KEYS, message_log, table, trip_values
from meterline.session import shared_dir


def trip_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model on clean trips; its held-out accuracy."""
    trips = trip_values(message_log(spark, data_dir), MESSAGE_KEYS)
    model, features = modeling.train_fare_model(trips)
    try:
        return modeling.evaluate_fare_model(model, features)
    finally:
        features.unpersist()


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour forecast for the week after the hourly history ends.

    The history ends with the latest pickup date that is not after the log's
    last publish time; later pickups are clock errors.
    """
    shared_dir(spark)
    log = message_log(spark, data_dir)
    log_hourly = metrics.hourly_trip_stats(trip_values(log, ())).checkpoint(eager=True)
    stored = maintenance.hourly_latest_run(table(spark, data_dir, "stored_hourly"))
    history = modeling.hourly_history(log_hourly, stored).checkpoint(eager=True)
    published = log.agg(F.to_date(F.max("publish_time"))).first()[0]
    origin = history.where(F.col("pickup_date") <= F.lit(published)).agg(F.max("pickup_date")).first()[0]
    return modeling.seasonal_forecast(history, origin)
