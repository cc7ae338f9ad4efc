"""Hourly and daily trip statistics.

Means are exact: measures are summed as decimals of the values as written
and divided once, rounding half away from zero (see
:mod:`meterline.functions.rounding`).  Each group-by is a partial
(map-side) plus final hash aggregate, so a hot hour or location never sends
its rows to one task; only one partial-sum row per task and key is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.rounding import exact, mean_half_up, round_half_up
from meterline.schemas import DAILY_REVENUE, MONEY, PASSENGERS, REVENUE

HOUR = ["pickup_date", "pickup_hour"]
_WHOLE = T.DecimalType(20, 0)
#: Whole seconds, or minutes of 2 places times 60.
_SECONDS = T.DecimalType(22, 2)
_MEASURES = ["avg_fare", "avg_tip", "avg_distance", "avg_duration_mins",
             "total_revenue", "avg_passengers"]


def hourly_sums(trips: DataFrame, keys: list[str] | None = None,
                extra: list | tuple = ()) -> DataFrame:
    """Exact sums and counts per pickup date and hour (or ``keys``).

    ``trips`` comes from :func:`meterline.operators.cleaning.derive_trip_values`.
    Sums of separate trips can be added up (:func:`add_sums`) before the
    statistics are derived from them.  ``extra`` aggregates (aliased columns)
    are computed in the same pass.
    """
    return trips.groupBy(*(keys or HOUR)).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("exact_fare").alias("fare_sum"), F.count("exact_fare").alias("fare_n"),
        F.sum("exact_tip").alias("tip_sum"), F.count("exact_tip").alias("tip_n"),
        F.sum("exact_distance").alias("dist_sum"), F.count("exact_distance").alias("dist_n"),
        F.sum("trip_seconds").alias("sec_sum"), F.count("trip_seconds").alias("sec_n"),
        F.sum("exact_total").alias("total_sum"),
        F.sum("passenger_count").alias("pax_sum"), F.count("passenger_count").alias("pax_n"),
        *extra,
    )


def add_sums(sums: DataFrame) -> DataFrame:
    """Hourly sums with one row per date and hour."""
    return sums.groupBy(*HOUR).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in HOUR])


def stats_of_sums(sums: DataFrame, keys: list[str] | None = None,
                  extra_names: list[str] | tuple = ()) -> DataFrame:
    """Hourly statistics as wide decimals, before narrowing to stored types.

    Tips and totals that are null are skipped; with none left the value is null.
    """
    return sums.select(
        *(keys or HOUR), "trip_count",
        mean_half_up(F.col("fare_sum"), F.col("fare_n")).alias("avg_fare"),
        mean_half_up(F.col("tip_sum"), F.col("tip_n")).alias("avg_tip"),
        mean_half_up(F.col("dist_sum"), F.col("dist_n")).alias("avg_distance"),
        mean_half_up(F.col("sec_sum").cast(_SECONDS), F.col("sec_n") * 60)
        .alias("avg_duration_mins"),
        F.col("total_sum").try_cast(T.DecimalType(38, 2)).alias("total_revenue"),
        mean_half_up(F.col("pax_sum").cast(_WHOLE), F.col("pax_n")).alias("avg_passengers"),
        *extra_names,
    )


def hourly_stats_values(trips: DataFrame, keys: list[str] | None = None,
                        extra: list | tuple = ()) -> DataFrame:
    """Hourly statistics of trips as wide decimals, with any ``extra`` aggregates."""
    sums = hourly_sums(trips, keys, extra)
    return stats_of_sums(sums, keys, sums.columns[len(sums.columns) - len(extra):])


def conform_hourly(values: DataFrame, keys: list[str] | None = None,
                   duration: T.DecimalType = MONEY) -> DataFrame:
    """Narrow hourly statistics to their stored types (raises on overflow)."""
    keys = keys or ["pickup_date", "pickup_hour"]
    types = {"avg_fare": MONEY, "avg_tip": MONEY, "avg_distance": MONEY,
             "avg_duration_mins": duration, "total_revenue": REVENUE,
             "avg_passengers": PASSENGERS}
    return values.select(*keys, "trip_count",
                         *[round_half_up(F.col(m), types[m]).alias(m) for m in _MEASURES])


def hourly_trip_stats(trips: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Count, means and revenue per pickup date and hour (or ``keys``), as stored."""
    return conform_hourly(hourly_stats_values(trips, keys), keys)


def sorted_hourly(hourly: DataFrame) -> DataFrame:
    """Hourly rows ordered by date, then hour (a range-partitioned sort)."""
    return hourly.orderBy("pickup_date", "pickup_hour")


def daily_summary(hourly: DataFrame) -> DataFrame:
    """Roll hourly rows up to days.

    ``total_trips`` sums the hourly counts, ``avg_fare`` is the plain mean of
    the hourly mean fares (every hourly row weighs the same, whatever its
    count) and ``daily_revenue`` sums the hourly revenue.
    """
    sums = hourly.groupBy("pickup_date").agg(
        F.sum("trip_count").alias("total_trips"),
        F.sum(exact(F.col("avg_fare"))).alias("fare_sum"),
        F.count("avg_fare").alias("fare_n"),
        F.sum("total_revenue").alias("revenue"))
    return sums.select(
        "pickup_date", "total_trips",
        round_half_up(mean_half_up(F.col("fare_sum"), F.col("fare_n")), MONEY).alias("avg_fare"),
        F.col("revenue").cast(DAILY_REVENUE).alias("daily_revenue"))


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Per pickup date from trip rows: trip-weighted mean fare and revenue."""
    sums = trips.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("fare_amount").alias("fare_sum"), F.count("fare_amount").alias("fare_n"),
        F.sum("total_amount").alias("revenue"))
    return sums.select(
        "pickup_date", "total_trips",
        round_half_up(mean_half_up(F.col("fare_sum"), F.col("fare_n")), MONEY).alias("avg_fare"),
        F.col("revenue").cast(DAILY_REVENUE).alias("daily_revenue"))
