"""Analyses of clean trips: rankings, shares, distributions and windows.

Inputs are clean trip values from
:func:`meterline.operators.cleaning.derive_trip_values` (wide decimals,
locations rounded but not narrowed).  Every analysis aggregates before it
ranks or joins, so a hot location or hour is reduced map-side to one partial
row per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.rounding import mean_half_up, round_half_up
from meterline.schemas import DAILY_REVENUE, MONEY
from meterline.session import shared_dir

#: Relative standard deviation asked of HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.02
#: Accuracy of the approximate percentiles (rank error about n / accuracy).
QUANTILE_ACCURACY = 10_000


def _location(c: str) -> F.Column:
    return F.col(c).cast("int")


def _rounded_mean(c: str) -> F.Column:
    return round_half_up(mean_half_up(F.sum(c), F.count(c)), MONEY)


def peak_hour_per_day(hourly: DataFrame) -> DataFrame:
    """Per date, the hour with most trips (earliest hour among ties).

    A max over a struct keyed by (count, -hour) picks the row in one partial
    plus final aggregate, with no sort or window.
    """
    best = hourly.groupBy("pickup_date").agg(F.max(F.struct(
        F.col("trip_count"), (-F.col("pickup_hour")).alias("neg_hour"),
        F.col("pickup_hour"), F.col("avg_fare"), F.col("total_revenue"))).alias("b"))
    return best.select("pickup_date", "b.pickup_hour", "b.trip_count",
                       "b.avg_fare", "b.total_revenue")


def top_pickup_locations_per_day(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup locations of each date, ranked 1..k."""
    counts = (trips.groupBy("pickup_date", _location("pickup_location").alias("pickup_location"))
              .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("pickup_date").orderBy(
        F.col("trips").desc(), F.col("pickup_location").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("pickup_date", "rank", "pickup_location", "trips"))


def hot_pickup_locations(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup locations holding at least ``min_share`` of all clean trips."""
    counts = (trips.groupBy(_location("pickup_location").alias("pickup_location"))
              .agg(F.count(F.lit(1)).alias("trips")))
    # One row per location: small, so it is materialised once and the total
    # is summed from it rather than by a second pass over the trips.
    shared_dir(trips.sparkSession)
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("trips")).first()[0] or 0
    if total == 0:
        return counts.select("pickup_location", "trips",
                             F.lit(None).cast("double").alias("share")).limit(0)
    return (counts.withColumn("share", F.col("trips") / F.lit(float(total)))
            .where(F.col("trips") >= F.lit(min_share * total)))


def trips_by_passenger_count(trips: DataFrame) -> DataFrame:
    """Trips, mean distance and mean fare per passenger count."""
    return trips.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("trips"),
        _rounded_mean("trip_distance").alias("avg_distance"),
        _rounded_mean("fare_amount").alias("avg_fare"))


def od_flow_matrix(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per pickup/dropoff location pair."""
    return trips.groupBy(_location("pickup_location").alias("pickup_location"),
                         _location("dropoff_location").alias("dropoff_location")).agg(
        F.count(F.lit(1)).alias("trips"),
        _rounded_mean("fare_amount").alias("avg_fare"),
        _rounded_mean("trip_distance").alias("avg_distance"))


def fare_per_mile_by_hour(trips: DataFrame) -> DataFrame:
    """Per hour of day: fare per mile, and tips as a share of fares."""
    tipped = F.col("tip_amount").isNotNull()
    sums = trips.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare"), F.sum("trip_distance").alias("miles"),
        F.sum(F.when(tipped, F.col("tip_amount"))).alias("tips"),
        F.sum(F.when(tipped, F.col("fare_amount"))).alias("tipped_fare"))
    return sums.select(
        "pickup_hour", "trips",
        (F.col("fare").cast("double") / F.col("miles").cast("double")).alias("fare_per_mile"),
        (F.col("tips").cast("double") / F.col("tipped_fare").cast("double")).alias("tip_share"))


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips per observed day in each weekday (1 = Monday) and hour cell."""
    per_date_hour = (trips.groupBy("pickup_date", "pickup_hour")
                     .agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("weekday", F.weekday("pickup_date") + 1))
    cells = per_date_hour.groupBy("weekday", "pickup_hour").agg(F.sum("n").alias("trips"))
    days = (per_date_hour.select("weekday", "pickup_date").distinct()
            .groupBy("weekday").agg(F.count(F.lit(1)).alias("days")))
    return (cells.join(days, "weekday")
            .select("weekday", "pickup_hour", "trips", "days",
                    (F.col("trips") / F.col("days")).alias("trips_per_day")))


def approx_distinct_locations_per_day(trips: DataFrame) -> DataFrame:
    """Trips and an estimate of distinct pickup locations per date."""
    return trips.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("pickup_location", DISTINCT_RSD).alias("locations"))


def approx_distinct_routes_per_day(trips: DataFrame) -> DataFrame:
    """Trips and an estimate of distinct pickup/dropoff pairs per date."""
    both = F.col("pickup_location").isNotNull() & F.col("dropoff_location").isNotNull()
    route = F.when(both, F.xxhash64("pickup_location", "dropoff_location"))
    return trips.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(route, DISTINCT_RSD).alias("routes"))


def fare_quantiles_per_hour(trips: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile fare per hour of day."""
    q = F.percentile_approx(F.col("fare_amount").cast("double"), [0.5, 0.9],
                            QUANTILE_ACCURACY)
    return (trips.groupBy("pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("pickup_hour", "trips", F.col("q")[0].alias("fare_p50"),
                    F.col("q")[1].alias("fare_p90")))


def median_duration_per_hour(trips: DataFrame) -> DataFrame:
    """Exact lower median of the stored duration per pickup date and hour.

    Durations are first counted per distinct value, so a busy hour shuffles
    one row per distinct duration rather than one per trip; a running count
    over those values then finds the smallest value reaching half the trips.
    """
    keys = ["pickup_date", "pickup_hour"]
    counts = (trips.groupBy(*keys, F.col("trip_duration_mins").alias("v"))
              .agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    running = (counts.withColumn("upto", F.sum("c").over(w))
               .withColumn("trips", F.sum("c").over(Window.partitionBy(*keys))))
    return (running.where(F.col("upto") * 2 >= F.col("trips"))
            .groupBy(*keys).agg(F.first("trips").alias("trips"),
                                round_half_up(F.min("v"), MONEY).alias("median_duration_mins")))


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Per pickup date: the exact sum of totals (0 when all are null)."""
    return trips.groupBy("pickup_date").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(DAILY_REVENUE).alias("daily_revenue"))


def rolling_7_day_revenue(trips: DataFrame, days: int = 7) -> DataFrame:
    """Each date's revenue and the revenue of the ``days`` days ending on it.

    Each daily row is sent to the ``days`` dates whose window contains it and
    summed there, so the rolling sum is a plain distributed aggregate with
    calendar gaps counting as zero, with no single-partition window.
    """
    daily = daily_revenue(trips)
    spread = daily.select(
        F.explode(F.sequence(F.col("pickup_date"),
                             F.date_add(F.col("pickup_date"), days - 1))).alias("pickup_date"),
        "daily_revenue")
    rolled = spread.groupBy("pickup_date").agg(
        F.sum("daily_revenue").cast(DAILY_REVENUE).alias("revenue_7d"))
    return daily.join(rolled, "pickup_date").select("pickup_date", "daily_revenue", "revenue_7d")


def tumbling_15min_counts(trips: DataFrame) -> DataFrame:
    """Trips and revenue in 15-minute windows of pickup time."""
    return (trips.groupBy(F.window("pickup_dt", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(DAILY_REVENUE).alias("revenue"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "trips", "revenue"))


def sliding_hour_counts(trips: DataFrame) -> DataFrame:
    """Trips in one-hour windows sliding every 15 minutes over pickup time."""
    return (trips.groupBy(F.window("pickup_dt", "1 hour", "15 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "trips"))


def message_publish_lag(trips: DataFrame) -> DataFrame:
    """Per pickup date: hours from pickup to the message's publish time."""
    lag = F.timestamp_diff("MICROSECOND", F.col("pickup_dt"), F.col("publish_time")) / 3.6e9
    return trips.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.min(lag).alias("min_lag_hours"),
        F.avg(lag).alias("avg_lag_hours"), F.max(lag).alias("max_lag_hours"))


def longest_trips(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` longest trips by distance (ties by message position)."""
    return (trips.orderBy(F.col("trip_distance").desc(), "partition_id", "msg_offset")
            .limit(k))


def negative_duration_trips(trips: DataFrame) -> DataFrame:
    """Clean trips whose dropoff is not after their pickup."""
    return trips.where(F.col("dropoff_dt") <= F.col("pickup_dt"))


def trip_sample(trips: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Keep each trip independently with probability ``fraction``."""
    return trips.sample(withReplacement=False, fraction=fraction, seed=seed)


def quartiles(trips: DataFrame, column: str) -> DataFrame:
    """Per ``miles``: the values of a column at a quarter and three quarters of the ranks.

    Equal values are counted first, so a large group arrives as its distinct values.
    """
    group = Window.partitionBy("miles")
    counted = trips.groupBy("miles", column).agg(F.count(F.lit(1)).alias("n")).select(
        "miles", column, F.sum("n").over(group).alias("trips"),
        F.sum("n").over(group.orderBy(column).rowsBetween(Window.unboundedPreceding, 0)).alias("rank"))

    def value_at(quarters: int) -> Column:
        return F.min(F.when(F.col("rank") * 4 >= F.col("trips") * quarters, F.col(column)))

    return counted.groupBy("miles").agg(value_at(1).alias(f"q1_{column}"), value_at(3).alias(f"q3_{column}"))


def implausible_trips(trips: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Trips whose duration or fare is far out of line with trips of as many miles.

    Out of line is what lies more than three interquartile ranges outside the quartiles.
    """
    measures = {"trip_duration_mins": "duration_out", "fare_amount": "fare_out"}
    trips = trips.select(*keys, F.floor("trip_distance").cast("int").alias("miles"),
                         F.col("trip_duration_mins").cast("decimal(12,2)").alias("trip_duration_mins"),
                         F.col("fare_amount").cast(MONEY).alias("fare_amount"))
    judged = trips
    for column, flag in measures.items():
        low, high = F.col(f"q1_{column}"), F.col(f"q3_{column}")
        # Clean trips are shorter than 200 miles, so there are at most 201 rows of quartiles.
        judged = judged.join(F.broadcast(quartiles(trips, column)), "miles").withColumn(
            flag, (F.col(column) < low - 3 * (high - low)) | (F.col(column) > high + 3 * (high - low)))
    return judged.where("duration_out or fare_out").select(*keys, "miles", *measures, *measures.values())
