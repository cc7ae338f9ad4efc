"""Cleaning rules, rejection reasons and the clean trip rows.

A decoded message is a clean trip when both times are valid, the fare is
present and positive, 0 < distance < 200 and 1 <= passengers <= 6.  Nothing
filters on duration, tip, total, location or date, so zero and negative
durations and totals are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.rounding import exact, mean_half_up
from meterline.schemas import MONEY, TRIP_COLUMNS

#: Upper bound (exclusive) of a plausible trip distance, in miles.
MAX_DISTANCE = 200
#: Allowed passenger counts, both ends included.
MIN_PASSENGERS, MAX_PASSENGERS = 1, 6

#: Rejection reasons in the order the rules are tried.
REASONS = ["undecodable", "bad_pickup", "bad_dropoff", "no_fare",
           "fare_not_positive", "bad_distance", "bad_passengers"]

_WIDE_MONEY = T.DecimalType(38, 2)
#: Larger measures are carried as this value, which no stored column can hold.
_OVERSIZED = 1e10


def complete_flag() -> Column:
    return (F.col("pickup_dt").isNotNull() & F.col("dropoff_dt").isNotNull()
            & F.col("fare_amount").isNotNull())


def fare_flag() -> Column:
    return F.coalesce(F.col("fare_amount") > 0, F.lit(False))


def distance_flag() -> Column:
    d = F.col("trip_distance")
    return F.coalesce((d > 0) & (d < MAX_DISTANCE), F.lit(False))


def passengers_flag() -> Column:
    p = F.col("passenger_count")
    return F.coalesce(p.between(MIN_PASSENGERS, MAX_PASSENGERS), F.lit(False))


def kept_flag() -> Column:
    return complete_flag() & fare_flag() & distance_flag() & passengers_flag()


def validity_flags(parsed: DataFrame) -> DataFrame:
    """Each cleaning rule as its own boolean, plus ``kept`` for all of them."""
    return parsed.select(
        "partition_id", "msg_offset",
        complete_flag().alias("complete"), fare_flag().alias("fare_ok"),
        distance_flag().alias("distance_ok"),
        passengers_flag().alias("passengers_ok"), kept_flag().alias("kept"))


def rejection_reason(is_object: Column) -> Column:
    """The first rule a decoded, time-parsed message fails, or 'kept'."""
    return (F.when(~is_object, F.lit("undecodable"))
            .when(F.col("pickup_dt").isNull(), F.lit("bad_pickup"))
            .when(F.col("dropoff_dt").isNull(), F.lit("bad_dropoff"))
            .when(F.col("fare_amount").isNull(), F.lit("no_fare"))
            .when(~fare_flag(), F.lit("fare_not_positive"))
            .when(~distance_flag(), F.lit("bad_distance"))
            .when(~passengers_flag(), F.lit("bad_passengers"))
            .otherwise(F.lit("kept")))


def _held(c: str) -> Column:
    """A measure, with values beyond every stored column held at the limit."""
    return (F.when(F.col(c) > _OVERSIZED, F.lit(_OVERSIZED))
            .when(F.col(c) < -_OVERSIZED, F.lit(-_OVERSIZED)).otherwise(F.col(c)))


def _money(c: str) -> Column:
    """A measure rounded half away from zero to 2 places, not yet narrowed.

    The cast goes through the shortest decimal text of the double, so a value
    is rounded as written.  An oversized value stays too large for its column,
    so it is counted by the constraint check and raises when narrowed.
    """
    return _held(c).cast(_WIDE_MONEY)


def derive_trip_values(parsed: DataFrame, keep: tuple[str, ...] = (),
                       checked_later: bool = False) -> DataFrame:
    """Clean trips with derived columns, before narrowing to stored types.

    Keeps the rows passing every rule and adds :func:`trip_value_columns`.
    """
    return parsed.where(kept_flag()).select(*keep, *trip_value_columns(checked_later))


def trip_value_columns(checked_later: bool = False) -> list[Column]:
    """The values of a trip, from its decoded fields and parsed times.

    The duration, pickup date and hour, measures rounded to 2 places (wide
    decimals), locations rounded half to even (as doubles), and exact copies
    of the raw measures and the whole-second duration for aggregates that must
    use the values as written.  An exact copy that is beyond any decimal
    raises, unless the caller counts oversized trips itself
    (``checked_later``).
    """
    seconds = F.timestamp_diff("SECOND", F.col("pickup_dt"), F.col("dropoff_dt"))

    def as_written(c: str) -> Column:
        return exact(_held(c) if checked_later else F.col(c))

    return [
        F.col("pickup_dt"), F.col("dropoff_dt"),
        F.bround(F.col("pickup_location"), 0).alias("pickup_location"),
        F.bround(F.col("dropoff_location"), 0).alias("dropoff_location"),
        _money("trip_distance").alias("trip_distance"),
        mean_half_up(seconds.cast(T.DecimalType(20, 0)), F.lit(60), 2)
        .alias("trip_duration_mins"),
        _money("fare_amount").alias("fare_amount"),
        _money("tip_amount").alias("tip_amount"),
        _money("total_amount").alias("total_amount"),
        F.col("passenger_count"),
        F.to_date("pickup_dt").alias("pickup_date"),
        F.hour("pickup_dt").alias("pickup_hour"),
        seconds.alias("trip_seconds"),
        as_written("fare_amount").alias("exact_fare"),
        as_written("tip_amount").alias("exact_tip"),
        as_written("trip_distance").alias("exact_distance"),
        as_written("total_amount").alias("exact_total"),
    ]


def conform_trips(values: DataFrame, keep: tuple[str, ...] = (),
                  duration: T.DecimalType = MONEY) -> DataFrame:
    """Narrow trip values to the stored column types.

    Under ANSI mode a value that does not fit its stored type raises here, so
    an oversized value fails the job instead of being stored as null.  Trips
    that are not stored take a ``duration`` type that holds any duration.
    """
    cols = []
    for c in TRIP_COLUMNS:
        if c in ("pickup_location", "dropoff_location"):
            cols.append(F.col(c).cast("int").alias(c))
        elif c == "trip_duration_mins":
            cols.append(F.col(c).cast(duration).alias(c))
        elif c in ("trip_distance", "fare_amount", "tip_amount", "total_amount"):
            cols.append(F.col(c).cast(MONEY).alias(c))
        else:
            cols.append(F.col(c))
    return values.select(*keep, *cols)
