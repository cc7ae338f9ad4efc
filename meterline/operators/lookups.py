"""The lookup queries served from the stored tables.

Each lookup validates its arguments before reading anything, filters on the
partition column where it can (so a date lookup reads one partition) and
returns a top-k, which Spark runs as a per-partition top-k plus a final merge
(``TakeOrderedAndProject``) rather than a full sort.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.metrics import daily_summary

#: Row caps and defaults of the three lookups.
HOURLY_DEFAULT_LIMIT, HOURLY_MAX_LIMIT = 100, 1000
TRIPS_DEFAULT_LIMIT, TRIPS_MAX_LIMIT = 50, 500
SUMMARY_DAYS = 30

_DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def check_date(value: str | None) -> date | None:
    """None (no filter) for None or '', else the date; raises ValueError."""
    if value is None or value == "":
        return None
    if not isinstance(value, str) or not _DATE_TEXT.fullmatch(value):
        raise ValueError(f"date must be yyyy-MM-dd, got {value!r}")
    return date.fromisoformat(value)


def check_limit(limit: int, cap: int) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int):
        raise ValueError(f"limit must be an integer, got {limit!r}")
    if limit < 0 or limit > cap:
        raise ValueError(f"limit must be between 0 and {cap}, got {limit}")
    return limit


def check_hour(hour: int | None) -> int | None:
    if hour is None:
        return None
    if isinstance(hour, bool) or not isinstance(hour, int) or not 0 <= hour <= 23:
        raise ValueError(f"hour must be 0-23, got {hour!r}")
    return hour


def _tie_break(table: DataFrame, first: list[Column], skip: set[str]) -> list[Column]:
    """Order keys: ``first``, then every other business column ascending
    (nulls last), then ``id`` so that even exact copies come in one order."""
    rest = [F.col(c).asc_nulls_last() for c in table.columns if c not in skip]
    last = [F.col("id").asc()] if "id" in table.columns else []
    return first + rest + last


def hourly_lookup(hourly: DataFrame, date_text: str | None = None, hour: int | None = None,
                  limit: int = HOURLY_DEFAULT_LIMIT) -> DataFrame:
    """Stored hourly rows, newest date first, then hour, up to ``limit``."""
    day = check_date(date_text)
    hour = check_hour(hour)
    limit = check_limit(limit, HOURLY_MAX_LIMIT)
    rows = hourly
    if day is not None:
        rows = rows.where(F.col("pickup_date") == F.lit(day))
    if hour is not None:
        rows = rows.where(F.col("pickup_hour") == F.lit(hour))
    order = _tie_break(hourly, [F.col("pickup_date").desc(), F.col("pickup_hour").asc()],
                       {"id", "inserted_at", "pickup_date", "pickup_hour"})
    return rows.orderBy(*order).limit(limit)


def summary_lookup(hourly: DataFrame, date_text: str | None = None,
                   days: int = SUMMARY_DAYS) -> DataFrame:
    """The daily summary of the latest ``days`` dates with data, newest first."""
    day = check_date(date_text)
    rows = hourly
    if day is not None:
        rows = rows.where(F.col("pickup_date") == F.lit(day))
    return daily_summary(rows).orderBy(F.col("pickup_date").desc()).limit(days)


def recent_trips(trips: DataFrame, date_text: str | None = None,
                 limit: int = TRIPS_DEFAULT_LIMIT) -> DataFrame:
    """The most recent stored trips by pickup time, up to ``limit``."""
    day = check_date(date_text)
    limit = check_limit(limit, TRIPS_MAX_LIMIT)
    rows = trips
    if day is not None:
        rows = rows.where(F.col("pickup_date") == F.lit(day))
    order = _tie_break(trips, [F.col("pickup_dt").desc()], {"id", "inserted_at", "pickup_dt"})
    return rows.orderBy(*order).limit(limit)
