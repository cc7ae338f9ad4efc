"""Reference SQL for DuckDB of the log archive and the reload of corrected months."""

from __future__ import annotations

from meterline.plans.reference_sql import _time, CSV_RECORDS_CTE

#: Every hour with messages has a run, so its own run sees each message first.
MESSAGE_LOG_ARCHIVE_SQL = """
SELECT DISTINCT topic, partition_id, msg_offset, publish_time, msg_value, date_trunc('hour', publish_time) AS run_hour
FROM trip_messages
"""

_MEASURES = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]


def _stored(measure: str) -> str:
    return f"CAST(CAST(CAST({measure} AS VARCHAR) AS DECIMAL(38, 10)) AS DECIMAL(30, 2))"


CORRECTED_MONTH_RELOAD_SQL = CSV_RECORDS_CTE + f""", months AS (
  SELECT DISTINCT regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})[^/]*$', 1) AS month FROM mapped
), timed AS (
  SELECT *, {_time("pickup_datetime")} AS pickup_dt, {_time("dropoff_datetime")} AS dropoff_dt FROM records
), fresh AS (
  SELECT CAST(pickup_dt AS DATE) AS pickup_date, {_stored("total_amount")} AS total_amount FROM timed
  WHERE dropoff_dt IS NOT NULL AND fare_amount > 0 AND trip_distance > 0 AND trip_distance < 200
    AND passenger_count BETWEEN 1 AND 6
    AND strftime(pickup_dt, '%Y-%m') = regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})[^/]*$', 1)
    AND abs(date_diff('second', pickup_dt, dropoff_dt)) < 59999999.7
    AND abs(pickup_location) < 2147483647 AND abs(dropoff_location) < 2147483647
    AND {" AND ".join(f"abs({_stored(m)}) < 1000000" for m in _MEASURES)}
), changed AS (
  SELECT CAST(pickup_dt AS DATE) AS pickup_date, 1 AS b, 0 AS a, coalesce(total_amount, 0) AS rb, 0 AS ra FROM stored_trips
  WHERE strftime(pickup_dt, '%Y-%m') IN (SELECT month FROM months)
  UNION ALL SELECT pickup_date, 0, 1, 0, coalesce(total_amount, 0) FROM fresh
)
SELECT pickup_date, CAST(SUM(b) AS BIGINT), CAST(SUM(a) AS BIGINT), CAST(SUM(rb) AS DECIMAL(22, 2)), CAST(SUM(ra) AS DECIMAL(22, 2))
FROM changed GROUP BY pickup_date
"""

STORE_SQL = {
    "message_log_archive": MESSAGE_LOG_ARCHIVE_SQL,
    "corrected_month_reload": CORRECTED_MONTH_RELOAD_SQL,
}
