"""Reference SQL for DuckDB of the demand, load-history and raw-cell jobs.

Written plainly rather than fast: trips under way are counted moment by moment.
"""

from __future__ import annotations

from meterline.plans.reference_sql import _NUMBER, _WS, _time, CSV_RECORDS_CTE, MESSAGES_CTE

#: Clean trips, a message that was sent again counting once.
_ONCE_CTE = MESSAGES_CTE + """, once AS (
  SELECT clean.* FROM clean JOIN (
    SELECT DISTINCT ON (msg_value) partition_id, msg_offset FROM trip_messages
    ORDER BY msg_value, partition_id, msg_offset) USING (partition_id, msg_offset)
)"""

PEAK_TRIPS_UNDER_WAY_SQL = _ONCE_CTE + """, going AS (
  SELECT pickup_dt, dropoff_dt, date_trunc('hour', pickup_dt) AS h FROM once WHERE dropoff_dt > pickup_dt
), moments AS (
  SELECT DISTINCT h, pickup_dt AS m FROM going UNION SELECT h, h FROM going
), counted AS (
  SELECT h, m, (SELECT COUNT(*) FROM going g WHERE g.pickup_dt <= m AND m < g.dropoff_dt) AS n FROM moments
)
SELECT CAST(h AS DATE), CAST(hour(h) AS INTEGER), (SELECT COUNT(*) FROM going g WHERE g.h = c.h), MAX(n),
  arg_max(m, (n, -epoch(m))) FROM counted c GROUP BY h
"""

TAXIS_NEEDED_PER_LOCATION_SQL = _ONCE_CTE + """, events AS (
  SELECT pickup_dt AS m, pickup_location AS location, 1 AS p, 0 AS d FROM once
  UNION ALL SELECT dropoff_dt, dropoff_location, 0, 1 FROM once
), totals AS (
  SELECT *, CAST(m AS DATE) AS day, SUM(p) OVER w AS taken,
    coalesce(SUM(d) OVER (PARTITION BY CAST(m AS DATE), location ORDER BY m
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING), 0) AS brought
  FROM events WINDOW w AS (PARTITION BY CAST(m AS DATE), location ORDER BY m)
), days AS (
  SELECT day, location, SUM(p) AS pickups, SUM(d) AS dropoffs,
    greatest(coalesce(MAX(taken - brought) FILTER (WHERE p = 1), 0), 0) AS needed
  FROM totals GROUP BY day, location
)
SELECT day, location, CAST(pickups AS BIGINT), CAST(dropoffs AS BIGINT), CAST(needed AS BIGINT),
  CAST(needed - pickups + dropoffs AS BIGINT) FROM days
"""

HOURLY_DEMAND_VS_USUAL_SQL = _ONCE_CTE + """, grid AS (
  SELECT d.pickup_date, CAST(h AS INTEGER) AS pickup_hour,
    (SELECT COUNT(*) FROM once o WHERE o.pickup_date = d.pickup_date AND o.pickup_hour = h) AS trips
  FROM (SELECT DISTINCT pickup_date FROM once) d, range(24) r(h)
)
SELECT a.pickup_date, a.pickup_hour, a.trips, CAST(COUNT(b.trips) AS INTEGER),
  CAST(median(b.trips) AS DECIMAL(12, 1)), CAST(a.trips - median(b.trips) AS DECIMAL(12, 1))
FROM grid a LEFT JOIN grid b ON a.pickup_hour = b.pickup_hour AND abs(a.pickup_date - b.pickup_date) IN (7, 14, 21, 28)
GROUP BY a.pickup_date, a.pickup_hour, a.trips
"""

_STATISTICS = ("trip_count, avg_fare, avg_tip, avg_distance, avg_duration_mins, total_revenue, avg_passengers")

LOAD_RUN_HISTORY_SQL = f"""
WITH gaps AS (
  SELECT *, CASE WHEN inserted_at - lag(inserted_at) OVER (ORDER BY inserted_at, id) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS g
  FROM stored_hourly
), runs AS (
  SELECT *, SUM(g) OVER (ORDER BY inserted_at, id) AS run_no FROM gaps
), latest AS (
  SELECT *, ROW({_STATISTICS}) AS v FROM runs
  QUALIFY row_number() OVER (PARTITION BY run_no, pickup_date, pickup_hour ORDER BY inserted_at DESC, id DESC) = 1
), compared AS (
  SELECT *, lag(run_no) OVER w AS earlier, v IS NOT DISTINCT FROM lag(v) OVER w AS same
  FROM latest WINDOW w AS (PARTITION BY pickup_date, pickup_hour ORDER BY run_no)
)
SELECT CAST(run_no AS BIGINT), (SELECT MIN(inserted_at) FROM runs r WHERE r.run_no = c.run_no),
  (SELECT MAX(inserted_at) FROM runs r WHERE r.run_no = c.run_no), COUNT(*), CAST(SUM(coalesce(trip_count, 0)) AS BIGINT),
  COUNT(*) FILTER (WHERE earlier IS NULL), COUNT(*) FILTER (WHERE earlier IS NOT NULL AND NOT same),
  COUNT(*) FILTER (WHERE earlier IS NOT NULL AND same)
FROM compared c GROUP BY run_no
"""

HOURLY_STATS_HISTORY_SQL = f"""
WITH single AS (
  SELECT *, ROW({_STATISTICS}) AS v FROM stored_hourly
  QUALIFY row_number() OVER (PARTITION BY pickup_date, pickup_hour, inserted_at ORDER BY id DESC) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS begins
  FROM single WINDOW w AS (PARTITION BY pickup_date, pickup_hour ORDER BY inserted_at)
)
SELECT pickup_date, pickup_hour, inserted_at AS valid_from, lead(inserted_at) OVER w AS valid_to,
  (SELECT COUNT(*) FROM single s WHERE s.pickup_date = m.pickup_date AND s.pickup_hour = m.pickup_hour
     AND s.inserted_at >= m.inserted_at AND s.inserted_at < coalesce((SELECT MIN(n.inserted_at) FROM marked n
       WHERE n.begins AND n.pickup_date = m.pickup_date AND n.pickup_hour = m.pickup_hour AND n.inserted_at > m.inserted_at),
       TIMESTAMP '9999-01-01')) AS times_stored, {_STATISTICS}
FROM marked m WHERE begins WINDOW w AS (PARTITION BY pickup_date, pickup_hour ORDER BY inserted_at)
"""

#: Clean CSV trips by source file and line.
_CSV_TRIPS_CTE = CSV_RECORDS_CTE + f""", timed AS (
  SELECT *, {_time("pickup_datetime")} AS pickup_dt, {_time("dropoff_datetime")} AS dropoff_dt FROM records
), trips AS (
  SELECT source_file, line_no, pickup_dt FROM timed
  WHERE pickup_dt IS NOT NULL AND dropoff_dt IS NOT NULL AND fare_amount > 0
    AND trip_distance > 0 AND trip_distance < 200 AND passenger_count BETWEEN 1 AND 6
)"""


def _decimal(cell: str) -> str:
    text = f"NULLIF(regexp_extract({cell}, '^{_WS}*({_NUMBER}){_WS}*$', 1), '')"
    return f"TRY_CAST({text} AS DECIMAL(30, 15))"


def _point(end: str) -> str:
    lon, lat = _decimal(f"{end}_longitude"), _decimal(f"{end}_latitude")
    return f"SELECT '{end}' AS kind, {lon} AS lon, {lat} AS lat FROM trips JOIN yellow_csv_lonlat USING (source_file, line_no)"


TRIP_DENSITY_BY_MAP_CELL_SQL = _CSV_TRIPS_CTE + f""", points AS (
  {_point("pickup")} UNION ALL {_point("dropoff")}
), placed AS (
  SELECT kind, coalesce(lon != 0 AND lat != 0 AND abs(lon) <= 180 AND abs(lat) <= 90, false) AS ok, lon, lat FROM points
)
SELECT CASE WHEN ok THEN CAST(floor(lon * 100) AS INTEGER) END AS cell_lon, CASE WHEN ok THEN CAST(floor(lat * 100) AS INTEGER) END AS cell_lat,
  COUNT(*) FILTER (WHERE kind = 'pickup'), COUNT(*) FILTER (WHERE kind = 'dropoff') FROM placed GROUP BY ALL
"""

_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
            "congestion_surcharge", "total_amount"]


def _amounts(table: str, absent: str = "") -> str:
    cells = ", ".join(("0" if c == absent else f"coalesce({_decimal('r.' + c)}, 0)") + f" AS {c}" for c in _AMOUNTS)
    return (f"SELECT CAST(pickup_dt AS DATE) AS pickup_date, NULLIF(r.payment_type, '') AS payment_type, {cells} "
            f"FROM trips JOIN {table} r USING (source_file, line_no)")


_SUMS = ", ".join(f"CAST(round(SUM({c}), 2) AS DECIMAL(22, 2)) AS {c}" for c in [*_AMOUNTS, "unexplained"])

REVENUE_BY_PAYMENT_TYPE_SQL = _CSV_TRIPS_CTE + f""", cells AS (
  {_amounts("yellow_csv_lonlat", "congestion_surcharge")} UNION ALL {_amounts("yellow_csv_zone")}
), explained AS (
  SELECT *, total_amount - ({" + ".join(_AMOUNTS[:-1])}) AS unexplained FROM cells
)
SELECT pickup_date, payment_type, COUNT(*) AS trips, {_SUMS}, COUNT(*) FILTER (WHERE unexplained != 0) AS mismatched_trips
FROM explained GROUP BY pickup_date, payment_type
"""

DEMAND_SQL = {
}
