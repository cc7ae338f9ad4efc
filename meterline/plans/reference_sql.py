"""Reference SQL for DuckDB, stating independently what the jobs compute.

Each constant is a complete DuckDB query over the input tables registered as
views under their own names (``trip_messages``, ``stored_hourly``, ...).
The tests run them next to the Spark jobs and compare results.  Exact
rounding is written with integer arithmetic (HUGEINT), since DuckDB divides
decimals in floating point: with ``N`` a sum in units of 1e-10 and ``M`` a
count, the mean in hundredths, rounded half away from zero, is
``sign(N) * ((2|N| + M*1e8) // (2*M*1e8))``.
"""

from __future__ import annotations

#: Unicode white space (RE2's \s covers only the ASCII part).
_WS = (r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
       r"\x{205F}\x{3000}]")
_NUMBERS = ["trip_distance", "pickup_location", "dropoff_location", "fare_amount",
            "tip_amount", "total_amount"]
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def _num(field: str) -> str:
    kind = f"json_type(j, '$.{field}')"
    return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(j->>'$.{field}' AS DOUBLE) END AS {field}, "
            f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(j->>'$.{field}' AS DECIMAL(38, 10)) END AS {field}_exact")


def _time(field: str) -> str:
    t = f"regexp_replace({field}, '^{_WS}+|{_WS}+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '{_TIME}') "
            f"THEN CAST(try_strptime(replace({t}, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END")


def _round_mean(total_e10: str, count: str, digits: int = 8) -> str:
    """Mean of a HUGEINT sum in 1e-10 units, half away from zero, to 2 places."""
    n, m = f"({total_e10})", f"CAST({count} AS HUGEINT)"
    q = f"((2 * abs({n}) + {m} * 100000000) // (2 * {m} * 100000000))"
    return (f"CASE WHEN {m} > 0 THEN CAST(CAST(sign({n}) * {q} AS DECIMAL(18, 0)) * 0.01 "
            f"AS DECIMAL({digits}, 2)) END")


def _e10(expr: str) -> str:
    return f"CAST(({expr}) * 10000000000 AS HUGEINT)"


#: Decoded messages, parsed times and the first failing cleaning rule.
MESSAGES_CTE = f"""
WITH raw AS (
  SELECT partition_id, msg_offset, publish_time, msg_value,
         regexp_replace(decode(msg_value), ':\\s*NaN\\b', ': null', 'g') AS txt
  FROM trip_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
  FROM raw
), decoded AS (
  SELECT partition_id, msg_offset, publish_time, msg_value, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.pickup_datetime') = 'VARCHAR' THEN j->>'$.pickup_datetime' END
      AS pickup_datetime,
    CASE WHEN json_type(j, '$.dropoff_datetime') = 'VARCHAR' THEN j->>'$.dropoff_datetime' END
      AS dropoff_datetime,
    CASE WHEN json_type(j, '$.passenger_count') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(j->>'$.passenger_count' AS INTEGER) END AS passenger_count,
    {", ".join(_num(f) for f in _NUMBERS)}
  FROM obj
), parsed AS (
  SELECT *, {_time("pickup_datetime")} AS pickup_dt, {_time("dropoff_datetime")} AS dropoff_dt
  FROM decoded
), judged AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'undecodable'
         WHEN pickup_dt IS NULL THEN 'bad_pickup'
         WHEN dropoff_dt IS NULL THEN 'bad_dropoff'
         WHEN fare_amount IS NULL THEN 'no_fare'
         WHEN NOT fare_amount > 0 THEN 'fare_not_positive'
         WHEN trip_distance IS NULL OR NOT (trip_distance > 0 AND trip_distance < 200)
           THEN 'bad_distance'
         WHEN passenger_count IS NULL OR NOT passenger_count BETWEEN 1 AND 6
           THEN 'bad_passengers'
         ELSE 'kept' END AS reason
  FROM parsed
), clean AS (
  SELECT partition_id, msg_offset, publish_time, pickup_dt, dropoff_dt,
    CAST(round_even(pickup_location, 0) AS INTEGER) AS pickup_location,
    CAST(round_even(dropoff_location, 0) AS INTEGER) AS dropoff_location,
    round(trip_distance_exact, 2) AS trip_distance,
    date_diff('second', pickup_dt, dropoff_dt) AS trip_seconds,
    round(fare_amount_exact, 2) AS fare_amount,
    round(tip_amount_exact, 2) AS tip_amount,
    round(total_amount_exact, 2) AS total_amount,
    passenger_count,
    CAST(pickup_dt AS DATE) AS pickup_date,
    CAST(hour(pickup_dt) AS INTEGER) AS pickup_hour,
    trip_distance_exact, fare_amount_exact, tip_amount_exact, total_amount_exact
  FROM judged WHERE reason = 'kept'
)
"""

#: Stored duration in minutes (2 places, half away from zero) of a clean row.
_DURATION = (f"CAST(CAST(sign(trip_seconds) * ((2 * abs(CAST(trip_seconds AS HUGEINT)) * 100 + 60)"
             f" // 120) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2))")

REJECTION_COUNTS_BY_REASON_SQL = MESSAGES_CTE + """
SELECT reason, COUNT(*) AS messages FROM judged GROUP BY reason
"""

STAGE_COUNTS_SQL = MESSAGES_CTE + """
SELECT COUNT(*) AS messages_read,
       COUNT(*) FILTER (WHERE is_object) AS decoded,
       COUNT(*) FILTER (WHERE pickup_dt IS NOT NULL AND dropoff_dt IS NOT NULL
                          AND fare_amount IS NOT NULL) AS complete,
       COUNT(*) FILTER (WHERE reason = 'kept') AS clean
FROM judged
"""

TRIP_VALIDITY_FLAGS_SQL = MESSAGES_CTE + """
SELECT partition_id, msg_offset,
  coalesce(pickup_dt IS NOT NULL AND dropoff_dt IS NOT NULL AND fare_amount IS NOT NULL, false)
    AS complete,
  coalesce(fare_amount > 0, false) AS fare_ok,
  coalesce(trip_distance > 0 AND trip_distance < 200, false) AS distance_ok,
  coalesce(passenger_count BETWEEN 1 AND 6, false) AS passengers_ok,
  reason = 'kept' AS kept
FROM judged
"""

PARSE_TRIP_TIMES_SQL = MESSAGES_CTE + """
SELECT partition_id, msg_offset, pickup_dt, dropoff_dt FROM parsed
"""

JSON_DECODE_MESSAGES_SQL = MESSAGES_CTE + f"""
SELECT partition_id, msg_offset, pickup_datetime, dropoff_datetime, passenger_count,
  {", ".join(_NUMBERS)} FROM decoded
"""


def _hourly_measures(duration_digits: int) -> str:
    return f"""
  COUNT(*) AS trip_count,
  {_round_mean(f"SUM({_e10('fare_amount_exact')})", "COUNT(fare_amount_exact)")} AS avg_fare,
  {_round_mean(f"SUM({_e10('tip_amount_exact')})", "COUNT(tip_amount_exact)")} AS avg_tip,
  {_round_mean(f"SUM({_e10('trip_distance_exact')})", "COUNT(trip_distance_exact)")} AS avg_distance,
  {_round_mean("SUM(CAST(trip_seconds AS HUGEINT)) * 10000000000", "COUNT(*) * 60", duration_digits)}
    AS avg_duration_mins,
  CAST(round(SUM(total_amount_exact), 2) AS DECIMAL(12, 2)) AS total_revenue,
  CAST({_round_mean(f"SUM({_e10('passenger_count')})", "COUNT(passenger_count)")}
    AS DECIMAL(4, 2)) AS avg_passengers
"""


_HOURLY_MEASURES = _hourly_measures(8)

HOURLY_TRIP_STATS_SQL = MESSAGES_CTE + f"""
SELECT pickup_date, pickup_hour, {_HOURLY_MEASURES}
FROM clean GROUP BY pickup_date, pickup_hour
"""

HOURLY_LOCATION_STATS_SQL = MESSAGES_CTE + f"""
SELECT pickup_date, pickup_hour, {_hourly_measures(12)}, pickup_location
FROM clean GROUP BY pickup_date, pickup_hour, pickup_location
"""

_HOURLY_CTE = f""", hourly AS (
SELECT pickup_date, pickup_hour, {_HOURLY_MEASURES}
FROM clean GROUP BY pickup_date, pickup_hour
)
"""


def _daily_from_hourly(source: str) -> str:
    return f"""
SELECT pickup_date, CAST(SUM(trip_count) AS BIGINT) AS total_trips,
  {_round_mean(f"SUM({_e10('avg_fare')})", "COUNT(avg_fare)")} AS avg_fare,
  CAST(SUM(total_revenue) AS DECIMAL(22, 2)) AS daily_revenue
FROM {source} GROUP BY pickup_date
"""


DAILY_SUMMARY_FROM_MESSAGES_SQL = MESSAGES_CTE + _HOURLY_CTE + _daily_from_hourly("hourly")
DAILY_SUMMARY_ALL_SQL = _daily_from_hourly("stored_hourly")

DAILY_TRIP_SUMMARY_SQL = MESSAGES_CTE + f"""
SELECT pickup_date, COUNT(*) AS total_trips,
  {_round_mean(f"SUM({_e10('fare_amount')})", "COUNT(fare_amount)")} AS avg_fare,
  CAST(SUM(total_amount) AS DECIMAL(22, 2)) AS daily_revenue
FROM clean GROUP BY pickup_date
"""

PEAK_HOUR_PER_DAY_SQL = MESSAGES_CTE + _HOURLY_CTE + """
SELECT pickup_date, pickup_hour, trip_count, avg_fare, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_date
                               ORDER BY trip_count DESC, pickup_hour ASC) AS rn
  FROM hourly) WHERE rn = 1
"""

TOP_PICKUP_LOCATIONS_PER_DAY_SQL = MESSAGES_CTE + """
SELECT pickup_date, CAST(rn AS INTEGER) AS rank, pickup_location, trips FROM (
  SELECT pickup_date, pickup_location, COUNT(*) AS trips,
         row_number() OVER (PARTITION BY pickup_date
                            ORDER BY COUNT(*) DESC, pickup_location ASC NULLS LAST) AS rn
  FROM clean GROUP BY pickup_date, pickup_location) WHERE rn <= 5
"""

TRIPS_BY_PASSENGER_COUNT_SQL = MESSAGES_CTE + f"""
SELECT passenger_count, COUNT(*) AS trips,
  {_round_mean(f"SUM({_e10('trip_distance')})", "COUNT(trip_distance)")} AS avg_distance,
  {_round_mean(f"SUM({_e10('fare_amount')})", "COUNT(fare_amount)")} AS avg_fare
FROM clean GROUP BY passenger_count
"""

OD_FLOW_MATRIX_SQL = MESSAGES_CTE + f"""
SELECT pickup_location, dropoff_location, COUNT(*) AS trips,
  {_round_mean(f"SUM({_e10('fare_amount')})", "COUNT(fare_amount)")} AS avg_fare,
  {_round_mean(f"SUM({_e10('trip_distance')})", "COUNT(trip_distance)")} AS avg_distance
FROM clean GROUP BY pickup_location, dropoff_location
"""

HOT_PICKUP_LOCATIONS_SQL = MESSAGES_CTE + """
SELECT pickup_location, trips, trips / total AS share FROM (
  SELECT pickup_location, COUNT(*) AS trips, SUM(COUNT(*)) OVER () AS total
  FROM clean GROUP BY pickup_location) WHERE trips >= 0.01 * total
"""

WEEKDAY_HOUR_PROFILE_SQL = MESSAGES_CTE + """
, cells AS (
  SELECT CAST(isodow(pickup_date) AS INTEGER) AS weekday, pickup_hour, COUNT(*) AS trips
  FROM clean GROUP BY ALL
), days AS (
  SELECT CAST(isodow(pickup_date) AS INTEGER) AS weekday, COUNT(DISTINCT pickup_date) AS days
  FROM clean GROUP BY ALL
)
SELECT weekday, pickup_hour, trips, days, trips / days AS trips_per_day
FROM cells JOIN days USING (weekday)
"""

FARE_PER_MILE_BY_HOUR_SQL = MESSAGES_CTE + """
SELECT pickup_hour, COUNT(*) AS trips,
  CAST(SUM(fare_amount) AS DOUBLE) / CAST(SUM(trip_distance) AS DOUBLE) AS fare_per_mile,
  CAST(SUM(tip_amount) AS DOUBLE)
    / CAST(SUM(fare_amount) FILTER (WHERE tip_amount IS NOT NULL) AS DOUBLE) AS tip_share
FROM clean GROUP BY pickup_hour
"""

LONGEST_TRIPS_TOP_K_SQL = MESSAGES_CTE + f"""
SELECT partition_id, msg_offset, CAST(trip_distance AS DECIMAL(8, 2)) AS trip_distance,
  CAST(duration AS DECIMAL(12, 2)) AS trip_duration_mins,
  CAST(fare_amount AS DECIMAL(8, 2)) AS fare_amount, pickup_dt
FROM (SELECT *, {_DURATION} AS duration FROM clean
      ORDER BY trip_distance DESC, partition_id, msg_offset LIMIT 20)
ORDER BY trip_distance DESC, partition_id, msg_offset
"""

MEDIAN_DURATION_PER_HOUR_SQL = MESSAGES_CTE + f"""
, d AS (SELECT pickup_date, pickup_hour, {_DURATION} AS v FROM clean),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_date, pickup_hour ORDER BY v) AS r,
         COUNT(*) OVER (PARTITION BY pickup_date, pickup_hour) AS n
  FROM d)
SELECT pickup_date, pickup_hour, n AS trips, CAST(v AS DECIMAL(8, 2)) AS median_duration_mins
FROM ranked WHERE r = (n + 1) // 2
"""

TUMBLING_15MIN_COUNTS_SQL = MESSAGES_CTE + """
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_dt) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, pickup_dt) + INTERVAL 15 MINUTE AS window_end,
       COUNT(*) AS trips, CAST(coalesce(SUM(total_amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM clean GROUP BY ALL
"""

SLIDING_HOUR_COUNTS_SQL = MESSAGES_CTE + """
, starts AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, pickup_dt) - INTERVAL 15 MINUTE * k AS window_start
  FROM clean, range(4) t(k)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, COUNT(*) AS trips
FROM starts GROUP BY window_start
"""

ROLLING_7_DAY_REVENUE_SQL = MESSAGES_CTE + """
, daily AS (
  SELECT pickup_date, CAST(coalesce(SUM(total_amount), 0) AS DECIMAL(22, 2)) AS daily_revenue
  FROM clean GROUP BY pickup_date
)
SELECT a.pickup_date, a.daily_revenue, CAST(SUM(b.daily_revenue) AS DECIMAL(22, 2)) AS revenue_7d
FROM daily a JOIN daily b ON b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY a.pickup_date, a.daily_revenue
"""

MESSAGE_PARTITION_OFFSETS_SQL = """
SELECT topic, partition_id, MIN(msg_offset) AS first_offset, MAX(msg_offset) AS last_offset,
       COUNT(*) AS messages, MIN(publish_time) AS first_publish, MAX(publish_time) AS last_publish
FROM trip_messages GROUP BY topic, partition_id
"""

DUPLICATE_MESSAGES_SQL = """
SELECT msg_value, COUNT(*) AS copies, MIN(publish_time) AS first_publish,
       MAX(publish_time) AS last_publish
FROM trip_messages GROUP BY msg_value HAVING COUNT(*) >= 2
"""

HOURLY_LATEST_RUN_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_date, pickup_hour
                               ORDER BY inserted_at DESC, id DESC) AS rn
  FROM stored_hourly) WHERE rn = 1
"""

_TRIP_KEYS = ("pickup_dt, dropoff_dt, pickup_location, dropoff_location, trip_distance, "
              "trip_duration_mins, fare_amount, tip_amount, total_amount, passenger_count, "
              "pickup_date, pickup_hour")

STORED_TRIPS_DEDUPE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_TRIP_KEYS} ORDER BY inserted_at, id) AS rn
  FROM stored_trips) WHERE rn = 1
"""

STORED_TRIP_DUPLICATE_COUNTS_SQL = f"""
SELECT pickup_date, SUM(n) AS rows, COUNT(*) AS distinct_trips, SUM(n) - COUNT(*) AS surplus
FROM (SELECT {_TRIP_KEYS}, COUNT(*) AS n FROM stored_trips GROUP BY ALL)
GROUP BY pickup_date
"""

HOURLY_VS_TRIPS_RECONCILIATION_SQL = HOURLY_LATEST_RUN_SQL.replace(
    "SELECT * EXCLUDE (rn) FROM (", "WITH latest AS (SELECT * EXCLUDE (rn) FROM (", 1) + """
), trips AS (
  SELECT pickup_date, pickup_hour, COUNT(*) AS trip_rows FROM stored_trips
  WHERE pickup_date IS NOT NULL AND pickup_hour IS NOT NULL GROUP BY ALL
)
SELECT coalesce(l.pickup_date, t.pickup_date) AS pickup_date,
       coalesce(l.pickup_hour, t.pickup_hour) AS pickup_hour,
       l.trip_count AS hourly_count, coalesce(t.trip_rows, 0) AS trip_rows,
       coalesce(t.trip_rows, 0) - l.trip_count AS difference
FROM latest l FULL OUTER JOIN trips t
  ON l.pickup_date = t.pickup_date AND l.pickup_hour = t.pickup_hour
"""

HOURLY_LOOKUP_SQL = """
SELECT * FROM stored_hourly
ORDER BY pickup_date DESC, pickup_hour ASC, pickup_location ASC NULLS LAST,
  trip_count ASC NULLS LAST, avg_fare ASC NULLS LAST, avg_tip ASC NULLS LAST,
  avg_distance ASC NULLS LAST, avg_duration_mins ASC NULLS LAST, total_revenue ASC NULLS LAST,
  avg_passengers ASC NULLS LAST, id ASC
LIMIT 100
"""

RECENT_TRIPS_SQL = """
SELECT * FROM stored_trips
ORDER BY pickup_dt DESC, dropoff_dt ASC NULLS LAST, pickup_location ASC NULLS LAST,
  dropoff_location ASC NULLS LAST, trip_distance ASC NULLS LAST,
  trip_duration_mins ASC NULLS LAST, fare_amount ASC NULLS LAST, tip_amount ASC NULLS LAST,
  total_amount ASC NULLS LAST, passenger_count ASC NULLS LAST, pickup_date ASC NULLS LAST,
  pickup_hour ASC NULLS LAST, id ASC
LIMIT 50
"""

DAILY_SUMMARY_LOOKUP_SQL = ("SELECT * FROM (" + DAILY_SUMMARY_ALL_SQL +
                            ") ORDER BY pickup_date DESC LIMIT 30")

#: Query name -> reference SQL, for every query stated here.
REFERENCE_SQL = {
    "json_decode_messages": JSON_DECODE_MESSAGES_SQL,
    "parse_trip_times": PARSE_TRIP_TIMES_SQL,
    "trip_validity_flags": TRIP_VALIDITY_FLAGS_SQL,
    "rejection_counts_by_reason": REJECTION_COUNTS_BY_REASON_SQL,
    "stage_counts": STAGE_COUNTS_SQL,
    "hourly_trip_stats": HOURLY_TRIP_STATS_SQL,
    "daily_summary_from_messages": DAILY_SUMMARY_FROM_MESSAGES_SQL,
    "daily_trip_summary": DAILY_TRIP_SUMMARY_SQL,
    "peak_hour_per_day": PEAK_HOUR_PER_DAY_SQL,
    "top_pickup_locations_per_day": TOP_PICKUP_LOCATIONS_PER_DAY_SQL,
    "trips_by_passenger_count": TRIPS_BY_PASSENGER_COUNT_SQL,
    "od_flow_matrix": OD_FLOW_MATRIX_SQL,
    "hot_pickup_locations": HOT_PICKUP_LOCATIONS_SQL,
    "weekday_hour_profile": WEEKDAY_HOUR_PROFILE_SQL,
    "fare_per_mile_by_hour": FARE_PER_MILE_BY_HOUR_SQL,
    "longest_trips_top_k": LONGEST_TRIPS_TOP_K_SQL,
    "median_duration_per_hour": MEDIAN_DURATION_PER_HOUR_SQL,
    "tumbling_15min_counts": TUMBLING_15MIN_COUNTS_SQL,
    "sliding_hour_counts": SLIDING_HOUR_COUNTS_SQL,
    "rolling_7_day_revenue": ROLLING_7_DAY_REVENUE_SQL,
    "hourly_location_stats": HOURLY_LOCATION_STATS_SQL,
    "message_partition_offsets": MESSAGE_PARTITION_OFFSETS_SQL,
    "duplicate_messages": DUPLICATE_MESSAGES_SQL,
    "daily_summary_all": DAILY_SUMMARY_ALL_SQL,
    "daily_summary_lookup": DAILY_SUMMARY_LOOKUP_SQL,
    "hourly_latest_run": HOURLY_LATEST_RUN_SQL,
    "stored_trips_dedupe": STORED_TRIPS_DEDUPE_SQL,
    "stored_trip_duplicate_counts": STORED_TRIP_DUPLICATE_COUNTS_SQL,
    "hourly_vs_trips_reconciliation": HOURLY_VS_TRIPS_RECONCILIATION_SQL,
    "hourly_lookup": HOURLY_LOOKUP_SQL,
    "recent_trips": RECENT_TRIPS_SQL,
}

# ---------------------------------------------------------------- CSV files

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _csv_number(cell: str) -> str:
    m = f"regexp_extract({cell}, '^{_WS}*({_NUMBER}){_WS}*$', 1)"
    return f"TRY_CAST(NULLIF({m}, '') AS DOUBLE)"


def _blank(cell: str) -> str:
    return f"({cell} IS NULL OR regexp_full_match({cell}, '{_WS}*'))"


#: Both raw-row tables under the canonical field names (empty cell -> null).
CSV_MAPPED_CTE = """
WITH mapped AS (
  SELECT source_file, line_no, 'lonlat' AS layout,
    NULLIF(tpep_pickup_datetime, '') AS pickup_datetime,
    NULLIF(tpep_dropoff_datetime, '') AS dropoff_datetime,
    NULLIF(passenger_count, '') AS passenger_count, NULLIF(trip_distance, '') AS trip_distance,
    NULLIF(pickup_longitude, '') AS pickup_location,
    NULLIF(dropoff_longitude, '') AS dropoff_location,
    NULLIF(fare_amount, '') AS fare_amount, NULLIF(tip_amount, '') AS tip_amount,
    NULLIF(total_amount, '') AS total_amount
  FROM yellow_csv_lonlat
  UNION ALL
  SELECT source_file, line_no, 'zone',
    NULLIF(tpep_pickup_datetime, ''), NULLIF(tpep_dropoff_datetime, ''),
    NULLIF(passenger_count, ''), NULLIF(trip_distance, ''), NULLIF(PULocationID, ''),
    NULLIF(DOLocationID, ''), NULLIF(fare_amount, ''), NULLIF(tip_amount, ''),
    NULLIF(total_amount, '')
  FROM yellow_csv_zone
)"""

CSV_RECORDS_CTE = CSV_MAPPED_CTE + f""", kept AS (
  SELECT * FROM mapped
  WHERE NOT {_blank('pickup_datetime')} AND coalesce({_csv_number('fare_amount')} > 0, false)
), records AS (
  SELECT source_file, line_no, pickup_datetime,
    coalesce(dropoff_datetime, '') AS dropoff_datetime,
    TRY_CAST(trunc(coalesce({_csv_number('passenger_count')}, 0)) AS INTEGER) AS passenger_count,
    {", ".join(f"coalesce({_csv_number(f)}, 0) AS {f}" for f in _NUMBERS)}
  FROM kept
)"""

INGEST_PREFILTER_SQL = CSV_RECORDS_CTE + f"""
SELECT source_file, line_no, {_csv_number('fare_amount')} AS fare FROM kept
"""

RECORD_DEFAULT_FILL_SQL = CSV_RECORDS_CTE + """
SELECT * FROM records
"""

CSV_SCAN_MAPPED_SQL = CSV_MAPPED_CTE + """
SELECT * FROM mapped
"""

_PROFILE_PARTS = []
for _f in ["pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
           "pickup_location", "dropoff_location", "fare_amount", "tip_amount", "total_amount"]:
    _parsed = _time(_f) if _f in ("pickup_datetime", "dropoff_datetime") else _csv_number(_f)
    _PROFILE_PARTS.append(
        f"SELECT layout, '{_f}' AS field, COUNT(*) AS rows, "
        f"COUNT(*) FILTER (WHERE {_blank(_f)}) AS missing, "
        f"COUNT(*) FILTER (WHERE NOT {_blank(_f)} AND ({_parsed}) IS NULL) AS invalid "
        f"FROM mapped GROUP BY layout")

RAW_FIELD_PROFILE_SQL = CSV_MAPPED_CTE + "\n" + "\nUNION ALL\n".join(_PROFILE_PARTS)

CSV_HOURLY_STATS_SQL = CSV_RECORDS_CTE + f""", decoded AS (
  SELECT source_file AS partition_id, line_no AS msg_offset, NULL AS publish_time,
    pickup_datetime, dropoff_datetime, passenger_count,
    {", ".join(f"{f}, CAST(CAST({f} AS VARCHAR) AS DECIMAL(38, 10)) AS {f}_exact" for f in _NUMBERS)}
  FROM records
)""" + MESSAGES_CTE[MESSAGES_CTE.index("), parsed AS ("):].replace(
    "), parsed AS (", ", parsed AS (", 1).replace(
    "CASE WHEN NOT is_object THEN 'undecodable'\n         WHEN", "CASE WHEN", 1) + f"""
SELECT pickup_date, pickup_hour, {_HOURLY_MEASURES}
FROM clean GROUP BY pickup_date, pickup_hour
"""

CSV_HEADER_MAPPING_SQL = """
WITH cols AS (
  SELECT file_name, UNNEST(generate_series(1, len(string_split(header_line, ',')))) AS position,
         string_split(header_line, ',') AS names
  FROM landing_files WHERE header_line IS NOT NULL AND header_line <> ''
), named AS (
  SELECT file_name, CAST(position AS INTEGER) AS position,
    CASE WHEN len(names[position]) >= 2 AND starts_with(names[position], '"')
              AND ends_with(names[position], '"')
         THEN names[position][2:len(names[position]) - 1] ELSE names[position] END AS source_column
  FROM cols
)
SELECT file_name, position, source_column,
  CASE WHEN contains(lower(source_column), 'pickup_datetime')
         OR contains(lower(source_column), 'tpep_pickup') THEN 'pickup_datetime'
       WHEN contains(lower(source_column), 'dropoff_datetime')
         OR contains(lower(source_column), 'tpep_dropoff') THEN 'dropoff_datetime'
       WHEN lower(source_column) IN ('passenger_count', 'trip_distance', 'fare_amount',
                                     'tip_amount', 'total_amount') THEN lower(source_column)
       WHEN lower(source_column) IN ('pulocationid', 'pickup_longitude') THEN 'pickup_location'
       WHEN lower(source_column) IN ('dolocationid', 'dropoff_longitude') THEN 'dropoff_location'
  END AS field
FROM named
"""

CSV_HEADER_CHECK_SQL = "WITH mapping AS (" + CSV_HEADER_MAPPING_SQL + """
), per_file AS (
  SELECT file_name, COUNT(field) AS mapped, COUNT(DISTINCT field) AS fields,
         bool_or(field = 'pickup_datetime') AS has_pickup, bool_or(field = 'fare_amount') AS has_fare
  FROM mapping GROUP BY file_name
)
SELECT l.file_name,
  CASE WHEN p.file_name IS NULL THEN 'missing_pickup'
       WHEN p.mapped > p.fields THEN 'ambiguous'
       WHEN NOT coalesce(p.has_pickup, false) THEN 'missing_pickup'
       WHEN NOT coalesce(p.has_fare, false) THEN 'missing_fare'
       ELSE 'ok' END AS status,
  CAST(coalesce(p.fields, 0) AS INTEGER) AS mapped_fields
FROM landing_files l LEFT JOIN per_file p USING (file_name)
"""

REFERENCE_SQL.update({
    "csv_scan_mapped": CSV_SCAN_MAPPED_SQL,
    "ingest_prefilter": INGEST_PREFILTER_SQL,
    "record_default_fill": RECORD_DEFAULT_FILL_SQL,
    "raw_field_profile": RAW_FIELD_PROFILE_SQL,
    "csv_hourly_stats": CSV_HOURLY_STATS_SQL,
    "csv_header_mapping": CSV_HEADER_MAPPING_SQL,
    "csv_header_check": CSV_HEADER_CHECK_SQL,
})

# ------------------------------------------------- more message and table queries

HOURLY_STATS_SORTED_SQL = HOURLY_TRIP_STATS_SQL + "ORDER BY pickup_date, pickup_hour\n"

MESSAGE_LOG_SNAPSHOT_READ_SQL = """
SELECT partition_id, msg_offset, publish_time, msg_value FROM trip_messages
"""

REQUIRE_NONEMPTY_LOG_SQL = "SELECT COUNT(*) AS message_count FROM trip_messages"

QUARANTINE_BAD_MESSAGES_SQL = MESSAGES_CTE + """
SELECT partition_id, msg_offset, reason, msg_value FROM judged WHERE reason <> 'kept'
"""

CLEAN_TRIPS_FROM_MESSAGES_SQL = MESSAGES_CTE + f"""
SELECT partition_id, msg_offset, pickup_dt, dropoff_dt, pickup_location, dropoff_location,
  CAST(trip_distance AS DECIMAL(8, 2)) AS trip_distance,
  CAST({_DURATION} AS DECIMAL(8, 2)) AS trip_duration_mins,
  CAST(fare_amount AS DECIMAL(8, 2)) AS fare_amount,
  CAST(tip_amount AS DECIMAL(8, 2)) AS tip_amount,
  CAST(total_amount AS DECIMAL(8, 2)) AS total_amount,
  passenger_count, pickup_date, pickup_hour
FROM clean
"""

NEGATIVE_DURATION_TRIPS_SQL = MESSAGES_CTE + f"""
SELECT partition_id, msg_offset, pickup_dt, dropoff_dt,
  CAST({_DURATION} AS DECIMAL(8, 2)) AS trip_duration_mins
FROM clean WHERE dropoff_dt <= pickup_dt
"""

MESSAGE_PUBLISH_LAG_SQL = MESSAGES_CTE + """
, lags AS (
  SELECT pickup_date, epoch_us(publish_time - pickup_dt) / 3600000000.0 AS lag FROM clean
)
SELECT pickup_date, COUNT(*) AS trips, MIN(lag) AS min_lag_hours, AVG(lag) AS avg_lag_hours,
       MAX(lag) AS max_lag_hours
FROM lags GROUP BY pickup_date
"""

HOURLY_LOOKUP_HOUR_ZERO_SQL = HOURLY_LOOKUP_SQL.replace(
    "SELECT * FROM stored_hourly\n", "SELECT * FROM stored_hourly WHERE pickup_hour = 0\n"
).replace("LIMIT 100", "LIMIT 1000")

HOURLY_LOOKUP_FOR_DATE_SQL = HOURLY_LOOKUP_SQL.replace(
    "SELECT * FROM stored_hourly\n",
    "SELECT * FROM stored_hourly WHERE pickup_date = DATE '2019-03-10'\n"
).replace("LIMIT 100", "LIMIT 1000")

RECENT_TRIPS_ON_DATE_SQL = RECENT_TRIPS_SQL.replace(
    "SELECT * FROM stored_trips\n",
    "SELECT * FROM stored_trips WHERE pickup_date = DATE '2016-03-15'\n"
).replace("LIMIT 50", "LIMIT 500")


def _repeated(table: str) -> str:
    return f"""
  SELECT source_file, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated
  FROM (SELECT COLUMNS(* EXCLUDE (line_no)), COUNT(*) AS n FROM {table} GROUP BY ALL)
  GROUP BY source_file"""


CSV_REPEATED_ROWS_SQL = (f"SELECT source_file, CAST(rows AS BIGINT) AS rows, distinct_rows, "
                         f"CAST(repeated AS BIGINT) AS repeated FROM ("
                         f"{_repeated('yellow_csv_lonlat')} UNION ALL "
                         f"{_repeated('yellow_csv_zone')})")

FILE_INGEST_MANIFEST_SQL = CSV_RECORDS_CTE + ", status AS (" + CSV_HEADER_CHECK_SQL.replace(
    "WITH mapping AS (", "WITH mapping0 AS (", 1).replace("FROM mapping GROUP", "FROM mapping0 GROUP") + """
), counts AS (
  SELECT source_file, COUNT(*) AS rows_read FROM mapped GROUP BY source_file
), published AS (
  SELECT source_file, COUNT(*) AS kept FROM kept GROUP BY source_file
)
SELECT s.file_name, s.status, coalesce(c.rows_read, 0) AS rows_read,
  CASE WHEN s.status = 'ok' THEN coalesce(p.kept, 0) ELSE 0 END AS rows_published,
  coalesce(c.rows_read, 0) - CASE WHEN s.status = 'ok' THEN coalesce(p.kept, 0) ELSE 0 END
    AS rows_dropped
FROM status s LEFT JOIN counts c ON c.source_file = s.file_name
LEFT JOIN published p ON p.source_file = s.file_name
"""

REFERENCE_SQL.update({
    "hourly_stats_sorted": HOURLY_STATS_SORTED_SQL,
    "message_log_snapshot_read": MESSAGE_LOG_SNAPSHOT_READ_SQL,
    "require_nonempty_log": REQUIRE_NONEMPTY_LOG_SQL,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES_SQL,
    "clean_trips_from_messages": CLEAN_TRIPS_FROM_MESSAGES_SQL,
    "negative_duration_trips": NEGATIVE_DURATION_TRIPS_SQL,
    "message_publish_lag": MESSAGE_PUBLISH_LAG_SQL,
    "hourly_lookup_hour_zero": HOURLY_LOOKUP_HOUR_ZERO_SQL,
    "hourly_lookup_for_date": HOURLY_LOOKUP_FOR_DATE_SQL,
    "recent_trips_on_date": RECENT_TRIPS_ON_DATE_SQL,
    "csv_repeated_rows": CSV_REPEATED_ROWS_SQL,
    "file_ingest_manifest": FILE_INGEST_MANIFEST_SQL,
})

# ---------------------------------------------------------- constraint check

_TRIP_CHECKS = [
    ("pickup_dt", "null", None), ("dropoff_dt", "null", None),
    ("pickup_location", "int", "round_even(pickup_location_raw, 0)"),
    ("dropoff_location", "int", "round_even(dropoff_location_raw, 0)"),
    ("trip_distance", "dec", "trip_distance"), ("trip_duration_mins", "dec", _DURATION),
    ("fare_amount", "dec", "fare_amount"), ("tip_amount", "dec", "tip_amount"),
    ("total_amount", "dec", "total_amount"), ("passenger_count", "int", "passenger_count"),
    ("pickup_date", "null", None), ("pickup_hour", "null", None),
]
_HOURLY_CHECKS = [
    ("pickup_date", "null", None), ("pickup_hour", "null", None),
    ("pickup_location", "int", "NULL"), ("trip_count", "none", None),
    ("avg_fare", "dec", "avg_fare"), ("avg_tip", "dec", "avg_tip"),
    ("avg_distance", "dec", "avg_distance"), ("avg_duration_mins", "dec", "avg_duration_mins"),
    ("total_revenue", "dec12", "total_revenue"), ("avg_passengers", "dec4", "avg_passengers"),
]


def _check_rows(table: str, source: str, checks) -> list[str]:
    out = []
    for col, kind, expr in checks:
        none = "COUNT(*) FILTER (WHERE false)"
        required = ("pickup_dt", "dropoff_dt", "pickup_date", "pickup_hour")
        nulls = f"COUNT(*) FILTER (WHERE {col} IS NULL)" if col in required else none
        limit = {"dec": "1000000", "dec12": "10000000000", "dec4": "100"}.get(kind)
        if limit:
            rng = f"COUNT(*) FILTER (WHERE abs({expr}) >= {limit})"
        elif kind == "int":
            rng = f"COUNT(*) FILTER (WHERE {expr} < -2147483648 OR {expr} > 2147483647)"
        else:
            rng = none
        out.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
                   f"CAST({nulls} AS BIGINT) AS null_violations, "
                   f"CAST({rng} AS BIGINT) AS range_violations FROM {source}")
    return out


def _wide_hourly() -> str:
    """Hourly means before narrowing (wide decimals), so overflow is counted."""
    return _HOURLY_MEASURES.replace("AS DECIMAL(8, 2))", "AS DECIMAL(38, 2))").replace(
        "AS DECIMAL(12, 2))", "AS DECIMAL(38, 2))").replace("AS DECIMAL(4, 2))", "AS DECIMAL(38, 2))")


CONSTRAINT_VIOLATION_COUNTS_SQL = MESSAGES_CTE.replace(
    "CAST(round_even(pickup_location, 0) AS INTEGER) AS pickup_location,",
    "pickup_location AS pickup_location_raw,").replace(
    "CAST(round_even(dropoff_location, 0) AS INTEGER) AS dropoff_location,",
    "dropoff_location AS dropoff_location_raw,") + f""", wide_hourly AS (
SELECT pickup_date, pickup_hour, {_wide_hourly()} FROM clean GROUP BY pickup_date, pickup_hour
)
""" + "\nUNION ALL\n".join(_check_rows("clean_trips", "clean", _TRIP_CHECKS)
                           + _check_rows("hourly_aggregates", "wide_hourly", _HOURLY_CHECKS))

HOURLY_STATS_DRIFT_SQL = MESSAGES_CTE + _HOURLY_CTE + """, latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pickup_date, pickup_hour
                                 ORDER BY inserted_at DESC, id DESC) AS rn
    FROM stored_hourly) WHERE rn = 1
)
SELECT coalesce(l.pickup_date, h.pickup_date) AS pickup_date,
       coalesce(l.pickup_hour, h.pickup_hour) AS pickup_hour,
       l.trip_count AS stored_trips, h.trip_count AS fresh_trips,
       coalesce(h.trip_count, 0) - coalesce(l.trip_count, 0) AS trip_difference,
       l.total_revenue AS stored_revenue, h.total_revenue AS fresh_revenue
FROM latest l FULL OUTER JOIN hourly h
  ON l.pickup_date = h.pickup_date AND l.pickup_hour = h.pickup_hour
WHERE l.trip_count IS DISTINCT FROM h.trip_count
   OR l.total_revenue IS DISTINCT FROM h.total_revenue
"""

REFERENCE_SQL["hourly_stats_drift"] = HOURLY_STATS_DRIFT_SQL
