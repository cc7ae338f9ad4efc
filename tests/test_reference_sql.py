"""Every job stated in reference SQL gives the same rows as DuckDB running it."""

import decimal
import glob
import math
import os

import duckdb
import pytest

from meterline.plans import analytics_jobs, csv_jobs, message_jobs, store_jobs, stored_jobs
from meterline.plans.demand_sql import DEMAND_SQL
from meterline.plans import reference_sql
from meterline.plans.store_sql import STORE_SQL

REFERENCE_SQL = reference_sql.REFERENCE_SQL | DEMAND_SQL | STORE_SQL

MODULES = (message_jobs, analytics_jobs, stored_jobs, csv_jobs, store_jobs)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, duck, name):
    got = _rows(job(name)(spark, sf001).collect())
    want = _rows(duck.sql(REFERENCE_SQL[name]).fetchall())
    assert got == want


@pytest.mark.parametrize("name", ["hourly_trip_stats", "rejection_counts_by_reason",
                                  "daily_summary_from_messages", "median_duration_per_hour"])
def test_matches_reference_sql_at_larger_scale(spark, sf01, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW trip_messages AS SELECT * FROM "
                f"read_parquet('{os.path.join(sf01, 'trip_messages.parquet')}')")
    assert _rows(job(name)(spark, sf01).collect()) == _rows(con.sql(REFERENCE_SQL[name]).fetchall())


def test_trips_of_any_duration_are_listed(spark, sf01):
    """The log holds a trip whose dropoff is years before its pickup."""
    longest = decimal.Decimal("-1563371.75")
    for rows in (message_jobs.clean_trips_from_messages(spark, sf01),
                 analytics_jobs.negative_duration_trips(spark, sf01)):
        assert longest in {r[0] for r in rows.select("trip_duration_mins").distinct().collect()}
    assert analytics_jobs.hourly_location_stats(spark, sf01).where("avg_duration_mins < -1000000").count() > 0


ODD_QUERIES = ["stored_trip_duplicate_counts", "stored_trips_dedupe", "hourly_latest_run",
               "hourly_vs_trips_reconciliation", "daily_summary_all", "recent_trips",
               "hourly_lookup", "csv_repeated_rows", "raw_field_profile", "record_default_fill",
               "file_ingest_manifest", "csv_header_check", "rejection_counts_by_reason",
               "hourly_trip_stats", "duplicate_messages", "top_pickup_locations_per_day", *DEMAND_SQL, *STORE_SQL]


@pytest.fixture(scope="module")
def odd_duck():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return folder, con


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_matches_reference_sql_on_odd_rows(spark, odd_duck, name):
    folder, con = odd_duck
    assert _rows(job(name)(spark, folder).collect()) == _rows(con.sql(REFERENCE_SQL[name]).fetchall())
