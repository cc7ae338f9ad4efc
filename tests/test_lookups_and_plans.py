import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterline.operators import lookups
from meterline.plans import analytics_jobs, message_jobs, stored_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("kwargs", [
    {"hour": 24}, {"hour": -1}, {"limit": -1}, {"limit": 1001}, {"date_text": "2019-3-10"},
    {"date_text": "2019-02-30"}, {"date_text": "yesterday"}, {"limit": 2.5},
])
def test_hourly_lookup_rejects_bad_arguments_before_reading(spark, kwargs):
    with pytest.raises(ValueError):
        lookups.hourly_lookup(None, **kwargs)


def test_recent_trips_rejects_bad_arguments(spark):
    with pytest.raises(ValueError):
        lookups.recent_trips(None, limit=501)
    with pytest.raises(ValueError):
        lookups.recent_trips(None, date_text="15/03/2016")


def test_hour_zero_is_a_filter_and_empty_date_is_not(spark, sf001):
    rows = stored_jobs.hourly_lookup(spark, sf001, "", 0, 1000).collect()
    assert rows and all(r["pickup_hour"] == 0 for r in rows)
    dates = [r["pickup_date"] for r in rows]
    assert dates == sorted(dates, reverse=True)
    assert stored_jobs.hourly_lookup(spark, sf001, limit=0).count() == 0


def test_lookups_use_top_k_not_a_full_sort(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(stored_jobs.recent_trips(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(stored_jobs.hourly_lookup(spark, sf001))


def test_recent_trips_do_not_depend_on_partitioning(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/stored_trips.parquet")
    a = lookups.recent_trips(trips.repartition(1), limit=500).collect()
    b = lookups.recent_trips(trips.repartition(13), limit=500).collect()
    assert a == b


def test_round_trip_of_partitioned_trips_is_exact(spark, sf001):
    back = stored_jobs.date_partitioned_trips(spark, sf001)
    original = spark.read.parquet(f"{sf001}/stored_trips.parquet")
    assert back.columns == original.columns
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_no_python_evaluation_in_the_plans(spark, sf001):
    for df in (message_jobs.hourly_trip_stats(spark, sf001),
               analytics_jobs.od_flow_matrix(spark, sf001),
               analytics_jobs.rolling_7_day_revenue(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(stored_jobs.daily_summary_all(spark, sf001))
    assert "ReadSchema: struct<pickup_date:date,trip_count:bigint,avg_fare:decimal(8,2)," \
           "total_revenue:decimal(12,2)>" in plan
    assert F is not None


def test_hourly_statistics_parse_each_message_once_and_shuffle_partial_sums(spark, sf001):
    from meterline.operators import metrics
    from meterline.plans.common import trip_values
    from meterline.sources.message_log import read_log
    log = read_log(spark, f"{sf001}/trip_messages.parquet")
    plan = _plan(metrics.hourly_trip_stats(trip_values(log, ())))
    generate = [line for line in plan.splitlines() if "Generate inline" in line and "from_json" in line]
    assert len(generate) == 1
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert all("from_json" not in line for line in filters)
    assert "partial_sum" in plan and plan.count("Exchange hashpartitioning") == 1
