"""Approximate and random queries checked against brute-force answers."""

import math

from pyspark.sql import functions as F

from meterline.plans import analytics_jobs, message_jobs


def _clean(spark, data_dir):
    return message_jobs.clean_trips_from_messages(spark, data_dir)


def test_distinct_estimates_are_close(spark, sf01):
    from meterline.plans.common import message_log, trip_values
    clean = trip_values(message_log(spark, sf01))
    exact = {r["pickup_date"]: (r["locations"], r["routes"]) for r in clean.groupBy("pickup_date").agg(
        F.count_distinct("pickup_location").alias("locations"),
        F.count_distinct("pickup_location", "dropoff_location").alias("routes")).collect()}
    for r in analytics_jobs.approx_distinct_locations_per_day(spark, sf01).collect():
        want = exact[r["pickup_date"]][0]
        assert abs(r["locations"] - want) <= max(2, 0.1 * want)
    for r in analytics_jobs.approx_distinct_routes_per_day(spark, sf01).collect():
        want = exact[r["pickup_date"]][1]
        assert abs(r["routes"] - want) <= max(2, 0.1 * want)


def test_fare_quantiles_have_the_promised_rank(spark, sf001):
    fares = {}
    for r in _clean(spark, sf001).select("pickup_hour", "fare_amount").collect():
        fares.setdefault(r[0], []).append(float(r[1]))
    for r in analytics_jobs.fare_quantiles_per_hour(spark, sf001).collect():
        values = sorted(fares[r["pickup_hour"]])
        n = len(values)
        assert r["trips"] == n
        for q, got in ((0.5, r["fare_p50"]), (0.9, r["fare_p90"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (q, got)


def test_exact_median_is_the_lower_median(spark, sf001):
    durations = {}
    for r in _clean(spark, sf001).select("pickup_date", "pickup_hour", "trip_duration_mins").collect():
        durations.setdefault((r[0], r[1]), []).append(r[2])
    for r in analytics_jobs.median_duration_per_hour(spark, sf001).collect():
        values = sorted(durations[(r["pickup_date"], r["pickup_hour"])])
        assert r["median_duration_mins"] == values[(len(values) + 1) // 2 - 1]


def test_sample_is_a_subset_of_about_one_percent(spark, sf01):
    from meterline.plans.common import message_log, trip_values
    n = trip_values(message_log(spark, sf01)).count()
    sample = analytics_jobs.trip_sample(spark, sf01).select("partition_id", "msg_offset")
    rows = sample.collect()
    assert len(rows) == len(set(rows))
    assert abs(len(rows) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1


def test_hot_locations_hold_at_least_one_percent(spark, sf001):
    rows = analytics_jobs.hot_pickup_locations(spark, sf001).collect()
    assert rows and all(r["share"] >= 0.01 for r in rows)


def test_fare_model_beats_the_mean(spark, sf001):
    from meterline.plans import model_jobs
    r = model_jobs.trip_fare_model(spark, sf001).first()
    assert r["test_trips"] > 0 and r["rmse"] < r["baseline_rmse"]


def test_forecast_covers_a_week_of_hours(spark, sf001):
    from meterline.plans import model_jobs
    rows = model_jobs.hourly_demand_forecast(spark, sf001).collect()
    assert len(rows) == 7 * 24
    assert all(r["predicted_trips"] >= 0 for r in rows)
