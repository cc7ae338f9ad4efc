import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from meterline.functions.rounding import exact, mean_half_up


def _expected(values):
    total = sum(Decimal(v) for v in values)
    return (total / len(values)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_mean_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(7)
    groups = []
    for g in range(300):
        n = rng.randint(1, 9)
        groups += [(g, f"{rng.randint(-5000, 5000) / 100:.2f}") for _ in range(n)]
    # ties: means ending exactly in 5 at the third place, both signs
    groups += [(1000, "10.00"), (1000, "10.01"), (1001, "-10.00"), (1001, "-10.01"),
               (1002, "101.245"), (1003, "0.005")]
    df = spark.createDataFrame(groups, "g int, v string").withColumn("x", F.col("v").cast("double"))
    out = df.groupBy("g").agg(mean_half_up(F.sum(exact(F.col("x"))), F.count("x")).alias("m"))
    got = {r["g"]: r["m"] for r in out.collect()}
    by_group = {}
    for g, v in groups:
        by_group.setdefault(g, []).append(v)
    for g, values in by_group.items():
        assert got[g] == _expected(values), (g, values)
    assert got[1000] == Decimal("10.01") and got[1001] == Decimal("-10.01")


def test_mean_is_independent_of_partitioning(spark):
    rows = [(i % 3, (i * 37 % 1000) / 100.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, x double")
    results = []
    for parts in (1, 7, 31):
        out = df.repartition(parts).groupBy("g").agg(
            mean_half_up(F.sum(exact(F.col("x"))), F.count("x")).alias("m"))
        results.append(sorted(tuple(r) for r in out.collect()))
    assert results[0] == results[1] == results[2]


def test_empty_group_is_null(spark):
    df = spark.createDataFrame([(1, None)], "g int, x double")
    out = df.groupBy("g").agg(mean_half_up(F.sum(exact(F.col("x"))), F.count("x")).alias("m"))
    assert out.first()["m"] is None


def test_digits_far_behind_the_point_do_not_round_twice(spark):
    rows = [(1, 10.0049999999), (2, 10.004999999999999), (3, 10.005), (4, -10.0049999999), (5, 99999999.99)]
    df = spark.createDataFrame(rows, "g int, x double")
    out = df.groupBy("g").agg(mean_half_up(F.sum(exact(F.col("x"))), F.count("x")).alias("m"))
    assert {r["g"]: str(r["m"]) for r in out.collect()} == {
        1: "10.00", 2: "10.00", 3: "10.01", 4: "-10.00", 5: "99999999.99"}
