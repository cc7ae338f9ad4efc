"""Property checks of the strict parsers against plain Python statements of the rules."""

import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.functions.parsing import parse_number, parse_trip_time

SPACES = " \t\n\u00a0\u2003"
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}")

pieces = st.sampled_from(["0", "1", "7", "9", ".", "-", "+", "e", "E", " ", "\u00a0", "x",
                          ",", "NaN", "\u0662", "12", "3.5"])
cells = st.lists(pieces, max_size=8).map("".join)
times = st.builds(
    lambda y, mo, d, h, mi, s, sep, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{pad}",
    st.integers(0, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61), st.sampled_from([" ", "T", "_"]),
    st.sampled_from(["", " ", "\u00a0"]))


def expected_number(text):
    t = text.strip(SPACES)
    return float(t) if NUMBER.fullmatch(t) else None


def expected_time(text):
    t = text.strip(SPACES)
    if not TIME.fullmatch(t):
        return None
    try:
        value = datetime.strptime(t.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value if value.year >= 1 else None


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(cells, min_size=150, max_size=150))
def test_parse_number_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [expected_number(t) for t in texts]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(times, min_size=150, max_size=150))
def test_parse_trip_time_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_trip_time(F.col("v"))).collect()]
    assert got == [expected_time(t) for t in texts]
