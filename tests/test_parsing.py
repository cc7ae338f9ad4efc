from datetime import datetime

import pytest
from pyspark.sql import functions as F
from meterline.functions.parsing import is_blank, parse_number, parse_trip_time


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("10.5", 10.5), (" 7 ", 7.0), ("-2.50", -2.5), ("+3", 3.0), (".5", 0.5), ("5.", 5.0),
    ("1e3", 1000.0), ("2.5E-1", 0.25), ("\t4\n", 4.0),
    ("", None), ("   ", None), ("NA", None), ("NaN", None), ("nan", None), ("N/A", None),
    ("1,234.50", None), ("12 USD", None), ("1 234", None), ("١٢", None),
    ("Infinity", None), ("0x10", None), (None, None),
])
def test_parse_number(spark, text, expected):
    assert _one(spark, parse_number, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2016-03-10 07:00:00", datetime(2016, 3, 10, 7, 0, 0)),
    ("2019-03-05T08:30:00", datetime(2019, 3, 5, 8, 30, 0)),
    ("  2016-03-10 07:00:00 ", datetime(2016, 3, 10, 7, 0, 0)),
    ("1970-01-01 00:00:00", datetime(1970, 1, 1)),
    ("2016-03-13 02:30:00", datetime(2016, 3, 13, 2, 30)),  # a DST gap elsewhere, not here
    ("2016-02-29 23:59:59", datetime(2016, 2, 29, 23, 59, 59)),
    ("2019-02-29 10:00:00", None), ("2016-03-10 25:61:00", None), ("2016-03-10 24:00:00", None),
    ("2016-03-10 23:59:60", None), ("2016-13-01 00:00:00", None), ("nan", None), ("", None),
    ("not a date", None), ("03/10/2016 07:00", None), ("2016-03-10 07:00", None),
    ("2016-03-10 07:00:00.5", None), ("٢016-03-10 07:00:00", None), (None, None),
])
def test_parse_trip_time(spark, text, expected):
    assert _one(spark, parse_trip_time, text) == expected


def test_is_blank(spark):
    assert _one(spark, is_blank, None) is True
    assert _one(spark, is_blank, " \t") is True
    assert _one(spark, is_blank, " x ") is False
