import json

from pyspark.sql import functions as F

from meterline.operators.decode import decode_messages, parse_times
from meterline.operators.cleaning import rejection_reason

# A made-up trip record; the tests below derive broken and mistyped variants of it.
BASE = {"pickup_datetime": "2016-03-10 07:00:00", "dropoff_datetime": "2016-03-10 07:10:00",
        "passenger_count": 1, "trip_distance": 2.5, "pickup_location": -73.98,
        "dropoff_location": -73.5, "fare_amount": 10.0, "tip_amount": 2.0, "total_amount": 12.8}


def _log(spark, values):
    rows = [(0, i, v.encode("utf-8") if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition_id int, msg_offset bigint, msg_value binary")


def _decode(spark, values):
    out = decode_messages(_log(spark, values), with_object_flag=True).orderBy("msg_offset")
    return [r.asDict() for r in out.collect()]


def test_permissive_decoding(spark):
    reordered = json.dumps(dict(reversed(list(BASE.items()))), indent=2)
    values = [
        json.dumps(BASE),
        reordered,
        json.dumps(BASE)[:-20],                                  # cut off
        json.dumps(BASE).replace('"tip_amount": 2.0', '"tip_amount": NaN'),
        json.dumps({k: v for k, v in BASE.items() if k != "tip_amount"}),
        json.dumps({**BASE, "passenger_count": 1.0}),
        json.dumps({**BASE, "passenger_count": "2"}),
        json.dumps({**BASE, "passenger_count": None}),
        json.dumps({**BASE, "vendor_note": "x" * 3000}),
        json.dumps({**BASE, "pickup_datetime": 20160310}),
        "[1, 2]",
        None,
        "{}",
    ]
    rows = _decode(spark, values)
    assert rows[0]["fare_amount"] == 10.0 and rows[0]["is_object"]
    assert {k: rows[1][k] for k in BASE} == {k: rows[0][k] for k in BASE}
    assert rows[2]["is_object"] is False and rows[2]["fare_amount"] is None
    assert rows[3]["tip_amount"] is None and rows[3]["total_amount"] == 12.8
    assert rows[4]["tip_amount"] is None and rows[4]["is_object"]
    assert rows[5]["passenger_count"] is None and rows[5]["is_object"]
    assert rows[6]["passenger_count"] is None
    assert rows[7]["passenger_count"] is None
    assert rows[8]["fare_amount"] == 10.0
    assert rows[9]["pickup_datetime"] is None and rows[9]["fare_amount"] == 10.0
    assert rows[10]["is_object"] is False and rows[11]["is_object"] is False
    assert rows[12]["is_object"] is True and rows[12]["fare_amount"] is None


def test_first_failing_rule(spark):
    values = [
        json.dumps(BASE), "not json",
        json.dumps({**BASE, "pickup_datetime": "nan"}),
        json.dumps({**BASE, "dropoff_datetime": "2016-03-10 25:00:00"}),
        json.dumps({**BASE, "fare_amount": None}),
        json.dumps({**BASE, "fare_amount": 0}),
        json.dumps({**BASE, "trip_distance": 200}),
        json.dumps({**BASE, "passenger_count": 7}),
        json.dumps({**BASE, "trip_distance": 0.01, "passenger_count": 6, "total_amount": -5}),
    ]
    parsed = parse_times(decode_messages(_log(spark, values), with_object_flag=True))
    got = [r["reason"] for r in parsed.orderBy("msg_offset")
           .select(rejection_reason(F.col("is_object")).alias("reason")).collect()]
    assert got == ["kept", "undecodable", "bad_pickup", "bad_dropoff", "no_fare",
                   "fare_not_positive", "bad_distance", "bad_passengers", "kept"]


def test_types_come_from_the_parsed_value(spark):
    good = json.dumps(BASE)
    values = [
        json.dumps({**BASE, "fare_amount": "Infinity", "tip_amount": "3.5"}),
        good.replace('"fare_amount": 10.0', '"fare_amount": 1e999'),
        json.dumps({**BASE, "pickup_datetime": 5, "note": {"pickup_datetime": "2016-03-10 07:00:00"}}),
        json.dumps({**BASE, "pickup_datetime": {"at": "x"}, "dropoff_datetime": ' "quoted" \u00e9 '}),
        good + " and more", good + good, good + "}", good + "]", good + ', "a": 1', good + ", {}",
        good + '], "a": [1', "  " + good + " \n", "", "null", "5",
    ]
    rows = _decode(spark, values)
    assert rows[0]["fare_amount"] is None and rows[0]["tip_amount"] is None and rows[0]["total_amount"] == 12.8
    assert rows[1]["fare_amount"] is None and rows[1]["is_object"]
    assert rows[2]["pickup_datetime"] is None and rows[2]["dropoff_datetime"] == BASE["dropoff_datetime"]
    assert rows[3]["pickup_datetime"] is None and rows[3]["dropoff_datetime"] == ' "quoted" \u00e9 '
    assert [r["is_object"] for r in rows[4:]] == [False] * 7 + [True, False, False, False]
    assert all(r["fare_amount"] is None for r in rows[4:11])
