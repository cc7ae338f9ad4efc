"""Trips out of line with others of their length, against brute force."""

from collections import defaultdict

from meterline.plans import analytics_jobs
from meterline.plans.common import message_log, trip_values


def test_matches_brute_force(spark, sf01):
    keys = ("partition_id", "msg_offset")
    groups = defaultdict(list)
    for r in trip_values(message_log(spark, sf01), keys).select(*keys, "trip_distance", "trip_duration_mins", "fare_amount").collect():
        groups[int(r.trip_distance)].append(r)
    expected = set()
    for rows in groups.values():
        flags = []
        for column in ("trip_duration_mins", "fare_amount"):
            ranked = sorted(r[column] for r in rows)
            q1, q3 = ranked[-(-len(rows) // 4) - 1], ranked[-(-3 * len(rows) // 4) - 1]
            flags.append([not q1 - 3 * (q3 - q1) <= r[column] <= q3 + 3 * (q3 - q1) for r in rows])
        expected |= {(r.partition_id, r.msg_offset, *out) for r, *out in zip(rows, *flags) if any(out)}
    found = analytics_jobs.implausible_trips(spark, sf01).collect()
    assert expected and {(r.partition_id, r.msg_offset, r.duration_out, r.fare_out) for r in found} == expected
    assert len(found) == len(expected)
