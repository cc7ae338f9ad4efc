"""Changes of a trip store: incremental loads, replays and repairs.

Each change is one commit of :class:`meterline.sources.trip_store.TripStore`,
so it can stop at any point and be repeated.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.parsing import parse_number
from meterline.functions.rounding import exact
from meterline.operators import conform, maintenance, metrics
from meterline.operators.cleaning import conform_trips
from meterline.operators.decode import decode_trips
from meterline.plans.batch_load import TRIP_VALUE_COLUMNS, judge_messages, judge_trips
from meterline.schemas import HOURLY_COLUMNS, HOURLY_STAT_COLUMNS, NUMERIC_FIELDS, TRIP_COLUMNS
from meterline.session import prepare_session, shared_dir
from meterline.sources.trip_store import QUARANTINE_SCHEMA, Commit, TripStore, not_loaded

MESSAGE = ["topic", "partition_id", "msg_offset"]
RUN = ("run_hour timestamp_ntz, messages_read long, trips_stored long, quarantined long, "
       "new_hours long, updated_hours long")


def hourly_rows(sums: DataFrame, first_id: int = 0) -> DataFrame:
    """The rows to store for hourly sums; a value too big for its column raises."""
    hourly = metrics.stats_of_sums(sums).withColumn("pickup_location", F.lit(None).cast("int"))
    conform.raise_on_violations(conform.violation_counts(hourly, "hourly_aggregates", conform.HOURLY_CHECKS))
    rows = metrics.conform_hourly(hourly).withColumn("pickup_location", F.lit(None).cast("int"))
    return conform.with_audit_columns(rows, first_id, conform.load_time(), HOURLY_COLUMNS)


def write_hourly(store: TripStore, sums: DataFrame) -> dict:
    """Write the sums of all hours and the hourly rows that follow from them.

    Returns the changes to commit.  An hourly value too big for its column
    raises before anything is written.
    """
    rows = hourly_rows(sums)
    return {"hourly": store.write(rows, "hourly", "pickup_date"), "sums": store.write(sums, "sums")}


def add_trips(store: TripStore, before: Commit, values: DataFrame) -> tuple[dict, DataFrame]:
    """Write trips, and the hourly rows of all trips together.

    Returns the changes to commit, and the hourly sums of the added trips.
    """
    added = metrics.hourly_sums(values).checkpoint(eager=True)
    if added.isEmpty():
        return {}, added
    earlier = store.sums(before)
    sums = metrics.add_sums(earlier.unionByName(added)).checkpoint(eager=True) if earlier is not None else added
    changes = write_hourly(store, sums)
    rows = conform.with_audit_columns(conform_trips(values), before.next_id, conform.load_time(), TRIP_COLUMNS)
    folder = store.write(rows, "trips", "pickup_date")
    last = conform.next_id(store.spark.read.schema("id long").parquet(f"{store.root}/{folder}"))
    return changes | {"trips": [*before.trips, folder], "next_id": last}, added


def load_new_messages(log: DataFrame, store: TripStore, until: datetime | None = None) -> dict | None:
    """Load the messages of a log that the store has not loaded yet.

    Only messages published before ``until`` are seen, by default all.  Trips
    that fit are stored and the rest goes to quarantine, as in
    :func:`meterline.plans.batch_load.load_with_quarantine`; the hourly table
    then has one row per date and hour for all trips stored so far.  Returns
    counts of the load, or None if nothing was new and nothing changed.
    """
    spark = prepare_session(store.spark)
    shared_dir(spark)
    before = store.latest()
    new = log.where(not_loaded(before))
    if until is not None:
        new = new.where(F.col("publish_time") < F.lit(until).cast("timestamp_ntz"))
    # New messages are decoded once; the copy also fixes what this load covers.
    judged = judge_messages(new, ("publish_time",)).checkpoint(eager=True)
    parts = judged.groupBy("topic", "partition_id").agg(
        F.max("msg_offset").alias("end"), F.max("publish_time").alias("last"), F.count("*").alias("read"),
        F.count("reason").alias("quarantined")).collect()
    if not parts:
        return None
    fit = F.col("reason").isNull()
    changes, added = add_trips(store, before, judged.where(fit).select(*TRIP_VALUE_COLUMNS))
    known = store.hourly(before).select(*metrics.HOUR)
    updated = added.join(known, metrics.HOUR, "left_semi").count()
    aside = judged.where(~fit)
    if any(p.quarantined for p in parts):
        changes["quarantine"] = [*before.quarantine, store.write(aside.select(QUARANTINE_SCHEMA.names), "quarantine")]
    ends = {(topic, part): end for topic, part, end in before.ends}
    ends |= {(p.topic, p.partition_id): max(p.end, ends.get((p.topic, p.partition_id), p.end)) for p in parts}
    seen = until or max(p["last"] for p in parts) + timedelta(microseconds=1)
    until_before = datetime.fromisoformat(before.loaded_until) if before.loaded_until else seen
    store.commit(before, **changes, ends=[(*key, end) for key, end in ends.items()],
                 loaded_until=max(seen, until_before).isoformat())
    read, quarantined = sum(p.read for p in parts), sum(p.quarantined for p in parts)
    return {"messages_read": read, "trips_stored": read - quarantined, "quarantined": quarantined,
            "new_hours": added.count() - updated, "updated_hours": updated}


def load_hour_by_hour(log: DataFrame, store: TripStore) -> DataFrame:
    """Load a log as scheduled runs would, one for each clock hour with messages.

    A run sees what was published up to the end of its hour.  Returns one row per run.
    """
    spark = prepare_session(store.spark)
    hour = F.date_trunc("hour", F.col("publish_time")).cast("timestamp_ntz")
    runs = []
    for start in sorted(r[0] for r in log.select(hour).distinct().collect()):
        if found := load_new_messages(log, store, start + timedelta(hours=1)):
            runs.append((start, *found.values()))
    return spark.createDataFrame(runs, RUN)


def _as_number(value: Column) -> Column:
    """The number that a JSON value of any type was meant to be, or null."""
    number = parse_number(value)
    return F.when(F.abs(number) < float("inf"), number)


def replay_quarantine(store: TripStore) -> DataFrame:
    """Store quarantined messages whose only fault is a mistyped number.

    Numbers given as text are read by the rules for CSV cells, and passenger
    counts may be any number, cut to a whole one.  Messages that then pass every
    rule and fit move from the quarantine to the trip table; the others stay.
    Returns the recovered trips with their messages.
    """
    spark = prepare_session(store.spark)
    shared_dir(spark)
    before = store.latest()
    decoded = decode_trips(store.quarantine(before), (*MESSAGE, "msg_value", "reason"), True, numbers_as_text=True)
    passengers = _as_number(F.col("passenger_count"))
    lenient = decoded.withColumns({name: _as_number(F.col(name)) for name in NUMERIC_FIELDS}
                                  | {"passenger_count": passengers.try_cast("int")}).withColumnRenamed("reason", "old_reason")
    judged = judge_trips(lenient, (*MESSAGE, "msg_value", "old_reason")).checkpoint(eager=True)
    fit = F.col("reason").isNull()
    recovered = conform_trips(judged.where(fit), tuple(MESSAGE))
    if not recovered.isEmpty():
        changes, _ = add_trips(store, before, judged.where(fit).select(*TRIP_VALUE_COLUMNS))
        left = judged.where(~fit).select(*MESSAGE, "msg_value", F.col("old_reason").alias("reason"))
        store.commit(before, **changes, quarantine=[store.write(left, "quarantine")])
    return recovered


def stored_values(trips: DataFrame) -> DataFrame:
    """Trip values, as hourly sums take them, from the measures as stored."""
    return trips.select(
        F.to_date("pickup_dt").alias("pickup_date"), F.hour("pickup_dt").alias("pickup_hour"),
        (F.col("trip_duration_mins") * 60).alias("trip_seconds"), "passenger_count",
        *[exact(F.col(c)).alias(name) for c, name in (("fare_amount", "exact_fare"), ("tip_amount", "exact_tip"),
                                                      ("trip_distance", "exact_distance"), ("total_amount", "exact_total"))])


def repair_tables(store: TripStore) -> DataFrame:
    """Bring trips and hourly rows back in step after reruns, without the log.

    Of equal trips the first stored one stays, and the hourly rows are computed
    anew from the measures as stored.  Both tables are replaced together; a
    value too big for its column raises and leaves them as they were.  Returns
    the new hourly statistics.
    """
    spark = prepare_session(store.spark)
    shared_dir(spark)
    before = store.latest()
    trips = maintenance.dedupe_trips(store.trips(before)).checkpoint(eager=True)
    sums = metrics.hourly_sums(stored_values(trips)).checkpoint(eager=True)
    store.commit(before, trips=[store.write(trips, "trips", "pickup_date")], **write_hourly(store, sums))
    return store.hourly().select(*HOURLY_STAT_COLUMNS)


def adopt_tables(store: TripStore, trips: DataFrame, hourly: DataFrame) -> None:
    """Take stored tables over into an empty store, as they are."""
    sums = metrics.hourly_sums(stored_values(trips))
    store.commit(store.latest(), trips=[store.write(trips, "trips", "pickup_date")], sums=store.write(sums, "sums"),
                 hourly=store.write(hourly, "hourly", "pickup_date"), next_id=conform.next_id(trips))
