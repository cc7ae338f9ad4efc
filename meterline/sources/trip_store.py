"""Trip table, hourly table and quarantine that change together.

A store is a folder.  Every change writes its rows to new folders below it and
then a small commit record, which names the folders that make up the tables
from then on and how far the message log is loaded.  Readers follow the latest
record, so a change is seen whole or not at all: one that stops midway leaves
unnamed folders behind that nobody reads, and can simply be repeated.

A store takes one writer at a time.  Hourly rows are few, whatever the number
of trips, so each record names one complete copy of them, next to the exact
sums that they come from; trips and quarantined messages are only added to.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import STORED_HOURLY_SCHEMA, STORED_TRIP_SCHEMA
from meterline.sources.stored_tables import file_system, read_partitioned

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()), T.StructField("msg_value", T.BinaryType()),
    T.StructField("reason", T.StringType())])

#: CSV trips that could not be stored: where they come from, and the record as JSON.
SET_ASIDE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("record", T.BinaryType()), T.StructField("reason", T.StringType()),
    T.StructField("file_month", T.StringType())])


@dataclass(frozen=True)
class Commit:
    """What a store holds: folders by table, and what of the log is loaded.

    ``ends`` gives the last loaded offset of each log partition; messages
    published before ``loaded_until`` and up to that offset are loaded.
    ``withdrawn`` lists the months whose trips in a folder count no longer, and
    ``set_aside`` the folder of CSV trips set aside for each month.
    """

    number: int = 0
    trips: list[str] = field(default_factory=list)
    quarantine: list[str] = field(default_factory=list)
    hourly: str | None = None
    sums: str | None = None
    next_id: int = 0
    loaded_until: str | None = None
    ends: list[tuple[str, int, int]] = field(default_factory=list)
    withdrawn: dict[str, list[str]] = field(default_factory=dict)
    set_aside: dict[str, str] = field(default_factory=dict)


class CommitConflict(RuntimeError):
    """Another writer has changed the store since this change began."""


class TripStore:
    """A store below ``root``; an absent folder is an empty store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def latest(self) -> Commit:
        """The latest commit record."""
        fs, folder = file_system(self.spark, f"{self.root}/commits")
        if not fs.exists(folder):
            return Commit()
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        numbers = [int(n.removesuffix(".json")) for n in names if n[0] != "." and n.endswith(".json")]
        if not numbers:
            return Commit()
        text = self.spark.read.text(self._record(max(numbers)), wholetext=True).first()[0]
        return Commit(**json.loads(text))

    def _record(self, number: int) -> str:
        return f"{self.root}/commits/{number:012d}.json"

    def commit(self, before: Commit, **changes: object) -> Commit:
        """Make changes to ``before`` visible, all at once.

        The record is written beside its place and then renamed, so it is never
        read half written.
        """
        after = replace(before, number=before.number + 1, **changes)
        fs, place = file_system(self.spark, self._record(after.number))
        _, beside = file_system(self.spark, f"{self.root}/commits/.{uuid.uuid4().hex}")
        out = fs.create(beside, False)
        out.write(bytearray(json.dumps(asdict(after)).encode()))
        out.close()
        if fs.exists(place) or not fs.rename(beside, place):
            raise CommitConflict(f"{self.root} was changed by another writer")
        return after

    def write(self, rows: DataFrame, table: str, partition: str | None = None) -> str:
        """Write rows to a new folder of a table; no reader sees it before a commit."""
        name = f"{table}/load={uuid.uuid4().hex}"
        writer = (rows.hint("rebalance", partition) if partition else rows).write
        (writer.partitionBy(partition) if partition else writer).parquet(f"{self.root}/{name}")
        return name

    def _read(self, table: str, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], T.StructType([T.StructField(f.name, f.dataType) for f in schema]))
        return read_partitioned(self.spark, [f"{self.root}/{f}" for f in folders], schema, f"{self.root}/{table}")

    def trips(self, commit: Commit | None = None) -> DataFrame:
        """The stored trips; a filter on the pickup date reads its folders only."""
        commit = commit or self.latest()
        withdrawn = {folder: commit.withdrawn[folder] for folder in commit.trips if commit.withdrawn.get(folder)}
        if not withdrawn:
            return self._read("trips", commit.trips, STORED_TRIP_SCHEMA)
        # The folder name is a partition column too, so withdrawn months are not even read.
        load = T.StructField("load", T.StringType())
        rows = self._read("trips", commit.trips, T.StructType([*STORED_TRIP_SCHEMA.fields, load]))

        def counts(day: Column) -> Column:
            gone = [(F.col("load") == folder.split("load=")[1]) & F.date_format(day, "yyyy-MM").isin(months)
                    for folder, months in withdrawn.items()]
            return ~F.coalesce(reduce(or_, gone), F.lit(False))

        return _on_days(rows, counts).drop("load")

    def trips_of_months(self, commit: Commit, months: list[str]) -> DataFrame:
        """The stored trips picked up in the given months, such as ``2016-03``."""
        return _on_days(self.trips(commit), lambda day: F.date_format(day, "yyyy-MM").isin(months))

    def set_aside(self, commit: Commit | None = None) -> DataFrame:
        """The CSV trips set aside by the latest edition of each month."""
        return self._read("set_aside", list((commit or self.latest()).set_aside.values()), SET_ASIDE_SCHEMA)

    def quarantine(self, commit: Commit | None = None) -> DataFrame:
        """The messages set aside, each with its raw value and the reason."""
        return self._read("quarantine", (commit or self.latest()).quarantine, QUARANTINE_SCHEMA)

    def hourly(self, commit: Commit | None = None) -> DataFrame:
        """The stored hourly rows, one per date and hour."""
        folder = (commit or self.latest()).hourly
        return self._read("hourly", [folder] if folder else [], STORED_HOURLY_SCHEMA)

    def sums(self, commit: Commit) -> DataFrame | None:
        """The exact sums behind the hourly rows, if any trips were loaded."""
        return self.spark.read.parquet(f"{self.root}/{commit.sums}") if commit.sums else None


def _on_days(trips: DataFrame, wanted: Callable[[Column], Column]) -> DataFrame:
    """The trips whose pickup date is wanted.

    The first filter prunes date folders.  Trips stored without their pickup
    date are judged by their pickup time.
    """
    return (trips.where(F.col("pickup_date").isNull() | wanted(F.col("pickup_date")))
            .where(F.col("pickup_date").isNotNull() | wanted(F.to_date("pickup_dt"))))


def not_loaded(commit: Commit) -> Column:
    """True for the messages of a log that a store has not loaded.

    These were published since the last load or have a higher offset than it
    saw, which also finds messages that arrive late.
    """
    if not commit.ends:
        return F.lit(True)
    ends = F.create_map(*[F.lit(x) for topic, part, end in commit.ends for x in (f"{topic}\0{part}", end)])
    end = F.element_at(ends, F.concat_ws("\0", "topic", F.col("partition_id").cast("string")))
    since = F.lit(datetime.fromisoformat(commit.loaded_until)).cast("timestamp_ntz")
    return (F.col("publish_time") >= since) | F.coalesce(F.col("msg_offset") > end, F.lit(True))
