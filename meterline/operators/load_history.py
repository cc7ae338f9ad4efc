"""What successive loads did to the stored hourly table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.metrics import HOUR
from meterline.schemas import HOURLY_STAT_COLUMNS

#: A load begins at a row stored this many seconds after the one before, or later.
LOAD_GAP_SECONDS = 30 * 60
STATISTICS = [c for c in HOURLY_STAT_COLUMNS if c not in HOUR]


def _same_as_before(order: Window) -> Column:
    """True when a row has the statistics of the row before it, nulls equal to nulls."""
    return reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in STATISTICS])


def load_times(hourly: DataFrame) -> DataFrame:
    """Number the loads by the gaps between them: ``slot, run_no, started_at, finished_at``.

    Rows of one half-hour slot never lie further apart than the gap, so only the
    ends of slots are compared.  A century has 1.8 million slots, whatever the
    number of rows.
    """
    slots = hourly.groupBy(_slot().alias("slot")).agg(F.min("inserted_at").alias("first"), F.max("inserted_at").alias("last"))
    order = Window.partitionBy(F.lit(0)).orderBy("slot")
    gap = F.col("first") > F.lag("last").over(order) + F.make_dt_interval(secs=F.lit(LOAD_GAP_SECONDS))
    numbered = slots.withColumn("begins", F.coalesce(gap, F.lit(True)).cast("long")).withColumn("run_no", F.sum("begins").over(order))
    run = Window.partitionBy("run_no")
    return numbered.select("slot", "run_no", F.min("first").over(run).alias("started_at"), F.max("last").over(run).alias("finished_at"))


def _slot() -> Column:
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                               F.date_trunc("minute", F.col("inserted_at")).cast("timestamp_ntz"))
    return F.floor(seconds / LOAD_GAP_SECONDS)


def load_run_history(hourly: DataFrame) -> DataFrame:
    """One row per load: when it ran, and which date-hours it added, changed or repeated."""
    rows = hourly.withColumn("slot", _slot()).join(load_times(hourly), "slot")
    latest = (rows.groupBy("run_no", *HOUR)
              .agg(F.max(F.struct("inserted_at", "id", "started_at", "finished_at", *STATISTICS)).alias("row"))
              .select("run_no", *HOUR, "row.*"))
    order = Window.partitionBy(*HOUR).orderBy("run_no")
    kinds = latest.withColumn("new", F.lag("run_no").over(order).isNull()).withColumn("same", _same_as_before(order))
    return kinds.groupBy("run_no", "started_at", "finished_at").agg(
        F.count(F.lit(1)).alias("hours"), F.sum(F.coalesce("trip_count", F.lit(0))).alias("trips"),
        F.count_if(F.col("new")).alias("new_hours"), F.count_if(~F.col("new") & ~F.col("same")).alias("changed_hours"),
        F.count_if(~F.col("new") & F.col("same")).alias("repeated_hours"))


def hourly_versions(hourly: DataFrame) -> DataFrame:
    """The history of each date-hour: versions of its statistics with their times.

    Rows stored one after another with equal statistics form one version.
    """
    single = (hourly.groupBy(*HOUR, "inserted_at").agg(F.max(F.struct("id", *STATISTICS)).alias("row"))
              .select(*HOUR, "inserted_at", "row.*"))
    order = Window.partitionBy(*HOUR).orderBy("inserted_at")
    changed = F.lag("inserted_at").over(order).isNull() | ~_same_as_before(order)
    numbered = single.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(order))
    versions = numbered.groupBy(*HOUR, "version", *STATISTICS).agg(
        F.min("inserted_at").alias("valid_from"), F.count(F.lit(1)).alias("times_stored"))
    following = F.lead("valid_from").over(Window.partitionBy(*HOUR).orderBy("version"))
    return versions.select(*HOUR, "valid_from", following.alias("valid_to"), "times_stored", *STATISTICS)
