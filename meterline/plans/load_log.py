"""The load as a program: wait for the message log to fill, then load it once.

    python -m meterline.plans.load_log LOG --trips T --hourly H --quarantine Q

Each location can also come from the environment: TRIP_LOG, TRIP_TABLE,
HOURLY_TABLE and QUARANTINE.  The program prints which offsets it loaded and
ends with status 1 if no messages came or the load failed.
"""

from __future__ import annotations

import argparse
import os
import sys
import time
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from meterline.operators.conform import ConstraintError
from meterline.plans import batch_load
from meterline.session import prepare_session
from meterline.sources.message_log import EmptyLogError, path_exists, read_log

TRIES = 12
PAUSE_SECONDS = 10.0

REPORT = ("topic string, partition_id int, first_offset long, last_offset long, "
          "messages_read long, trips_stored long, quarantined long")


def wait_for_messages(spark: SparkSession, path: str, tries: int = TRIES, pause: float = PAUSE_SECONDS,
                      sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """The log, as soon as it has a message.

    A log that is missing, unreadable or empty has none yet.  Only the first
    message is looked for, so a long log is not read to find it filled.
    """
    for attempt in range(tries):
        if attempt:
            sleep(pause)
        try:
            if path_exists(spark, path) and not (log := read_log(spark, path)).isEmpty():
                return log
        except PySparkException as error:
            print(f"{path} cannot be read yet: {error.getCondition()}", file=sys.stderr)
    raise EmptyLogError(f"no messages in {path} after {tries} tries")


def run(spark: SparkSession, log_path: str, trips_path: str, hourly_path: str, quarantine_path: str,
        tries: int = TRIES, pause: float = PAUSE_SECONDS) -> DataFrame:
    """Wait for messages and load them; one row per log partition with what became of them."""
    log = wait_for_messages(prepare_session(spark), log_path, tries, pause)
    parts = batch_load.load_and_report(spark, log, trips_path, hourly_path, quarantine_path).parts
    return spark.createDataFrame([(p.topic, p.partition_id, p.first_offset, p.last_offset, p.messages_read, p.trips,
                                   p.messages_read - p.trips) for p in parts], REPORT)


def main(arguments: list[str] | None = None) -> int:
    """Run the program; returns its exit status."""
    parser = argparse.ArgumentParser(description="Load a message log into the stored trip tables.")

    def location(name: str, variable: str, about: str, **how: str) -> None:
        known = os.environ.get(variable)
        needed = {"nargs": "?"} if name == "log" else {"required": known is None}
        parser.add_argument(name, default=known, help=f"{about} (or {variable})", **needed, **how)

    location("log", "TRIP_LOG", "folder of the message log")
    location("--trips", "TRIP_TABLE", "folder of the trip table")
    location("--hourly", "HOURLY_TABLE", "folder of the hourly table")
    location("--quarantine", "QUARANTINE", "folder for messages that cannot be stored")
    parser.add_argument("--tries", type=int, default=TRIES, help="how often to look for messages")
    parser.add_argument("--pause", type=float, default=PAUSE_SECONDS, help="seconds between two looks")
    given = parser.parse_args(arguments)
    if not given.log:
        parser.error("the message log is not named")
    spark = SparkSession.builder.appName("load message log").getOrCreate()
    try:
        run(spark, given.log, given.trips, given.hourly, given.quarantine, given.tries, given.pause).show(1000, False)
    except (EmptyLogError, ConstraintError, PySparkException) as error:
        print(f"load failed: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
