"""Reading the input tables of a data folder and the shared clean-trip plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.cleaning import conform_trips, derive_trip_values
from meterline.operators.decode import decode_trips
from meterline.schemas import DURATION
from meterline.session import prepare_session
from meterline.sources.message_log import read_log

MESSAGE_KEYS = ("partition_id", "msg_offset")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip message log of a data folder."""
    prepare_session(spark)
    return read_log(spark, f"{data_dir.rstrip('/')}/trip_messages.parquet")


def parsed_messages(log: DataFrame, keep: tuple[str, ...] = MESSAGE_KEYS,
                    with_object_flag: bool = False) -> DataFrame:
    """Decoded messages with parsed times."""
    return decode_trips(log, keep, with_object_flag)


def trip_values(log: DataFrame, keep: tuple[str, ...] = MESSAGE_KEYS) -> DataFrame:
    """Clean trip values (wide types, with exact raw measures) of a log."""
    return derive_trip_values(parsed_messages(log, keep), keep)


def clean_trips(log: DataFrame, keep: tuple[str, ...] = MESSAGE_KEYS) -> DataFrame:
    """Clean trips of a log with the ``keep`` columns first, typed as stored but
    for a duration of any length."""
    return conform_trips(trip_values(log, keep), keep, DURATION)
