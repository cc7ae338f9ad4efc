"""Jobs over landed CSV files: header checks, mapping, publishing and loading.

The raw rows of the two layouts are given as tables of text cells (one
column per header column, plus ``source_file`` and ``line_no``), next to a
catalog of landed files with their header lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.parsing import is_blank, parse_number, parse_trip_time
from meterline.operators import ingest, maintenance, metrics
from meterline.operators.cleaning import derive_trip_values
from meterline.operators.decode import decode_messages, parse_times
from meterline.plans.common import table
from meterline.schemas import RECORD_FIELDS, TRIP_COLUMNS
from meterline.session import new_work_dir
from meterline.sources import csv_files
from meterline.sources import message_log as logs

#: The two raw-row tables and the layout each holds.
LAYOUT_TABLES = [("lonlat", "yellow_csv_lonlat"), ("zone", "yellow_csv_zone")]
TIME_FIELDS = ("pickup_datetime", "dropoff_datetime")

#: Topic name used for records published from CSV files.
TRIP_TOPIC = "taxi-trips-raw"


def scan_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of both layouts under the canonical field names."""
    frames = [csv_files.mapped_rows(table(spark, data_dir, name), layout)
              for layout, name in LAYOUT_TABLES]
    return frames[0].unionByName(frames[1])


def csv_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The field every column of every landed header maps to."""
    return csv_files.header_mapping(table(spark, data_dir, "landing_files"))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each landed file's header can be loaded."""
    return csv_files.header_status(table(spark, data_dir, "landing_files"))


def csv_scan_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both CSV layouts as text under canonical field names."""
    return scan_mapped(spark, data_dir)


def ingest_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept for publishing, with their parsed fare."""
    return (ingest.prefilter(scan_mapped(spark, data_dir))
            .select("source_file", "line_no", parse_number(F.col("fare_amount")).alias("fare")))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.default_fill(ingest.prefilter(scan_mapped(spark, data_dir)))


def record_default_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-field record of every pre-filtered row."""
    return _records(spark, data_dir)


def json_encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record as one JSON message value."""
    return ingest.encode_records(_records(spark, data_dir))


def publish_records(records: DataFrame, log_path: str, topic: str = TRIP_TOPIC) -> None:
    """Append one keyless JSON message per record to a log folder.

    The source file and line travel as message headers, not in the value.
    """
    messages = records.select(ingest.encode_value().alias("msg_value"),
                              ingest.origin_headers().alias("headers"))
    logs.append_messages(messages, log_path, topic)


def read_published(spark: SparkSession, log_path: str) -> DataFrame:
    """Records read back from a log folder, with their source file and line."""
    log = spark.read.parquet(log_path)
    decoded = decode_messages(log, ("headers",))
    return decoded.select(
        logs.header_value("source_file").alias("source_file"),
        logs.header_value("line_no").cast("long").alias("line_no"), *RECORD_FIELDS)


def publish_csv(spark: SparkSession, data_dir: str, log_path: str) -> DataFrame:
    """Check headers, pre-filter, fill and publish both layouts to ``log_path``."""
    mapped = scan_mapped(spark, data_dir)
    csv_files.refuse_bad_files(mapped, table(spark, data_dir, "landing_files"))
    publish_records(ingest.default_fill(ingest.prefilter(mapped)), log_path)
    return read_published(spark, log_path)


def csv_files_to_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV rows of both layouts to a fresh log and read them back."""
    return publish_csv(spark, data_dir, new_work_dir(spark, "csv_log"))


def file_ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, published and dropped per landed file."""
    status = csv_files.header_status(table(spark, data_dir, "landing_files"))
    counts = (scan_mapped(spark, data_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(ingest.prefilter_condition()).alias("kept"))
        .withColumnRenamed("source_file", "file_name"))
    joined = status.join(counts, "file_name", "left")
    read = F.coalesce(F.col("rows_read"), F.lit(0)).cast("long")
    published = F.when(F.col("status") == csv_files.STATUS_OK,
                       F.coalesce(F.col("kept"), F.lit(0))).otherwise(0).cast("long")
    return joined.select("file_name", "status", read.alias("rows_read"),
                         published.alias("rows_published"), (read - published).alias("rows_dropped"))


def csv_trip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trip values of the CSV records, taken as decoded messages."""
    return derive_trip_values(parse_times(_records(spark, data_dir)))


def csv_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics straight from the CSV rows of both layouts."""
    return metrics.hourly_trip_stats(csv_trip_values(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layout and field: rows, missing cells and cells that do not parse."""
    mapped = scan_mapped(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in RECORD_FIELDS:
        c = F.col(f)
        parsed = parse_trip_time(c) if f in TIME_FIELDS else parse_number(c)
        aggs += [F.count_if(is_blank(c)).alias(f"m_{f}"), F.count_if(parsed.isNull()).alias(f"n_{f}")]
    wide = mapped.groupBy("layout").agg(*aggs)
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"m_{f}").alias("missing"),
                               # A missing cell never parses.
                               (F.col(f"n_{f}") - F.col(f"m_{f}")).alias("invalid")) for f in RECORD_FIELDS])
    return (wide.select("layout", "rows", F.inline(cells))
            .select("layout", "field", "rows", "missing", "invalid"))


def csv_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows that repeat an earlier row's cells exactly."""
    frames = []
    for _, name in LAYOUT_TABLES:
        raw = table(spark, data_dir, name)
        cells = [c for c in raw.columns if c not in csv_files.ROW_KEYS]
        frames.append(maintenance.duplicate_rows_per_file(raw, [f"`{c}`" for c in cells]))
    return frames[0].unionByName(frames[1])


def load_csv(spark: SparkSession, data_dir: str, trips_path: str, hourly_path: str,
             mode: str = "append") -> DataFrame:
    """Load both CSV layouts straight into the stored tables (no message log).

    Files with a bad header are refused, an empty input fails, and the
    constraint check runs on both outputs before either write.
    """
    from meterline.plans import batch_load
    mapped = scan_mapped(spark, data_dir)
    csv_files.refuse_bad_files(mapped, table(spark, data_dir, "landing_files"))
    records = ingest.default_fill(ingest.prefilter(mapped))
    if records.isEmpty():
        raise logs.EmptyLogError("no CSV records to load")
    values, hourly_values = batch_load.load_values(parse_times(records))
    batch_load.store(spark, values, hourly_values, trips_path, hourly_path, mode)
    from meterline.sources.stored_tables import read_trips
    return read_trips(spark, trips_path).select(*TRIP_COLUMNS)


def csv_to_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files into fresh stored tables; the trips written."""
    work = new_work_dir(spark, "csv_load")
    return load_csv(spark, data_dir, f"{work}/trips", f"{work}/hourly")


