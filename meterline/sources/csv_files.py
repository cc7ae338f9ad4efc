"""Landed CSV files: header mapping, header checks and mapped scans.

Files come in two layouts: 2016 files carry pickup and dropoff longitudes,
2017+ files carry zone ids.  Header rules from
:mod:`meterline.functions.headers` map each layout to the nine canonical
fields.  CSV text is read without type inference (every cell is a string),
so no cell is lost to a wrongly guessed type; numbers are parsed later by
the strict rules of :mod:`meterline.functions.parsing`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.headers import canonical_field_expr, column_map, unquote
from meterline.schemas import RECORD_FIELDS

#: Header statuses, in the order they are decided.
STATUS_AMBIGUOUS = "ambiguous"
STATUS_MISSING_PICKUP = "missing_pickup"
STATUS_MISSING_FARE = "missing_fare"
STATUS_OK = "ok"

ROW_KEYS = ["source_file", "line_no"]


def _header_fields(header: Column) -> Column:
    """The field (or null) of every column of a header line, as an array."""
    names = F.split(header, ",", -1)
    return F.transform(names, lambda n: canonical_field_expr(unquote(n)))


def _has_header(header: Column) -> Column:
    return header.isNotNull() & (header != "")


def header_mapping(landing: DataFrame) -> DataFrame:
    """One row per column of each landed file's header, with its field."""
    cols = F.transform(F.split(F.col("header_line"), ",", -1), lambda n: unquote(n))
    return (landing.where(_has_header(F.col("header_line")))
            .select("file_name", F.posexplode(cols).alias("pos", "source_column"))
            .select("file_name", (F.col("pos") + 1).alias("position"), "source_column",
                    canonical_field_expr(F.col("source_column")).alias("field")))


def header_status(landing: DataFrame) -> DataFrame:
    """Per landed file: whether its header can be loaded, and mapped fields.

    Decided per row with array functions over the split header, so it needs
    no shuffle however many files have landed.
    """
    fields = F.filter(_header_fields(F.col("header_line")), lambda f: f.isNotNull())
    distinct = F.array_distinct(fields)
    status = (F.when(~_has_header(F.col("header_line")), F.lit(STATUS_MISSING_PICKUP))
              .when(F.size(fields) > F.size(distinct), F.lit(STATUS_AMBIGUOUS))
              .when(~F.array_contains(distinct, "pickup_datetime"), F.lit(STATUS_MISSING_PICKUP))
              .when(~F.array_contains(distinct, "fare_amount"), F.lit(STATUS_MISSING_FARE))
              .otherwise(F.lit(STATUS_OK)))
    mapped = F.when(_has_header(F.col("header_line")), F.size(distinct)).otherwise(0)
    return landing.select("file_name", status.alias("status"), mapped.cast("int").alias("mapped_fields"))


class RefusedFileError(RuntimeError):
    """Rows of a file whose header cannot be loaded were offered for loading."""


def refuse_bad_files(rows: DataFrame, landing: DataFrame) -> None:
    """Raise if any row comes from a landed file whose header is not ok."""
    bad = header_status(landing).where(F.col("status") != STATUS_OK)
    hit = (rows.select("source_file").join(
        bad.withColumnRenamed("file_name", "source_file"), "source_file", "left_semi")
        .limit(1).collect())
    if hit:
        name = hit[0]["source_file"]
        status = bad.where(F.col("file_name") == name).first()["status"]
        raise RefusedFileError(f"file {name} cannot be loaded: header is {status}")


def mapped_rows(raw: DataFrame, layout: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw text rows of one layout under the nine canonical field names.

    ``raw`` holds one string column per header column plus ``source_file``
    and ``line_no``.  Unmapped columns are dropped, except those to ``keep``,
    which are null where the layout lacks them; a field without a source
    column is null; an empty cell becomes null and other text is unchanged.
    Raises :class:`meterline.functions.headers.HeaderError` for an ambiguous
    header or one without pickup time or fare.
    """
    mapping = column_map([c for c in raw.columns if c not in ROW_KEYS])
    source_of = {field: name for name, field in mapping.items()}
    cells = []
    for field in RECORD_FIELDS:
        if field in source_of:
            c = F.col(f"`{source_of[field]}`").cast("string")
            cells.append(F.when(c != "", c).alias(field))
        else:
            cells.append(F.lit(None).cast("string").alias(field))
    kept = [(F.col(f"`{c}`") if c in raw.columns else F.lit(None)).cast("string").alias(f"raw_{c}") for c in keep]
    return raw.select(*ROW_KEYS, F.lit(layout).alias("layout"), *cells, *kept)


def read_csv_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read headed CSV files of one layout as all-text rows with their origin.

    No types are inferred, so no cell is lost to a wrong guess.
    ``enforceSchema`` is off, so files whose headers differ in order fail
    instead of having their columns silently swapped.  Rows carry their file
    as ``source_file``; ``line_no`` is null, as a split CSV read does not
    know line numbers.
    """
    frame = (spark.read.option("header", True).option("inferSchema", False)
             .option("enforceSchema", False).option("mode", "PERMISSIVE")
             .csv(paths))
    return frame.withColumn("source_file", F.input_file_name()).withColumn(
        "line_no", F.lit(None).cast("long"))


def csv_header_columns(spark: SparkSession, path: str) -> list[str]:
    """The column names of a CSV file's header line (reads one line)."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return []
    return [c[1:-1] if len(c) >= 2 and c.startswith('"') and c.endswith('"') else c
            for c in first[0][0].split(",")]


def read_csv_stream(spark: SparkSession, folder: str, columns: list[str],
                    files_per_batch: int = 4) -> DataFrame:
    """Stream headed CSV files of one layout landing in ``folder``.

    ``columns`` is the layout's header (see :func:`csv_header_columns`);
    every cell is read as text, and a file whose header differs fails the
    batch instead of being read with shifted columns.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    stream = (spark.readStream.schema(schema).option("header", True)
              .option("enforceSchema", False).option("maxFilesPerTrigger", files_per_batch)
              .csv(folder))
    return stream.withColumn("source_file", F.input_file_name()).withColumn(
        "line_no", F.lit(None).cast("long"))
