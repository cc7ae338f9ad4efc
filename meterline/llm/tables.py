"""Reading input tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import new_work_dir, prepare_session


#: Rows that Spark hands to Python at a time.  Texts can be long, and a worker
#: holds a whole batch.
BATCH_ROWS = 2000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return prepare_session(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage(table: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared folder and read it back.

    The copy cuts the lineage and fixes row numbers and partition ids, so a
    lost executor costs a read and never a different answer.
    """
    path = new_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def with_whole_row(table: DataFrame) -> DataFrame:
    """The table as one struct column ``whole_row``, so that columns added
    beside it cannot clash with the names that the rows already use."""
    return table.select(F.struct("*").alias("whole_row"))


def text_digest(column: str) -> Column:
    """SHA-256 of a text's UTF-8 bytes, null read as the empty text."""
    return F.unhex(F.sha2(text_or_empty(column), 256))


def keep_listed(documents: DataFrame, listed: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The documents whose id and text digest stand in ``listed`` (``doc_id,
    digest``), one row for each, with all their columns as they were."""
    keyed = with_whole_row(documents).select(
        "whole_row", F.col(f"whole_row.`{id_column}`").alias("row_id"),
        text_digest(f"whole_row.`{text_column}`").alias("row_digest"))
    listed = listed.select(F.col("doc_id").alias("listed_id"), F.col("digest").alias("listed_digest"))
    same = F.col("row_id").eqNullSafe(F.col("listed_id")) & (F.col("row_digest") == F.col("listed_digest"))
    return (keyed.join(listed, same, "left_semi")
            .dropDuplicates(["row_id", "row_digest"]).select("whole_row.*"))
