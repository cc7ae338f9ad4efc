"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition becomes a *run*: its distinct text digests in order,
each with the row that would stay and the number of rows seen.  Runs then
meet in rounds as in a binomial tree: in each round the owner of a run is
found by clearing the next bits of its number, and all runs of one owner are
merged at once.  After the last round a single run is left, spread over the
cluster by digest.  A digest held by a third of all rows arrives at a merge as
one row for each run, so no task sees the copies themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import tables

#: Runs merged at once in a round: 2 to this power.
MERGE_BITS = 5

DIGEST = ["digest", "n_bytes"]


def merge_round(runs: DataFrame, cleared_bits: int) -> DataFrame:
    """Merge the runs whose numbers are equal above ``cleared_bits``.

    Entries are equal only if the whole 256-bit digest and the length agree.
    """
    owner = F.shiftleft(F.shiftright("run", cleared_bits), cleared_bits)
    return (runs.withColumn("run", owner)
            .repartition("run", *DIGEST)
            .sortWithinPartitions("run", *DIGEST)
            .groupBy("run", *DIGEST)
            .agg(F.max("stays").alias("stays"), F.sum("copies").alias("copies")))


def mark_copies(documents: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Decide for every row whether it stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row for
    each input row.  Null text equals empty text.  Of equal texts the row with
    the largest id stays; null ids come last, and of rows that also share the
    id exactly one stays.  An empty table gives an empty result.
    """
    rows = tables.stage(documents.select(
        F.col(id_column).alias("doc_id"),
        tables.text_digest(text_column).alias("digest"),
        F.octet_length(tables.text_or_empty(text_column)).alias("n_bytes"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row_no")), "digests")
    runs = (rows.groupBy("run", *DIGEST)
            .agg(F.max(F.struct("doc_id", "row_no")).alias("stays"),
                 F.count("*").alias("copies")))
    last_run = rows.agg(F.max("run")).first()[0] or 0
    cleared = 0
    while cleared == 0 or last_run >> cleared:
        cleared += MERGE_BITS
        runs = merge_round(runs, cleared)
    groups = runs.filter("copies > 1").select(*DIGEST, "stays", "copies")
    return (rows.join(groups, DIGEST, "left")
            .select("doc_id",
                    F.when(F.col("copies").isNull(), F.col("doc_id"))
                    .otherwise(F.col("stays.doc_id")).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("stays.row_no") == F.col("row_no"), F.lit(True)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(documents: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The documents without exact copies, with their columns as they were."""
    stay = (mark_copies(documents, id_column, text_column).filter("kept")
            .select("doc_id", F.unhex("text_sha256").alias("digest")))
    return tables.keep_listed(documents, stay, id_column, text_column)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text exactly, and which one stays."""
    return mark_copies(tables.read(spark, folder, "documents"))
