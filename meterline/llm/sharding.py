"""Reproducible global shuffle into shards.

Rows get global numbers 0 to n-1 in the order of their keys.  A keyed Feistel
network permutes the numbers, and the permuted number alone gives a row's
shard and its slot there.  Anyone who knows a row's number, the row count and
the seed can compute where the row went, without a lookup table.

The network works on pairs (number mod width, number div width) with additions
modulo the two sides, so its domain exceeds n by less than the width.  Numbers
that land in this small excess are sent through the network again until they
fall below n (cycle walking).  How many passes the longest walk takes is found
beforehand by walking the excess itself, which has about sqrt(n) numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm import tables

FEISTEL_ROUNDS = 6


def number_rows(rows: DataFrame, order_by: list[str]) -> DataFrame:
    """The rows as ``whole_row`` with ``row_no``, gapless from 0 in the given
    order, without a global sort in one task: rows are dealt by range, numbered
    within each range, and moved up by the rows of the ranges before."""
    keys = [F.col(f"whole_row.`{c}`") for c in order_by]
    local = tables.stage(
        tables.with_whole_row(rows).repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("local_no", F.monotonically_increasing_id()), "numbered")
    local = local.withColumn("range_no", F.shiftright("local_no", 33))
    # One row for each range, so as many as there were partitions.
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = (local.groupBy("range_no").agg(F.count("*").alias("n"))
              .select("range_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = F.col("local_no").bitwiseAND(F.lit((1 << 33) - 1))
    return (local.join(F.broadcast(starts), "range_no")
            .select("whole_row", (F.col("start") + within).alias("row_no")))


def permute(table: DataFrame, column: str, n: int, seed: int) -> DataFrame:
    """One pass of the network over ``column``; a bijection of 0 to width*height-1."""
    width, height = sides(n)
    table = (table.withColumn("feistel_left", F.col(column) % width)
             .withColumn("feistel_right", F.expr(f"{column} div {width}")))
    for k in range(FEISTEL_ROUNDS):
        changed, other, side = (("feistel_left", "feistel_right", width) if k % 2 == 0
                                else ("feistel_right", "feistel_left", height))
        keyed = F.pmod(F.xxhash64(F.col(other), F.lit(seed), F.lit(k)), F.lit(side))
        table = table.withColumn(changed, (F.col(changed) + keyed) % side)
    return (table.withColumn(column, F.col("feistel_right") * width + F.col("feistel_left"))
            .drop("feistel_left", "feistel_right"))


def sides(n: int) -> tuple[int, int]:
    """The sides of the smallest nearly square domain that holds n numbers."""
    width = max(1, math.isqrt(n))
    return width, max(1, -(-n // width))


def walk_length(spark: SparkSession, n: int, seed: int) -> int:
    """Passes after which every number below n has come back below n.

    Numbers of the excess that come back to themselves first lie on a cycle
    that no number below n enters, so they are left out.
    """
    width, height = sides(n)
    outside, passes = spark.range(n, width * height).select(F.col("id").alias("began"), F.col("id").alias("at")), 1
    while not outside.isEmpty():
        moved = permute(outside, "at", n, seed)
        outside = tables.stage(moved.filter((F.col("at") >= n) & (F.col("at") != F.col("began"))), "walk")
        passes += 1
    return passes


def assign_shards(rows: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most.  The result depends only on the
    rows, their order by ``order_by``, the shard count and the seed, not on
    how the input is partitioned.  Null keys come first; rows equal in all of
    ``order_by`` are interchangeable.  An empty table gives an empty result.
    Columns named ``shard`` or ``slot`` are replaced, all others are kept.
    """
    numbered = number_rows(rows, order_by)
    n = max(1, numbered.count())  # the network needs a number to permute
    placed = numbered.withColumn("position", F.col("row_no"))
    for k in range(walk_length(rows.sparkSession, n, seed)):
        again = permute(placed.withColumn("next_position", F.col("position")), "next_position", n, seed)
        moves = F.lit(True) if k == 0 else F.col("position") >= n
        placed = (again.withColumn("position", F.when(moves, F.col("next_position"))
                                   .otherwise(F.col("position"))).drop("next_position"))
    kept = [F.col(f"whole_row.`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, (F.col("position") % shards).cast("int").alias("shard"),
                         F.expr(f"position div {int(shards)}").alias("slot"))


def shuffled_shards(spark: SparkSession, folder: str, shards: int = 16, seed: int = 2024) -> DataFrame:
    """Deal all documents into shards of equal row counts, in shuffled order.

    Null text counts as empty.  ``size`` is the text's UTF-8 bytes plus one.
    """
    text = tables.text_or_empty("text")
    rows = tables.read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return (assign_shards(rows, ["doc_id", "text_crc32", "size"], shards, seed)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
