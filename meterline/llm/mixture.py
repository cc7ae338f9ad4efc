"""Mixing sources to target token counts by entropy balancing.

Among all document rates that meet the token targets, entropy balancing takes
those that stay closest to taking everything once.  Its convex dual has one
variable for each group with a target, and a document's rate is the
exponential of the sum of its groups' variables.  Newton's method solves the
dual on the cells of documents that share all groups, so documents are summed
once and every step is a small distributed aggregation.  Several families of
groups (sources and languages, say) are balanced together by taking the Newton
step of one family after the other.

Rates are then rounded to whole copies, largest documents first and each
rounding making up for the errors before it, in blocks of bounded size.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm import tables

#: Weights of the sources in their order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all tokens.
MIX_SHARE = 1.5
#: Times that a document, and so a source, can be taken.
MOST_COPIES = 2
#: Documents rounded together.
BLOCK_ROWS = 4096
#: Share of all tokens by which a group may miss its target before rounding.
TOLERANCE = 1e-9
STEPS_A_ROUND = 4

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to ``source, size`` rows: the mix divided by weight.

    No target exceeds ``MOST_COPIES`` times the source's size; what is cut off
    is shared among the others by weight, until none is above.  Sources stand
    in code point order, null last.
    """
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("source_no", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    weights = F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS])
    ranked = (ranked.withColumn("weight", F.get(weights, F.col("source_no") % len(SOURCE_WEIGHTS)))
              .withColumn("most", F.col("size") * float(MOST_COPIES)))
    # Sources reach their limit in the order of limit to weight; the first that
    # stays below it, given what those before took, sets the level for the rest.
    by_limit = everything.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("size").over(everything) * MIX_SHARE - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(rest))
    stays_below = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "source_no", "level"))
    level = level.withColumn("level", F.min(stays_below).over(everything)["level"])
    return (level.withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .drop("weight", "most", "level"))


def balance(cells: DataFrame, families: list[str]) -> DataFrame:
    """Add ``rate`` to cells of documents so that all targets are met.

    A cell has its ``size`` in tokens and for each family ``f`` its group in
    ``f`` and that group's target in ``target_f``.  Raises ``ValueError`` if no
    rates can meet the targets together.
    """
    cells, total = cells.withColumn("tilt", F.lit(0.0)), None
    for _ in range(200):
        for _ in range(STEPS_A_ROUND):
            for family in families:
                mass = F.sum(F.col("size") * F.exp("tilt")).over(Window.partitionBy(family))
                # Newton's step on the dual, kept from overshooting where the start is far off.
                step = F.least(F.col(f"target_{family}") / mass - 1, F.lit(1.0))
                cells = cells.withColumn("step", F.when(mass > 0, step).otherwise(0.0)) \
                    .withColumn("tilt", F.col("tilt") + F.col("step")).drop("step")
        cells = tables.stage(cells, "tilts")
        total = total or cells.agg(F.sum("size")).first()[0]
        misses = [F.max(F.abs(F.col("mass") - F.col("target"))).alias("miss")]
        miss = max((cells.groupBy(f).agg(F.sum(F.col("size") * F.exp("tilt")).alias("mass"), F.first(f"target_{f}").alias("target"))
                    .agg(*misses).first()[0] or 0.0) for f in families)
        if miss <= TOLERANCE * (total or 0) + 1e-6:
            return cells.withColumn("rate", F.exp("tilt")).drop("tilt")
    raise ValueError("no rates meet all targets")


def round_rates(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the documents of a block, near its expected tokens."""
    rows = rows.sort_values(["size", "mixed"], ascending=[False, True], ignore_index=True)
    sizes, rates = rows["size"].to_numpy(), rows.rate.to_numpy()
    copies, owed = np.floor(rates + 1e-6).astype(np.int64), 0.0
    for i, size in enumerate(sizes):
        owed += (rates[i] - copies[i]) * size
        if owed >= size / 2 and rates[i] - copies[i] > 1e-6:
            copies[i] += 1
            owed -= size
    return rows.assign(copies=copies)[["doc_id", "source_no", "size", "copies"]]


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, copies`` for every input row.
    ``size`` counts the text's words, null text having none; documents without
    words are taken as their source's rate rounds.  Reruns give the same
    copies.  An empty table gives an empty result.
    """
    rows = tables.stage(documents.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.regexp_count(tables.text_or_empty(text_column), F.lit(WORDS)).cast("long").alias("size")), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
    cells = balance(source_targets(totals).withColumnRenamed("target", "target_source"), ["source"])
    cells = cells.select(F.col("source").alias("cell_source"), "source_no", F.col("size").alias("source_size"),
                         F.col("target_source").alias("target"), "documents", "rate")
    # The id and size alone decide a document's block and its place there.
    mixed = F.xxhash64("doc_id", "size")
    blocked = (rows.join(cells, F.col("source").eqNullSafe(F.col("cell_source")))
               .select("doc_id", "size", "source_no", "rate", mixed.alias("mixed"),
                       F.pmod(mixed, F.ceil(F.col("documents") / BLOCK_ROWS)).alias("block")))
    taken = blocked.groupBy("source_no", "block").applyInPandas(
        round_rates, "doc_id long, source_no int, size long, copies long")
    return (taken.join(cells.select("source_no", "source_size", "target"), "source_no")
            .select("doc_id", "size", "source_size", "target", "copies"))


def take_mix(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, columns as they
    were.  Rows that share an id are taken equally often."""
    copies = mix_sources(documents).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    keyed = tables.with_whole_row(documents).withColumn("row_id", F.col("whole_row.doc_id"))
    return (keyed.join(copies.filter("copies > 0"), F.col("row_id").eqNullSafe(F.col("taken_id")))
            .select("whole_row", F.explode(F.sequence(F.lit(1), "copies")))
            .select("whole_row.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to weighted source shares; ``taken`` counts the words
    that the mix takes from a document, repeats included."""
    return mix_sources(tables.read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
