"""Exact top-k search by inner product with a three-phase uniform threshold.

Vectors are cut into slices of their dimensions, and each slice is searched by
itself, as if it lay on a node of its own.

1. Each slice gives its local lists: the best candidates of every query by the
   slice's partial score.  Their full scores give a cutoff that the true top-k
   cannot fall below.
2. The cutoff goes back to the slices.  A vector whose full score reaches it
   must have a partial score of at least an equal share in some slice, so the
   slices return all entries that reach this share, and no others matter.
3. The full scores of these entries are resolved exactly.

Queries and candidates meet in blocks, so no task holds more than a block of
each.  Equal vectors are searched once, for all rows that have them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm import tables

SLICES = 2
QUERY_BLOCK = 2048
VECTOR_BLOCK = 16_384
#: Queries scored at a time within a block.
QUERIES_TOGETHER = 256

#: Share of the product of two vectors' lengths by which a rounded score may be off.
SLACK = 1e-12
#: Scores are exact in floating point if that product stays below this.
EXACT = 2.0 ** 52

PAIRS = "dims int, query long, vec long"
GRID = ["dims", "query_block", "vec_block"]


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers.

    Those of vectors too long for floating point are summed as integers; one
    that needs more than 64 bits is an error.
    """
    scores = np.einsum("ij,ij->i", a, b)
    wide = np.flatnonzero(np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1) >= EXACT)
    scores[wide] = 0
    scores = scores.astype(np.int64)
    for i in wide:
        scores[i] = sum(int(x) * int(y) for x, y in zip(a[i], b[i]))
    return scores


def in_blocks(table: DataFrame, own: str, other: str, own_blocks: int, other_blocks: int) -> DataFrame:
    """Deal rows into blocks, once for each block of the other side."""
    return (table.withColumn(own, F.pmod(F.xxhash64("node"), F.lit(own_blocks)))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))))


def sliced(table: DataFrame, slices: int) -> DataFrame:
    """One row for each slice of a vector."""
    width = F.ceil(F.size("vector") / slices).cast("int")
    return (table.withColumn("slice_no", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
            .withColumn("vector", F.slice("vector", F.col("slice_no") * width + 1, width)))


def slice_entries(queries: DataFrame, vectors: DataFrame, most: int | None, slices: int) -> DataFrame:
    """Entries of every slice: the ``most`` best of each query in a block, or,
    without ``most``, all that reach the query's ``cutoff`` divided by the slices
    that have components."""

    def entries(query_rows: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(query_rows) and len(rows) and len(rows.vector.iat[0]):
            wanted, candidates = matrix(query_rows.vector), matrix(rows.vector)
            dims = int(rows.dims.iat[0])
            filled = math.ceil(dims / math.ceil(dims / slices))
            slack = SLACK * np.linalg.norm(candidates, axis=1)
            for low in range(0, len(wanted), QUERIES_TOGETHER):
                scores = wanted[low:low + QUERIES_TOGETHER] @ candidates.T
                if most is None:
                    share = query_rows.cutoff.to_numpy(float)[low:low + QUERIES_TOGETHER, None]
                    length = np.linalg.norm(wanted[low:low + QUERIES_TOGETHER], axis=1)
                    query, vec = np.nonzero(scores * filled >= share - np.abs(share) * SLACK - filled * np.outer(length, slack))
                else:
                    kept = min(most, len(rows))
                    vec = np.argpartition(-scores, kept - 1, axis=1)[:, :kept].ravel()
                    query = np.repeat(np.arange(len(scores)), kept)
                found.append(pd.DataFrame({"dims": rows.dims.iat[0], "query": query_rows.node.to_numpy()[low + query],
                                           "vec": rows.node.to_numpy()[vec]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["dims", "query", "vec"])

    keys = [*GRID, "slice_no"]
    return sliced(queries, slices).groupBy(*keys).cogroup(sliced(vectors, slices).groupBy(*keys)).applyInPandas(entries, PAIRS)


def resolve(pairs: DataFrame, queries: DataFrame, vectors: DataFrame, query_blocks: int, vec_blocks: int,
            most: int) -> DataFrame:
    """The ``most`` best of the given pairs for each query, by full score."""

    def score(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        wanted, asked = asked[asked.vec.isna()], asked[asked.vec.notna()].drop_duplicates(["node", "vec"])
        if not len(asked):
            return pd.DataFrame(columns=["dims", "query", "vec", "score"])
        of_query, of_vec = pd.Index(wanted.node).get_indexer(asked.node), pd.Index(rows.node).get_indexer(asked.vec)
        query_matrix, vec_matrix, scores = matrix(wanted.vector), matrix(rows.vector), np.empty(len(asked), np.int64)
        for low in range(0, len(asked), 65_536):
            part = slice(low, low + 65_536)
            scores[part] = exact_scores(query_matrix[of_query[part]], vec_matrix[of_vec[part]])
        result = pd.DataFrame({"dims": rows.dims.iat[0], "query": asked.node.to_numpy(), "vec": asked.vec.astype("int64").to_numpy(),
                               "score": scores})
        return result.sort_values(["score", "vec"], ascending=[False, True]).groupby("query").head(most)

    asked = pairs.select("dims", F.col("query").alias("node"), "vec", F.lit(None).cast("array<double>").alias("vector"),
                         F.pmod(F.xxhash64("query"), F.lit(query_blocks)).alias("query_block"),
                         F.pmod(F.xxhash64("vec"), F.lit(vec_blocks)).alias("vec_block"))
    asked = asked.unionByName(queries.select("dims", "node", F.lit(None).cast("long").alias("vec"), "vector", "query_block", "vec_block"))
    scored = asked.groupBy(*GRID).cogroup(vectors.groupBy(*GRID)).applyInPandas(score, PAIRS + ", score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    return scored.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= most)


def search(rows: DataFrame, k: int, slices: int = SLICES) -> DataFrame:
    """The k best other rows for each query row, by integer inner product.

    ``rows`` has ``vec_id``, ``vector`` (whole numbers as doubles) and ``is_query``.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.  Rows
    with a null id or vector take no part, repeated rows count once, and only
    vectors of the same length are compared.  Other columns are ignored.
    """
    most = k + 1  # a query's own vector is among the best found
    rows = tables.stage(rows.withColumn("vector", F.col("vector").cast("array<double>")).filter("vec_id is not null and vector is not null")
                        .groupBy("vec_id", "vector").agg(F.max("is_query").alias("is_query"))
                        .withColumn("dims", F.size("vector")), "vectors")
    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id")))
    classes = tables.stage(ranked.filter(F.col("place") <= most).groupBy("vector", "dims")
                           .agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("vec_ids")), "distinct-vectors")
    asking = tables.stage(rows.filter("is_query").select("vector", F.col("vec_id").alias("query_id"))
                          .join(classes.select("vector", "dims", "node"), "vector"), "queries")
    wanted = asking.select("dims", "node", "vector").distinct()
    query_blocks = max(1, math.ceil(wanted.count() / QUERY_BLOCK))
    vec_blocks = max(1, math.ceil(classes.count() / VECTOR_BLOCK))
    queries = in_blocks(wanted, "query_block", "vec_block", query_blocks, vec_blocks)
    vectors = in_blocks(classes.select("dims", "node", "vector"), "vec_block", "query_block", vec_blocks, query_blocks)

    local = slice_entries(queries, vectors, most, slices)
    seen = resolve(local, queries, vectors, query_blocks, vec_blocks, most)
    # Without enough vectors for a full list there is no cutoff, and all entries count.
    cutoffs = tables.stage(seen.filter(F.col("place") == most).select(F.col("query").alias("node"), F.col("score").cast("double").alias("cutoff")), "cutoffs")
    limited = queries.join(cutoffs, "node", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf"))))
    enough = slice_entries(limited, vectors, None, slices)
    best = resolve(enough, queries, vectors, query_blocks, vec_blocks, most)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.select("query", "vec", "score")
            .join(classes.select(F.col("node").alias("vec"), "vec_ids"), "vec")
            .join(asking.select(F.col("node").alias("query"), "query_id"), "query")
            .select("query_id", F.explode("vec_ids").alias("vec_id"), "score")
            .filter("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def rounded_down(x: Column) -> Column:
    """The next lower whole number as a double; large doubles are whole already."""
    return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The nearest other embeddings of every 50th one, exactly.

    Components are scaled by 256 and rounded down.  Vectors with a null or
    non-finite component take no part.
    """
    rows = tables.read(spark, folder, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return search(rows.filter(F.col("embedding").isNotNull()).filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: rounded_down(x.cast("double") * 256)).alias("vector"),
        (F.col("vec_id") % every == 0).alias("is_query")), k)
