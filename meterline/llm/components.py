"""Connected components of a large graph, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm import tables


def star_components(edges: DataFrame) -> DataFrame:
    """Map every node of an undirected graph to the least node it is linked to.

    ``edges`` has the long columns ``a, b``; the result has ``node, root`` for
    every node but the roots.  Each round hangs all neighbours of a node, first
    the larger and then the smaller ones, below its least neighbour, which
    leaves one star for each component after few rounds.  Only sums over the
    edges reach the driver; the joins are merged, as compressed edges look small
    enough to broadcast when they are not.
    """
    edges = tables.stage(edges.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "edges")
    before, now = None, fingerprint(edges)
    while now != before:
        both = edges.union(edges.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.filter("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()
        least = hung.groupBy("node").agg(F.min("root").alias("m"))
        edges = tables.stage(
            hung.join(least.hint("merge"), "node").filter("root != m").select(F.col("root").alias("node"), F.col("m").alias("root"))
            .union(least.select("node", "m")).distinct(), "edges")
        before, now = now, fingerprint(edges)
    return edges


def fingerprint(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
