"""Exact centroid clustering with N-simplex projection.

Distances from every vector to a few pivots are computed once and kept.  They
place the vector as the apex of a simplex over the pivots: its coordinates in
the space that the pivots span, and its height above it.  Two vectors are at
least as far apart as their apexes, and at most as far as one apex and the
mirror image of the other.  In every round these bounds, taken from a handful of
numbers, rule out most centroids for a vector; only those left are compared
with exact integers.

Vectors are never shuffled: each batch is assigned where it is read and adds up
its vectors by cluster, so a cluster or a copied vector of any size costs one
row of sums for each batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import tables

#: Share of the largest squared length by which rounding may shift a bound.
SLACK = 1e-9
#: Squared distances up to here are exact in floating point.
EXACT = 2.0 ** 52


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors (rows x others)."""
    reach = max((int(np.abs(x).max()) for x in (vectors, others) if x.size), default=0)
    if 4 * vectors.shape[1] * reach ** 2 <= EXACT:
        a, b = vectors.astype(float), others.astype(float)
        return ((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T).astype(np.int64)
    a, b = vectors.astype(object), others.astype(object)
    return np.stack([((a - own) ** 2).sum(axis=1) for own in b], axis=1)


@dataclass(frozen=True)
class Simplex:
    """Pivots in general position, with their coordinates in their own span."""

    pivots: np.ndarray  # pivots x dimensions, integers
    base: np.ndarray    # pivots but the first x as many coordinates, lower triangular

    def apexes(self, squared: np.ndarray) -> np.ndarray:
        """Apex coordinates from squared distances to the pivots; height last."""
        squared = squared.astype(float)
        if not len(self.base):
            return np.sqrt(squared)
        sides = (squared[:, :1] - squared[:, 1:] + (self.base ** 2).sum(axis=1)) / 2
        inside = np.linalg.solve(self.base, sides.T).T
        height = np.sqrt(np.maximum(squared[:, 0] - (inside ** 2).sum(axis=1), 0))
        return np.column_stack([inside, height])


def build_simplex(vectors: np.ndarray) -> Simplex:
    """Use the given vectors as pivots, but for those in the span of others."""
    simplex = Simplex(vectors[:1], np.empty((0, 0)))
    for vector in vectors[1:]:
        squared = squared_distances(vector[None], simplex.pivots)
        apex = simplex.apexes(squared)[0]
        if apex[-1] ** 2 > 1e-6 * max(1.0, float(squared.max())):
            wider = np.pad(simplex.base, ((0, 0), (0, 1)))
            simplex = Simplex(np.vstack([simplex.pivots, vector]), np.vstack([wider, apex]))
    return simplex


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; ties go to
    the smaller number."""
    centres = simplex.apexes(squared_distances(centroids, simplex.pivots))
    inside = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(axis=2)
    lower = inside + (apexes[:, -1:] - centres[:, -1]) ** 2
    upper = inside + (apexes[:, -1:] + centres[:, -1]) ** 2
    slack = SLACK * (1 + (apexes ** 2).sum(axis=1, keepdims=True) + (centres ** 2).sum(axis=1).max())
    possible = lower - slack <= upper.min(axis=1, keepdims=True) + slack
    best, found = np.full(len(vectors), -1), np.zeros(len(vectors), np.int64)
    for number in range(len(centroids)):
        rows = np.flatnonzero(possible[:, number])
        squared = squared_distances(vectors[rows], centroids[number:number + 1])[:, 0]
        if squared.dtype == object:
            found = found.astype(object)
        closer = (best[rows] < 0) | (squared < found[rows])
        best[rows[closer]], found[rows[closer]] = number, squared[closer]
    return best, found


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column, whose lists have one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), pa.array(matrix.ravel()))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in their order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([row.vector for row in rows], np.int64)


def place(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    """Keep each vector with its apex, from its distances to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apexes = simplex.apexes(squared_distances(as_matrix(batch.column("vector")), simplex.pivots))
                yield pa.RecordBatch.from_arrays([*batch.columns, as_lists(apexes)], names=["vec_id", "vector", "apex"])

    return tables.stage(vectors.select("vec_id", "vector").mapInArrow(measure, "vec_id long, vector array<long>, apex array<double>"), "apexes")


def assigned(placed: DataFrame, centroids: np.ndarray, simplex: Simplex, schema: str,
             give: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """Assign every vector and return what ``give`` makes of each batch."""
    names = [column.split()[0] for column in schema.split(", ")]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = as_matrix(batch.column("vector"))
                own, squared = nearest(vectors, as_matrix(batch.column("apex")), centroids, simplex)
                yield pa.RecordBatch.from_arrays(give(batch, vectors, own, squared), names=names)

    return placed.mapInArrow(assign, schema)


def batch_sums(batch: pa.RecordBatch, vectors: np.ndarray, own: np.ndarray, squared: np.ndarray) -> list[pa.Array]:
    """Number and sum of a batch's vectors in each cluster, the sum in two
    halves of 32 bits, which cannot overflow."""
    clusters, sizes = np.unique(own, return_counts=True)
    high, low = (np.stack([part[own == c].sum(axis=0) for c in clusters]) for part in (vectors >> 32, vectors & 0xFFFFFFFF))
    return [pa.array(clusters), pa.array(sizes), as_lists(high), as_lists(low)]


def moved(placed: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down."""
    sums = assigned(placed, centroids, simplex, "cluster long, size long, high array<long>, low array<long>", batch_sums)
    total = (sums.select("cluster", "size", F.posexplode(F.arrays_zip("high", "low")).alias("dim", "part"))
             .groupBy("cluster", "dim").agg(F.sum("size").alias("size"), F.sum("part.high").alias("high"),
                                            F.sum("part.low").alias("low")).collect())
    centroids = centroids.copy()
    for row in total:
        centroids[row.cluster, row.dim] = ((row.high << 32) + row.low) // row.size
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster integer vectors of one length: ``vec_id long, vector array<long>``.

    The first centroids are the vectors whose ids hash smallest under the
    seed.  Each round assigns every vector to the nearest centroid and moves
    the centroids to the means of their vectors, rounded down; one without
    vectors stays.  Returns ``vec_id, cluster, distance, cluster_inertia,
    inertia, centroid_sha256`` with squared distances after a last assignment.
    Repeated rows count each time, rows with a null id come last as first
    centroids, fewer vectors than clusters give fewer clusters, and an empty
    table gives an empty result.  A distance beyond 64 bits is an error.
    """
    centroids = first_centroids(vectors, clusters, seed)
    spark, result = vectors.sparkSession, "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], result + ", cluster_inertia long, inertia long, centroid_sha256 string")
    # The first centroids serve as pivots: the vectors spread around them.
    simplex = build_simplex(centroids)
    placed = place(vectors, simplex)
    for _ in range(rounds):
        before, centroids = centroids, moved(placed, centroids, simplex)
        if (before == centroids).all():
            break  # further rounds would change nothing

    def decide(batch: pa.RecordBatch, _: np.ndarray, own: np.ndarray, squared: np.ndarray) -> list[pa.Array]:
        return [batch.column("vec_id"), pa.array(own, pa.int32()), pa.array(squared.tolist(), pa.int64())]

    final = tables.stage(assigned(placed, centroids, simplex, result, decide), "clusters")
    inertia = {row.cluster: row.inertia for row in final.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for c, total in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str, dimensions: int = 64, scale: int = 1024) -> DataFrame:
    """Cluster the embeddings, their components scaled and rounded down.

    Vectors of another length and those with a null or non-finite component
    take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = tables.read(spark, folder, "embeddings").filter((F.size("embedding") == dimensions) & usable)
    return cluster_vectors(rows.select(F.col("vec_id").cast("long").alias("vec_id"),
                                       F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))
