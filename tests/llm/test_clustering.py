import hashlib

import numpy as np
import pandas as pd
import pytest

from meterline.llm import clustering


def plain_clusters(rows, clusters=8, rounds=10, seed=3):
    """The same clustering with Python integers and every distance computed."""
    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return [min((distance(v, c), n) for n, c in enumerate(centroids)) for _, v in rows]

    def order(row):
        return row[0] is None, hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest() if row[0] is not None else "", row[1]

    centroids = [v for _, v in sorted(rows, key=order)[:clusters]]
    for _ in range(rounds):
        own = assign()
        for n in range(len(centroids)):
            if members := [v for (_, v), (_, c) in zip(rows, own) if c == n]:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    own = assign()
    return [(vec_id, c, d, sum(x for x, y in own if y == c), sum(x for x, _ in own),
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for (vec_id, _), (d, c) in zip(rows, own)]


def clustered(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    return sorted(map(tuple, clustering.cluster_vectors(table).collect()), key=repr)


@pytest.mark.parametrize("spread, dims", [(40, 6), (2 ** 28, 3)])
def test_equals_plain_clustering(spark, spread, dims):
    numbers = np.random.default_rng(dims)
    vectors = (numbers.integers(-spread, spread, (90, dims)) + numbers.integers(0, 3, (90, 1)) * spread).tolist()
    rows = list(enumerate(vectors)) + [(200 + n, vectors[0]) for n in range(40)] + [(7, vectors[7]), (None, vectors[3])]
    assert clustered(spark, rows) == sorted(plain_clusters(rows), key=repr)


def test_few_equal_and_no_vectors(spark):
    same = [(n, [5, -5]) for n in range(12)]
    assert clustered(spark, same) == sorted(plain_clusters(same), key=repr)
    assert clustered(spark, same[:1]) == plain_clusters(same[:1])
    assert clustered(spark, []) == []


def test_embeddings_keep_usable_vectors_of_64_components(spark, scratch):
    numbers = np.random.default_rng(5)
    vectors = numbers.normal(size=(60, 64)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 63, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("-inf"), *vectors[0][1:]]]
    table = pd.DataFrame({"vec_id": range(66), "embedding": vectors + odd, "cluster": 1})
    spark.createDataFrame(table, "vec_id long, embedding array<float>, cluster int").write.parquet(f"{scratch}/embeddings.parquet")
    rows = [(n, np.floor(np.float64(v) * 1024).astype(int).tolist()) for n, v in enumerate(vectors)]
    found = clustering.embedding_clusters(spark, scratch)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_clusters(rows))


def test_bounds_enclose_true_distances():
    numbers = np.random.default_rng(1)
    vectors = numbers.integers(-500, 500, (50, 12))
    simplex = clustering.build_simplex(np.vstack([vectors[:5], vectors[:2]]))
    assert len(simplex.pivots) == 5  # repeated pivots add nothing
    apexes = simplex.apexes(clustering.squared_distances(vectors, simplex.pivots))
    true = clustering.squared_distances(vectors, vectors)
    inside = ((apexes[:, None, :-1] - apexes[None, :, :-1]) ** 2).sum(axis=2)
    assert (inside + (apexes[:, None, -1] - apexes[None, :, -1]) ** 2 <= true + 1e-3).all()
    assert (inside + (apexes[:, None, -1] + apexes[None, :, -1]) ** 2 >= true - 1e-3).all()
