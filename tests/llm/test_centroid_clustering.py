"""Clusters against plain rounds that measure every distance."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from tripstats.llm.centroid_clustering import assign, cluster_vectors, describe_clusters, squared_distances


def plain_rounds(ids, x, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:k]].copy()
    for n in range(rounds + 1):
        cluster = squared_distances(x, centroids).argmin(axis=1)
        if n < rounds:
            for j in {*cluster.tolist()}:
                own = x[cluster == j]
                centroids[j] = [int(s) // len(own) for s in own.sum(axis=0)]
    return cluster, ((x - centroids[cluster]) ** 2).sum(axis=1), centroids


def test_clusters_equal_plain_rounds(spark):
    random = np.random.default_rng(5)
    vectors = np.round(random.normal(size=(1500, 6)) + random.integers(-2, 3, size=(1500, 1)), 2)
    vectors[700:760] = vectors[0]
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)]
    odd = [(9001, None, None), (9002, [1.0], None), (9003, [0.5] * 5 + [None], None), (9004, [0.5] * 5 + [float("nan")], None),
           (9005, [float("-inf")] * 6, None), (9006, [], None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string")
    assigned, centroids = cluster_vectors(df, k=9, rounds=4, size=6)
    cluster, distance, want = plain_rounds(range(1500), np.floor(vectors * 64).astype("i8"), 9, 4)
    got = sorted(tuple(r) for r in assigned.collect())
    assert got == [*zip(range(1500), cluster.tolist(), distance.tolist(), strict=True)]
    assert (centroids == want).all()
    row = describe_clusters(assigned, centroids).where("vec_id = 3").first()
    assert row.inertia == distance.sum() and row.cluster_inertia == distance[cluster == cluster[3]].sum()


def test_few_vectors_and_vectors_without_id(spark):
    schema = "vec_id long, embedding array<float>"
    df = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [5.0, 5.0])], schema)
    assert sorted(r.distance for r in cluster_vectors(df, size=2)[0].collect()) == [0, 0, 0]
    assert cluster_vectors(spark.createDataFrame([], schema), size=2)[0].count() == 0
    assert describe_clusters(*cluster_vectors(spark.createDataFrame([], schema), size=2)).count() == 0


def test_bounds_spare_measurements_when_centroids_come_back():
    random = np.random.default_rng(1)
    first = random.integers(-5000, 5000, size=(8, 4))
    x = first[random.integers(0, 8, size=400)] + random.integers(-50, 50, size=(400, 4))
    d = squared_distances(x, first)
    cluster, bounds, measured = d.argmin(axis=1), np.sqrt(d).astype("f4"), np.zeros(d.shape, "i1")
    away = first + 2000
    assert assign(x, cluster.copy(), bounds.copy(), measured.copy(), np.stack([first, away])) > 0
    assert assign(x, cluster, bounds, measured, np.stack([first, away, first + 1])) == 0
