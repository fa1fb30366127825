"""Clusters of whole-number vectors around moving centroids, with exact results.

Every vector keeps its last measured distance to each centroid and the round it was measured
in. All earlier centroids are kept too. A centroid that has moved since then can have come
nearer by the distance between its old and its new place at most; a centroid that wandered
and came back has hardly moved at all, which a sum of its steps would not show. Where these
bounds prove that a vector's own centroid is still the nearest, nothing is measured. All
centroids that the bounds don't rule out are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstats.session import stored_once

LARGEST = 1 << 26           # squared distances of 64 such components fit 64 bits
SLACK = 1e-5                # bounds are kept as 32-bit floats, so they are compared with a margin
STATE = "id long, x array<long>, cluster int, distance long, bounds array<float>, measured array<byte>"


def whole_vectors(vectors: DataFrame, size: int, scale: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the components times ``scale`` rounded down.

    Vectors of another size and those with a null, non-finite or enormous component are left out.
    """
    x = F.transform(embedding, lambda e: e.cast("double") * scale)
    return (vectors.select(F.col(vec_id).alias("id"), x.alias("x")).where(F.size("x") == size)
            .where(F.forall("x", lambda e: F.coalesce(F.abs(e) < LARGEST, F.lit(False))))
            .select("id", F.transform("x", lambda e: F.floor(e)).alias("x")))


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def assign(x: np.ndarray, cluster: np.ndarray, bounds: np.ndarray, measured: np.ndarray,
           history: np.ndarray) -> int:
    """Move every vector to its nearest centroid (ties: the smaller number), in place.

    ``bounds`` are distances to each centroid as measured in the rounds ``measured``;
    ``history`` has the centroids of all rounds, the present ones last. Returns how many
    distances were measured.
    """
    now = len(history) - 1
    moved = np.sqrt(((history - history[now]).astype("f8") ** 2).sum(axis=2))       # round, centroid
    rows, numbers = np.arange(len(x)), np.arange(history.shape[1])
    since = moved[measured, numbers]
    nearest = bounds * (1 - SLACK) - since
    farthest = (bounds * (1 + SLACK) + since)[rows, cluster]
    nearest[rows, cluster] = np.inf
    open_ = np.flatnonzero(nearest.min(axis=1, initial=np.inf) <= farthest)
    own = np.sqrt(((x[open_] - history[now][cluster[open_]]) ** 2).sum(axis=1))
    doubtful = nearest[open_] <= own[:, None] * (1 + SLACK)
    doubtful[np.arange(len(open_)), cluster[open_]] = True
    best = np.full(len(open_), np.iinfo("i8").max)
    for j in numbers:
        some = np.flatnonzero(doubtful[:, j])
        at = open_[some]
        d = ((x[at] - history[now][j]) ** 2).sum(axis=1)
        bounds[at, j], measured[at, j] = np.sqrt(d), now
        better = d < best[some]
        best[some[better]], cluster[at[better]] = d[better], j
    return int(doubtful.sum()) + len(open_)


def first_centroids(whole: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ``seed:id`` has the smallest SHA-256 digests, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = whole.orderBy(digest.asc_nulls_last(), "x").limit(k).collect()
    return np.array([r.x for r in rows], "i8")


def new_centroids(state: DataFrame, old: np.ndarray) -> np.ndarray:
    """Componentwise mean of every cluster, rounded down; those of empty clusters stay."""
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(old.shape[1])]
    centroids = old.copy()
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():  # one row for each cluster
        centroids[row.cluster] = [row[f"s{i}"] // row.n for i in range(old.shape[1])]
    return centroids


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Clusters after ``rounds`` moves of the centroids, and the final centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``vec_id``, ``cluster`` and ``distance`` (squared, in whole numbers) for each row that
    :func:`whole_vectors` keeps. Repeated rows and ids are separate vectors; vectors without
    an id are clustered but start a cluster only if ids are lacking. With fewer than ``k``
    vectors there are fewer clusters, and an empty table gives an empty result.
    """
    whole = whole_vectors(vectors, size, scale)
    history = first_centroids(whole, k, seed)[None]
    if not history.size:
        return whole.selectExpr("id AS vec_id", "0 AS cluster", "0L AS distance"), np.empty((0, size), "i8")

    def start(x: np.ndarray, history: np.ndarray) -> tuple[np.ndarray, ...]:
        d = squared_distances(x, history[0])
        return d.argmin(axis=1), np.sqrt(d).astype("f4"), np.zeros(d.shape, "i1")

    def moved(state: DataFrame, history: np.ndarray) -> DataFrame:
        def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                x = np.stack(batch["x"])
                if len(history) == 1:
                    cluster, bounds, measured = start(x, history)
                else:
                    cluster = batch["cluster"].to_numpy("i8", copy=True)
                    bounds, measured = np.stack(batch["bounds"]), np.stack(batch["measured"])
                    assign(x, cluster, bounds, measured, history)
                distance = ((x - history[-1][cluster]) ** 2).sum(axis=1)
                yield pd.DataFrame({"id": batch["id"], "x": batch["x"], "cluster": cluster.astype("i4"), "distance": distance,
                                    "bounds": [*bounds], "measured": [*measured]})

        return state.mapInPandas(move, STATE.replace("id long", "id string"))

    state = whole.withColumn("id", F.col("id").cast("string"))  # pandas would turn integers beside nulls into floats
    for _ in range(rounds):
        state = stored_once(moved(state, history), "clusters")
        history = np.concatenate([history, new_centroids(state, history[-1])[None]])
    last = stored_once(moved(state, history).select(F.col("id").cast("long").alias("vec_id"), "cluster", "distance"), "clusters")
    return last, history[-1]


def describe_clusters(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the summed distance of each row's cluster and of all, and its centroid's digest."""
    digests = [(j, sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())]
    totals = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = assigned.sparkSession.createDataFrame(
        [(j, totals.get(j), sum(totals.values()), digest) for j, digest in digests],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
