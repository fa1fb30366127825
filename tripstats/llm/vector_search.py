"""Exact top-k inner-product search with a ball tree for each shard of the vectors.

A ball tree covers a shard with nested balls. No vector in a ball can score higher than
the query's product with the centre plus the query's length times the radius, so a search
opens balls in the order of that bound and stops below the k-th best score so far. Each
query is first answered within its own shard; the k-th score found there goes with the
query to all other shards, which then open only balls that can still beat it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.dataset
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstats.llm.shared_files import qualified, resolve
from tripstats.session import fresh_folder

FOUND = "query_id long, vec_id long, score long"


@dataclass
class BallTree:
    """Balls in arrays: ``children`` holds two balls, or -1 for a leaf's rows ``spans``."""

    vectors: np.ndarray
    ids: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    children: np.ndarray
    spans: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, ids: np.ndarray, leaf: int = 64) -> BallTree:
        order, balls, todo = np.arange(len(ids)), [], [(0, len(ids), -1, 0)]
        while todo:
            start, end, parent, side = todo.pop()
            own = vectors[order[start:end]]
            centre = own.mean(axis=0)
            away = np.sqrt(((own - centre) ** 2).sum(axis=1))
            if parent >= 0:
                balls[parent][2][side] = len(balls)
            balls.append((centre, away.max(), [-1, -1], (start, end)))
            if end - start > leaf and away.max() > 0:
                # split halfway along the line through two far points
                a = own[away.argmax()]
                b = own[((own - a) ** 2).sum(axis=1).argmax()]
                order[start:end] = order[start:end][np.argsort(own @ (b - a), kind="stable")]
                middle = (start + end) // 2
                todo += [(start, middle, len(balls) - 1, 0), (middle, end, len(balls) - 1, 1)]
        centres, radii, children, spans = zip(*balls, strict=True)
        return cls(vectors[order], ids[order], np.array(centres), np.array(radii),
                   np.array(children), np.array(spans))

    def search(self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple]:
        """The best ``k`` vectors of each query that score its floor or more."""
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        # a little above the exact bound, for rounding
        bounds = (queries @ self.centres.T + lengths[:, None] * self.radii) * 1.0
        bounds += 1e-9 * (1 + np.abs(bounds) + lengths[:, None] * np.abs(self.centres).max(initial=0) * len(self.centres[0]))
        for q, query_id, bound, floor in zip(queries, query_ids, bounds, floors, strict=True):
            best: list[tuple[float, int]] = []  # (score, -id), the worst first
            open_balls = [(-bound[0], 0)]
            while open_balls:
                highest, ball = heapq.heappop(open_balls)
                if -highest < floor:
                    break
                left, right = self.children[ball]
                if left >= 0:
                    heapq.heappush(open_balls, (-bound[left], left))
                    heapq.heappush(open_balls, (-bound[right], right))
                    continue
                start, end = self.spans[ball]
                scores = self.vectors[start:end] @ q
                near = np.flatnonzero((scores >= floor) & (self.ids[start:end] != query_id))
                if len(near) > 4 * k:
                    near = near[np.lexsort((self.ids[start:end][near], -scores[near]))][:k]
                for i in near:
                    (heapq.heappushpop if len(best) == k else heapq.heappush)(best, (float(scores[i]), -int(self.ids[start + i])))
                if len(best) == k:
                    floor = max(floor, best[0][0])
            for score, vec_id in best:
                yield int(query_id), -vec_id, int(score)


def whole_steps(embedding: str, steps: int = 256) -> Column:
    """floor(steps * x) of every component, or null if the vector is not finite throughout."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(embedding) > 0),
                  F.transform(embedding, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, steps: int = 256, shard_rows: int = 8192) -> DataFrame:
    """For each query row its ``k`` rows of highest inner product, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Components
    are turned into whole steps, so scores are exact for components up to about a million.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller
    id, and a query with fewer than ``k`` others gets those. Vectors that are null or
    empty, hold null or non-finite components or have no id take no part. Vectors of
    different length are never compared. A repeated id is one query, and none of its rows
    is its own result; its other rows are candidates like any other.
    """
    spark = vectors.sparkSession
    rows = (vectors.where("vec_id IS NOT NULL")
            .select("vec_id", whole_steps("embedding", steps).alias("v"), is_query.alias("is_query"))
            .where("v IS NOT NULL"))
    shards = max(1, -(-vectors.count() // shard_rows))
    rows = rows.withColumns({"size": F.size("v"), "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards))})
    queries_at = qualified(spark, fresh_folder(spark, "vector-queries"))

    def tree_of(group: pd.DataFrame) -> BallTree:
        return BallTree.build(np.stack(group["v"].to_numpy()), group["vec_id"].to_numpy())

    def own_floor(group: pd.DataFrame) -> pd.DataFrame:
        asked = group[group["is_query"].fillna(False).astype(bool)].drop_duplicates("vec_id")
        floors = dict.fromkeys(asked["vec_id"], float("-inf"))
        if len(asked):
            found: dict[int, list[int]] = {}
            start = np.full(len(asked), -np.inf)
            for query_id, _, score in tree_of(group).search(np.stack(asked["v"].to_numpy()), asked["vec_id"].to_numpy(), start, k):
                found.setdefault(query_id, []).append(score)
            floors |= {q: float(min(s)) for q, s in found.items() if len(s) == k}
        return asked[["vec_id", "v", "size"]].assign(floor=asked["vec_id"].map(floors).astype(float))

    (rows.groupBy("size", "shard").applyInPandas(own_floor, "vec_id long, v array<double>, size int, floor double")
     .write.parquet(queries_at))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        tree = tree_of(group)
        files, path = resolve(queries_at)
        stored = pyarrow.dataset.dataset(path, filesystem=files, format="parquet")
        same_size = pyarrow.dataset.field("size") == int(group["size"].iloc[0])
        found = []
        for block in stored.to_batches(filter=same_size, batch_size=4096):
            if block.num_rows:
                asked = np.stack(block["v"].to_numpy(zero_copy_only=False))
                found += tree.search(asked, block["vec_id"].to_numpy(), block["floor"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    return (rows.groupBy("size", "shard").applyInPandas(search, FOUND)
            .groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.s")).alias("score")))
