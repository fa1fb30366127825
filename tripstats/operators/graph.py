"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Both work on an edge table and a node table and repeat join-and-aggregate steps
until a fixed point. Lineage is cut every few iterations with a reliable
``checkpoint()`` into the session's checkpoint folder, so plans stay small and a
lost executor only recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstats.session import scratch_root


def _checkpointed(df: DataFrame) -> DataFrame:
    scratch_root(df.sparkSession)  # names a checkpoint folder where a local session has none
    return df.checkpoint(eager=True)


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every id on an edge, once (column ``node``)."""
    return edges.select(F.col("src").alias("node")).union(
        edges.select(F.col("dst").alias("node"))).distinct()


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 500,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of a weighted directed graph (columns ``src``, ``dst``, ``weight``).

    Solves r(v) = (1-d)/N + d * (sum_a r(a) w(a,v)/W(a) + sum_{dangling} r(x)/N),
    where W(a) is a's total outgoing weight and dangling nodes have none, by
    power iteration until the L1 change over ``check_every`` iterations is below
    ``tol``. Each iteration reads the previous ranks through a checkpoint, so the
    plan of an iteration has a fixed size. Raises if ``max_iter`` iterations are too few.
    Returns ``node``, ``rank``; ranks sum to 1.
    """
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = _checkpointed(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")))
    nodes = graph_nodes(edges)
    flags = _checkpointed(
        nodes.join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")),
                   "node", "left")
        .select("node", F.col("_has_out").isNull().alias("dangling"), F.lit(1).alias("_k")))
    n = flags.count()
    if n == 0:
        return flags.select("node", F.lit(0.0).alias("rank"))
    ranks = _checkpointed(flags.select("node", "dangling", F.lit(1.0 / n).alias("rank")))
    previous = ranks
    for i in range(1, max_iter + 1):
        # one-row total of the ranks held by dangling nodes, spread evenly to all
        dangling_mass = ranks.where("dangling").agg(
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_dm"), F.lit(1).alias("_k"))
        spread = ranks.join(transitions, ranks["node"] == transitions["src"]).groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        new_rank = (F.lit((1.0 - damping) / n)
                    + damping * (F.coalesce("_in", F.lit(0.0)) + F.col("_dm") / n))
        ranks = _checkpointed(
            flags.join(spread, "node", "left").join(F.broadcast(dangling_mass), "_k")
            .select("node", "dangling", new_rank.alias("rank")))
        if i % check_every == 0 or i == max_iter:
            delta = ranks.join(previous.select("node", F.col("rank").alias("_old")), "node").agg(
                F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            previous = ranks
            if delta < tol:
                return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {delta:g} after {max_iter} iterations")


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph of ``src``-``dst`` links.

    Links are rewired until every node points straight at the smallest node of its
    component: first each node hands its larger neighbours to the smallest it knows, then
    its smaller ones. The number of rounds grows with the logarithm of the graph's width,
    and rounds go on until no link changes. Returns ``node``, ``component``.
    """
    nodes = graph_nodes(edges)
    links = _checkpointed(edges.where("src != dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to")).distinct())
    state = None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("_least"))
        handed = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("_least").alias("to"))
        handed = handed.where("node != to").distinct()
        least = handed.groupBy("node").agg(F.min("to").alias("_least"))
        joined = handed.join(least, "node")
        links = _checkpointed(
            joined.where("to != _least").select(F.col("to").alias("node"), F.col("_least").alias("to"))
            .union(least.select("node", "_least")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = links.select("node", F.col("to").alias("_to"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("_to", "node").alias("component"))
