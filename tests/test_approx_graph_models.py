"""Approximate aggregates against exact answers, graph algorithms against brute force,
and the model reports' exact parts against plain SQL."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripstats.operators.graph import connected_components, pagerank
from tripstats.plans import analytics, flows
from tripstats.plans.ingest import metered_trips, tagged_trips


def _rank_ok(values: list[float], q: float, answer: float) -> bool:
    """A quantile answer is a group value whose 1-based rank r has |r - q n| <= 0.01 n + 1."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_distinct_pairs_within_five_percent(spark, small_dir):
    trips = tagged_trips(spark, small_dir)
    est = {(r.service, r.month): r.est_pairs
           for r in analytics.approx_distinct_zone_pairs_per_month(trips).collect()}
    rows = trips.where(analytics.in_year("pickup_time", 2019)
                       & F.col("pickup_location_id").isNotNull()
                       & F.col("dropoff_location_id").isNotNull())
    exact = {(r.service, r.month): r.n for r in rows.groupBy(
        "service", F.month("pickup_time").alias("month")).agg(
        F.countDistinct("pickup_location_id", "dropoff_location_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, key


def test_approx_fare_quantiles_by_rank(spark, small_dir):
    metered = metered_trips(spark, small_dir)
    answers = analytics.approx_fare_quantiles_by_zone(metered).collect()
    fares: dict[int, list[float]] = {}
    for r in metered.where(F.col("pickup_location_id").isNotNull()).select(
            "pickup_location_id", "fare").collect():
        fares.setdefault(r[0], []).append(r[1])
    assert len(answers) == len(fares)
    for a in answers:
        group = fares[a.pickup_location_id]
        assert a.n_trips == len(group)
        assert _rank_ok(group, 0.5, a.fare_p50) and _rank_ok(group, 0.9, a.fare_p90)


def test_approx_median_duration_by_rank(spark, small_dir):
    trips = tagged_trips(spark, small_dir)
    answers = {r.service: r for r in analytics.approx_median_duration_by_service(trips).collect()}
    rows = analytics.plausible_durations(trips).select("service", "duration_min").collect()
    for service in ("yellow", "green", "fhv"):
        group = [r.duration_min for r in rows if r.service == service]
        assert answers[service].n_trips == len(group)
        assert _rank_ok(group, 0.5, answers[service].median_min)


def _exact_pagerank(edges: list[tuple[int, int, float]], d: float = 0.85) -> dict[int, float]:
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out == 0, 1, out)[:, None], 1.0 / n)
    r = np.linalg.solve(np.eye(n) - d * p.T, np.full(n, (1 - d) / n))
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_linear_solve_with_dangling_node_and_self_loop(spark):
    # node 4 has no outgoing edge; node 3 links to itself
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (3, 4, 1.0), (1, 4, 1.0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    want = _exact_pagerank(edges)
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in want:
        assert abs(got[v] - want[v]) < 1e-9


def test_trip_flow_pagerank_matches_linear_solve(spark, tiny_dir):
    trips = tagged_trips(spark, tiny_dir)
    edges = [(r.src, r.dst, r.weight) for r in flows.flow_edges(trips).collect()]
    got = {r.location_id: r.rank for r in flows.zone_flow_pagerank(trips).collect()}
    want = _exact_pagerank(edges)
    assert max(abs(got[v] - want[v]) for v in want) < 1e-9


def test_connected_components_smallest_id_labels(spark):
    edges = [(5, 3, 1.0), (3, 9, 1.0), (7, 8, 1.0), (8, 8, 1.0), (11, 11, 1.0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {3: 3, 5: 3, 9: 3, 7: 7, 8: 7, 11: 11}


def test_components_follow_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id AS src", "id + 1 AS dst").union(
        spark.createDataFrame([(1000, 1001), (2000, 2000)], "src long, dst long"))
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert {found[i] for i in range(301)} == {0}
    assert (found[1000], found[1001], found[2000]) == (1000, 1000, 2000)


def test_pagerank_raises_when_it_has_not_converged(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 5.0), (3, 2, 1.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(edges, max_iter=2)
