"""Exact k-th smallest selection against sorting, with ties, nulls and small brackets."""

from __future__ import annotations

import random

import pytest

from tripstats.operators.quantiles import kth_smallest, lower_median


@pytest.mark.parametrize("final_distinct", [5, 50_000])
def test_kth_smallest_matches_sorting(spark, final_distinct):
    rng = random.Random(3)
    values = [rng.choice([rng.uniform(-50, 50), 7.0, 7.0, None]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ordered = sorted(v for v in values if v is not None)
    for k in (1, 2, len(ordered) // 3, len(ordered) // 2, len(ordered) - 1, len(ordered)):
        assert kth_smallest(df, "x", k, accuracy=100, final_distinct=final_distinct) == ordered[k - 1]


def test_lower_median_takes_the_smaller_middle_value(spark):
    df = spark.createDataFrame([(4.0,), (1.0,), (3.0,), (2.0,), (None,)], "x double")
    assert lower_median(df, "x") == 2.0
    assert lower_median(df.where("x <> 4.0"), "x") == 2.0
    assert lower_median(df.where("x IS NULL"), "x") is None


def test_rank_outside_the_values_is_rejected(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    with pytest.raises(ValueError):
        kth_smallest(df, "x", 3)
