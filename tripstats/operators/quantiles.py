"""Exact order statistics of a numeric column without gathering it in one place.

The k-th smallest value is found by narrowing a value bracket: each pass takes
approximate quantiles of the rows still in the bracket around the target rank,
counts exactly how many rows fall below and inside the new bounds, and keeps the
sub-bracket that holds the target. Once the bracket holds few distinct values,
their counts are aggregated and the target is read off in order. Every pass is a
distributed aggregation; the only rows brought to the driver are the (value,
count) pairs of that final small bracket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ACCURACY = 10_000
_FINAL_DISTINCT = 50_000


def kth_smallest(
    df: DataFrame,
    col: str,
    k: int,
    accuracy: int = _ACCURACY,
    final_distinct: int = _FINAL_DISTINCT,
    max_passes: int = 64,
):
    """The ``k``-th smallest non-null value of ``col`` (1-based, repeats counted)."""
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    lo = hi = None          # the target lies strictly between lo and hi (None: unbounded)
    offset = 0              # rows at or below lo
    v = F.col("v")
    for _ in range(max_passes):
        cand = values
        if lo is not None:
            cand = cand.where(v > F.lit(lo))
        if hi is not None:
            cand = cand.where(v < F.lit(hi))
        target = k - offset
        m, distinct = cand.agg(F.count(F.lit(1)), F.approx_count_distinct("v", 0.05)).first()
        if target < 1 or target > m:
            raise ValueError(f"rank {k} is outside the non-null values")
        if distinct <= final_distinct:
            seen = 0
            for row in cand.groupBy("v").count().orderBy("v").toLocalIterator():
                seen += row["count"]
                if seen >= target:
                    return row["v"]
        q = target / m
        delta = 2.0 / accuracy + 1e-3
        a, b = cand.agg(F.percentile_approx(
            "v", [max(0.0, q - delta), min(1.0, q + delta)], accuracy)).first()[0]
        lt_a, le_a, lt_b, le_b = cand.agg(
            F.count_if(v < F.lit(a)), F.count_if(v <= F.lit(a)),
            F.count_if(v < F.lit(b)), F.count_if(v <= F.lit(b))).first()
        # each branch drops at least the rows equal to a or to b from the bracket
        if lt_a < target <= le_a:
            return a
        if lt_b < target <= le_b:
            return b
        if target <= lt_a:
            hi = a
        elif target <= lt_b:
            lo, hi, offset = a, b, offset + le_a
        else:
            lo, offset = b, offset + le_b
    raise RuntimeError("k-th value not isolated; raise max_passes")


def lower_median(df: DataFrame, col: str):
    """Exact lower median of the non-null values (the smaller middle value when
    their number is even); None when there are none."""
    n = df.where(F.col(col).isNotNull()).count()
    return kth_smallest(df, col, (n + 1) // 2) if n else None
