"""Ranking operators: global top-k, top with ties, per-group top-n.

Per-group ranks are written as ``rank()/row_number() <= n`` over a window; Spark
turns that filter into a group limit applied on the map side before the shuffle,
so no group (however hot) is sent whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def top_k(df: DataFrame, metric: str, keys: Sequence[str] | str, k: int = 1) -> DataFrame:
    """The ``k`` rows with the largest ``metric``; ties go to the lowest key, null last.

    Planned as a take-ordered (a bounded heap per partition), never a full sort.
    """
    order = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in _cols(keys)]
    return df.orderBy(*order).limit(k)


def top_with_ties(df: DataFrame, metric: str) -> DataFrame:
    """Every row whose ``metric`` equals the largest value.

    The maximum is a one-row aggregate joined back on the metric value.
    """
    best = df.agg(F.max(metric).alias(metric))
    return df.join(F.broadcast(best), on=metric, how="inner").select(*df.columns)


def rank_within(
    df: DataFrame,
    group: Sequence[str] | str,
    order: Sequence[Column],
    max_rank: int,
    rank_col: str = "rank",
    ties: bool = True,
) -> DataFrame:
    """Rows ranked ``<= max_rank`` inside each group.

    With ``ties`` the rank is 1 + the number of rows ordered strictly before
    (``rank()``), so ties can give more than ``max_rank`` rows; otherwise rows are
    numbered (``row_number()``) and exactly ``max_rank`` are kept.
    """
    window = Window.partitionBy(*_cols(group)).orderBy(*order)
    ranker = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, ranker.over(window)).where(F.col(rank_col) <= max_rank)


def first_rows_per_group(
    df: DataFrame, group: Sequence[str] | str, order: Sequence[Column], n: int
) -> DataFrame:
    """The first ``n`` rows of each group in the given order (any of tied rows)."""
    return rank_within(df, group, order, n, rank_col="_row", ties=False).drop("_row")
