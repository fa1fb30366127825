"""Mix document sources to target weights by Poisson replication.

A source's repetition rate is its target share of all text divided by its present share.
Each document draws how often it appears from a Poisson distribution of that mean, by
inverting the distribution at a number hashed from the seed and the document, so a task
that is run again draws the same. The copies are then shuffled globally.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Sources up to this number are broadcast; with more, documents are joined by source.
BROADCAST_SOURCES = 10_000


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_steps(rates: pd.Series) -> pd.Series:
    """The cumulative probabilities of 0, 1, 2, ... copies, up to where they reach 1."""

    def steps(rate: float) -> np.ndarray:
        if not rate > 0:
            return np.ones(1)
        k = np.arange(int(rate + 12 * np.sqrt(rate) + 24))
        log_factorial = np.cumsum(np.log(np.maximum(k, 1)))
        total = np.cumsum(np.exp(k * np.log(rate) - rate - log_factorial))
        return np.minimum(total, 1.0)[: np.searchsorted(total, 1 - 1e-15) + 1]

    return rates.map(steps)


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None,
                     temperature: float = 0.5) -> DataFrame:
    """Rate per source (``source``, ``rate``) that brings its share of characters to its weight.

    Without ``weights`` a source weighs its size to the power ``temperature``, which lifts
    small sources. Given weights need not add up to 1; a source that they leave out gets
    rate 0. The expected size of the mix is the size of the input. Rows without a source
    are a source of their own. A source without any text keeps its rows once on average.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).cast("double").alias("size"))
    if weights is None:
        weight = F.pow(F.coalesce("size", F.lit(0.0)), F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for source, w in weights.items():
            weight = F.when(F.col("source").eqNullSafe(source), F.lit(float(w))).otherwise(weight)
    weighed = sizes.withColumn("weight", weight)
    total = weighed.agg(F.sum("size").alias("_all"), F.sum("weight").alias("_weights"))
    share = F.col("weight") / F.nullif("_weights", F.lit(0.0))
    return weighed.join(F.broadcast(total)).select(
        "source", F.when(F.col("size") > 0, F.coalesce(share * F.col("_all") / F.col("size"), F.lit(0.0)))
        .otherwise(1.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None,
                temperature: float = 0.5, seed: int = 17, number: str | None = "copy") -> DataFrame:
    """Every document as often as drawn, in a global random order.

    Returns the columns of ``docs`` and each row's number among its copies, counted from 1, in
    the column ``number`` (which replaces one of that name; None: no such column). Documents are told apart
    by ``doc_id`` and text, so fully repeated rows draw the same number. Null texts take
    part with their source's rate; an empty table stays empty.
    """
    rates = repetition_rates(docs, weights, temperature).select(
        F.col("source").alias("_source"), poisson_steps("rate").alias("_steps"))
    few = rates.limit(BROADCAST_SOURCES + 1).collect()
    if len(few) <= BROADCAST_SOURCES:
        rates = F.broadcast(docs.sparkSession.createDataFrame(few, rates.schema))
    drawn = F.xxhash64(F.lit(seed), "doc_id", "text")
    position = F.shiftrightunsigned(drawn, 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("_steps", lambda step: step <= F.col("_position")))
    return (docs.withColumn("_position", position)
            .join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .withColumn("_place", F.xxhash64(F.lit(seed + 1), "doc_id", "_copy", "_position"))
            .repartition("_place").sortWithinPartitions("_place")
            .select(*[c for c in docs.columns if c != number], *([F.col("_copy").alias(number)] if number else [])))
