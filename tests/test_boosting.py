"""Boosted trees against those of Spark ML, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor

from tripstats.operators import boosting

FEATURES = ["hour", "place", "one"]


@pytest.fixture(scope="module")
def rows(spark):
    made = random.Random(5)
    values = []
    for _ in range(3000):
        hour, place = made.randrange(24), made.randrange(50)
        minutes = 10 + hour * (place % 7) / 5 + made.gauss(0, 3)
        values.append((float(hour), float(place), 1.0, minutes, 1.0 if minutes > 20 + made.gauss(0, 4) else -1.0))
    return spark.createDataFrame(values, "hour double, place double, one double, minutes double, late double")


@pytest.mark.parametrize("label,loss", [("minutes", boosting.absolute_loss), ("late", boosting.logistic_loss)])
def test_trees_equal_those_of_spark_ml(rows, label, loss):
    model = boosting.fit_boosted_trees(rows, FEATURES, label, loss, n_trees=4, depth=3)
    got = np.array([r.prediction for r in model.predict(rows).orderBy("minutes").collect()])
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    same = {"featuresCol": "features", "maxIter": 4, "maxDepth": 3, "maxBins": 64}
    if label == "minutes":
        scored = GBTRegressor(labelCol=label, lossType="absolute", **same).fit(vectors).transform(vectors)
        found = scored.select("minutes", "prediction")
    else:
        signs = vectors.selectExpr("features", "minutes", "(late + 1) / 2 AS label")
        scored = GBTClassifier(labelCol="label", **same).fit(signs).transform(signs)
        found = scored.select("minutes", vector_to_array("rawPrediction")[1].alias("prediction"))
    want = np.array([r.prediction for r in found.orderBy("minutes").collect()])
    assert np.abs(got - want).max() < 1e-4


def test_training_keeps_few_bytes_of_each_row(rows):
    binning = boosting.Binning(boosting.bin_bounds(rows, FEATURES, 64))
    blocks = boosting._blocks(rows, FEATURES, "minutes", binning).collect()
    assert sum(len(labels) for _, labels, _ in blocks) == 3000
    assert sum(part.nbytes for block in blocks for part in block) <= 16 * 3000


def test_many_valued_features_are_cut_at_quantiles(spark):
    bounds, = boosting.bin_bounds(spark.range(10_000).selectExpr("double(id) AS x"), ["x"], 64)
    assert len(bounds) == 63
    assert np.abs(bounds - np.arange(1, 64) * 10_000 / 64).max() <= 5


def test_frequent_values_leave_their_bins_to_others():
    values = np.sort(np.r_[np.zeros(500), np.arange(1, 501)])
    assert len(boosting.even_bounds(values, 64)) == 63
