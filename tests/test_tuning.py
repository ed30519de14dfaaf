"""Seeded setting draws and cross-validated search."""

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from vidpulse.operators.tuning import cross_validated_search, sample_settings


def test_sample_settings_is_seeded_and_distinct():
    space = {"depth": [3, 4, 5, 6, 7, 8], "rate": [0.01, 0.05, 0.1, 0.2], "rounds": [100, 200, 300]}
    a, b = sample_settings(space, 20, 42), sample_settings(space, 20, 42)
    assert a == b and len({tuple(s.items()) for s in a}) == 20
    assert sample_settings(space, 20, 7) != a
    assert len(sample_settings({"x": [1, 2]}, 5)) == 2


def test_cross_validated_search_picks_weak_penalty(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 2))
    y = x @ np.array([3.0, -2.0]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(i % 4, float(a), float(b), float(t)) for i, ((a, b), t) in enumerate(zip(x, y))],
                               "fold int, a double, b double, y double")
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    settings = [{"reg": 10.0}, {"reg": 0.0}, {"reg": 1.0}]
    rows, best, model = cross_validated_search(
        data, LinearRegression(labelCol="y"), lambda s: {"regParam": s["reg"]}, settings, "y", "fold", 2)
    assert best == {"reg": 0.0} and [r["best"] for r in rows] == [False, True, False]
    assert rows[1]["cv_rmse"] < 0.2 < rows[0]["cv_rmse"]
    assert abs(model.coefficients[0] - 3.0) < 0.05
    assert data.select(F.count("*")).first()[0] == 200
