"""Tree Shapley values against brute-force enumeration of coalitions."""

import itertools
from math import factorial

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from vidpulse.operators import explain as EX


def test_tree_shapley_is_exact(spark, tmp_path):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 4))
    y = x[:, 0] * 2 + (x[:, 1] > 0) * x[:, 2] + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(i, *map(float, x[i]), float(y[i])) for i in range(300)],
                               "id long, a double, b double, c double, d double, y double")
    feats = ["a", "b", "c", "d"]
    vec = VectorAssembler(inputCols=feats, outputCol="features").transform(df)
    model = GBTRegressor(labelCol="y", maxIter=8, maxDepth=3, subsamplingRate=0.8, seed=1).fit(vec)
    path = str(tmp_path / "gbt")
    model.write().overwrite().save(path)
    paths = EX.leaf_paths(spark, path, model.treeWeights)
    rows, base = EX.attribute(df, "id", feats, paths)
    got = rows.toPandas().sort_values("id")
    pred = model.transform(vec).toPandas().sort_values("id")
    assert np.abs(got.prediction.values - pred.prediction.values).max() < 1e-9

    def value(row, coalition):
        total = 0.0
        for v, fs, _ in paths:
            p = 1.0
            for f, conds, r in fs:
                if f in coalition:
                    p *= float(all((row[f] <= t) if left else (row[f] > t) for t, left in conds))
                else:
                    p *= r
            total += v * p
        return total

    for i in (0, 7, 123):
        phi = np.zeros(4)
        for f in range(4):
            others = [g for g in range(4) if g != f]
            for k in range(4):
                for s in itertools.combinations(others, k):
                    w = factorial(k) * factorial(3 - k) / factorial(4)
                    phi[f] += w * (value(x[i], set(s) | {f}) - value(x[i], set(s)))
        assert np.allclose(phi, got[got.id == i].phi.iloc[0], atol=1e-12)
    assert abs(base - value(x[0], set())) < 1e-12
