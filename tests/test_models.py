"""Linear algebra on Gram aggregates against numpy, and model persistence."""

import numpy as np
from pyspark.sql import functions as F
from vidpulse.operators import selection as SEL


def _data(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.1, size=n)
    rows = [(f"r{i}", *map(float, x[i]), float(y[i])) for i in range(n)]
    return x, y, spark.createDataFrame(rows, "id string, a double, b double, c double, y double")


def test_vif_and_pca_match_numpy(spark):
    x, _, df = _data(spark)
    res = SEL.vif(df, ["a", "b", "c"])
    g = x.T @ x
    inv = np.linalg.inv(g)
    assert np.allclose([r["vif"] for r in res], np.diag(g) * np.diag(inv), rtol=1e-9)
    cov = SEL.covariance_matrix(df, {c: F.col(c) for c in "abc"})
    assert np.allclose(cov, np.cov(x.T, ddof=0), atol=1e-12)
    vals, _ = SEL.principal_components(cov)
    assert np.allclose(vals, sorted(np.linalg.eigvalsh(cov))[::-1], atol=1e-12)


def test_correlations_handle_constant_and_nulls(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0, None), (2.0, 4.1, 5.0, 1.0), (3.0, 5.9, 5.0, 2.0),
                                (4.0, 8.0, 5.0, None)], "x double, t double, k double, z double")
    res = {r["feature"]: r for r in SEL.target_correlations(df, ["x", "k", "z"], "t")}
    assert res["k"]["r"] is None
    assert res["z"]["r"] is None and res["z"]["n"] == 2
    assert abs(res["x"]["r"] - np.corrcoef([1, 2, 3, 4], [2, 4.1, 5.9, 8])[0, 1]) < 1e-12


def test_leakage_flags(spark):
    df = spark.createDataFrame([(float(d), float(np.log1p(d)), float(d) * 2 + 1, float(d % 3))
                                for d in range(50)], "d double, t double, lin double, other double")
    df = df.withColumn("copy", F.col("t"))
    flags = {r["feature"]: r["reason"] for r in SEL.detect_leakage(df, "t", ["d", "lin", "other", "copy"])}
    assert flags["copy"] == "equal" and flags["d"] == "log_related"
    assert "other" not in flags
