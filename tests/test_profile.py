"""Profiling operators against direct numpy computations."""

import math

import numpy as np
from pyspark.sql import functions as F

from vidpulse.operators import profile as P


def _column(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "x double")


def _omnibus(x):
    n = len(x)
    d = x - x.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    b1, b2 = m3 / m2 ** 1.5, m4 / m2 ** 2
    y = b1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    z1 = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xk = (b2 - e) / math.sqrt(var)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    denom = 1 + xk * math.sqrt(2 / (a - 4.0))
    term2 = math.copysign(((1 - 2.0 / a) / abs(denom)) ** (1 / 3.0), denom)
    z2 = (1 - 2 / (9.0 * a) - term2) / math.sqrt(2 / (9.0 * a))
    return z1, z2


def test_normality_test(spark):
    x = np.random.default_rng(5).gamma(2.0, size=500)
    r = P.normality_test(_column(spark, x), "x").first()
    z1, z2 = _omnibus(x)
    assert math.isclose(r.skewness_z, z1, rel_tol=1e-9) and math.isclose(r.kurtosis_z, z2, rel_tol=1e-9)
    assert math.isclose(r.p_value, math.exp(-(z1 * z1 + z2 * z2) / 2), rel_tol=1e-9)
    assert r.normal is False


def test_kernel_density_and_histogram(spark):
    x = np.random.default_rng(6).normal(size=300).round(2)
    df = _column(spark, x)
    got = P.kernel_density(df, "x", 50).orderBy("point").toPandas()
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 50)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert np.allclose(got.density.values, want, rtol=1e-9)
    hist = P.histogram(df, "x", 10).orderBy("bin").toPandas()
    assert hist["count"].sum() == len(x) and len(hist) == 10
    counts, _ = np.histogram(x, bins=10)
    assert np.array_equal(hist["count"].values, counts)


def test_describe_small_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), (10.0, 5.0), (None, None)], "a double, c double")
    d = {r.column: r for r in P.describe(df, ["a", "c"]).collect()}
    assert d["a"].n == 4 and d["a"].median == 3.0
    x = np.array([1.0, 2.0, 4.0, 10.0])
    n = len(x)
    g1 = ((x - x.mean()) ** 3).mean() / x.var() ** 1.5
    assert math.isclose(d["a"].skewness, g1 * math.sqrt(n * (n - 1)) / (n - 2), rel_tol=1e-9)
    assert d["c"].skewness is None and d["c"].kurtosis is None and d["c"].std == 0.0
    shares = P.class_shares(df.withColumn("k", F.col("a") > 3), "k").collect()
    assert sum(r.pct for r in shares) == 100.0


def test_grouped_histogram(spark):
    rng = np.random.default_rng(8)
    rows = [("a", float(v)) for v in rng.exponential(size=200)] + [("b", float(v)) for v in rng.exponential(size=50)]
    df = spark.createDataFrame(rows + [("b", None)], "g string, x double")
    got = P.grouped_histogram(df, "x", ["g"], 8, log=True).toPandas()
    for g in ("a", "b"):
        vals = np.log1p([v for k, v in rows if k == g])
        counts, _ = np.histogram(vals, bins=8)
        assert np.array_equal(got[got.g == g].sort_values("bin")["count"].values, counts)
