"""Profiling operators: one wide aggregate per pass, long-form results.

Moments come from Spark's aggregates (population skewness and excess
kurtosis) and are bias-corrected here; medians and percentiles come from the
distributed exact quantile operator.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.operators.ordering import exact_quantiles_wide


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def corrected_skewness(g1: Column, n: Column, m2: Column) -> Column:
    """Bias-corrected sample skewness G1 from the population ratio g1."""
    return F.when((n > 2) & (m2 > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def corrected_kurtosis(g2: Column, n: Column, m2: Column) -> Column:
    """Bias-corrected excess kurtosis G2 from the population excess ratio g2."""
    return F.when((n > 3) & (m2 > 0), ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def _moment_aggs(c: str) -> list[Column]:
    x = F.col(c).cast("double")
    return [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"), nan_to_null(F.skewness(x)).alias(f"{c}__g1"),
            nan_to_null(F.kurtosis(x)).alias(f"{c}__g2"), F.var_pop(x).alias(f"{c}__m2")]


def describe(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = (),
             bias: bool = False) -> DataFrame:
    """Per column (and group): n, mean, interpolated median, sample std, min,
    max, skewness and excess kurtosis (bias-corrected unless ``bias``), and the
    coefficient of variation. Long form: one row per column."""
    groups = list(groups)
    wide = df.groupBy(*groups).agg(*[a for c in columns for a in _moment_aggs(c)])
    parts = []
    for c in columns:
        n = F.col(f"{c}__n")
        m2 = F.col(f"{c}__m2")
        g1, g2 = F.col(f"{c}__g1"), F.col(f"{c}__g2")
        std = F.col(f"{c}__std")
        mean = F.col(f"{c}__mean")
        skew = g1 if bias else corrected_skewness(g1, n, m2)
        kurt = g2 if bias else corrected_kurtosis(g2, n, m2)
        parts.append(F.struct(F.lit(c).alias("column"), n.alias("n"), mean.alias("mean"),
                              std.alias("std"), F.col(f"{c}__min").alias("min"),
                              F.col(f"{c}__max").alias("max"), skew.alias("skewness"),
                              kurt.alias("kurtosis"),
                              F.when(mean != 0, std / mean).alias("cv")))
    long = wide.select(*groups, F.explode(F.array(*parts)).alias("_s")).select(*groups, "_s.*")
    med = exact_quantiles_wide(df, columns, [0.5], groups).select(
        *groups, "column", F.col("value").alias("median"))
    out = long.join(med, [*groups, "column"], "left")
    return out.select(*groups, "column", "n", "mean", "median", "std", "min", "max",
                      "skewness", "kurtosis", "cv")


def percentile_table(df: DataFrame, columns: Sequence[str], percents: Sequence[int]) -> DataFrame:
    """Exact interpolated percentiles: (column, p in percent, value)."""
    q = exact_quantiles_wide(df, columns, [p / 100.0 for p in percents])
    return q.select("column", F.round(F.col("p") * 100).cast("int").alias("p"), "value")


def approx_percentile_table(df: DataFrame, columns: Sequence[str], percents: Sequence[int],
                            accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles with rank error at most n/accuracy, from a
    mergeable sketch of bounded size: (column, p, n, value)."""
    probs = F.array(*[F.lit(p / 100.0) for p in percents])
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.percentile_approx(x, probs, accuracy).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    parts = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"),
                      F.arrays_zip(F.array(*[F.lit(p) for p in percents]).alias("p"),
                                   F.col(f"{c}__q").alias("value")).alias("z"))
             for c in columns]
    long = wide.select(F.explode(F.array(*parts)).alias("s")).select("s.column", "s.n", F.explode("s.z").alias("z"))
    return long.select("column", F.col("z.p").cast("int").alias("p"), "n", F.col("z.value").alias("value"))


def iqr_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Box-plot fences per column and the count and share of values strictly outside."""
    q = exact_quantiles_wide(df, columns, [0.25, 0.75])
    fences = (q.groupBy("column").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
        F.max("n").alias("n"))
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower", F.col("q1") - k * F.col("iqr"))
        .withColumn("upper", F.col("q3") + k * F.col("iqr")))
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"))
                                for c in columns]))
    long = df.select(stack.alias("s")).select("s.column", "s.x").filter(F.col("x").isNotNull())
    # fences hold one row per profiled column, a fixed small table
    flagged = long.join(F.broadcast(fences.select("column", "lower", "upper")), "column")
    outs = flagged.groupBy("column").agg(
        F.count_if((F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper"))).alias("outliers"))
    return (fences.join(outs, "column", "left")
            .select("column", "q1", "q3", "iqr", "lower", "upper",
                    F.coalesce("outliers", F.lit(0)).alias("outliers"),
                    (F.lit(100.0) * F.coalesce("outliers", F.lit(0)) / F.col("n")).alias("pct")))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of non-null values; the last bin is closed; empty
    bins included: (bin, lower, upper, count)."""
    x = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    w = (hi - lo) / bins
    b = F.when(w == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - lo) / w) + 1, F.lit(bins))).cast("int")
    counts = x.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * w).alias("lower"), (lo + F.col("bin") * w).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth s*n^(-1/5) on an even
    grid from min to max: (point, x, density).

    Values are first collapsed to (value, count), then each distinct value
    contributes to every grid point through ``explode`` of the grid indices;
    partial sums per grid point merge on the map side.
    """
    x = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    st = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"),
               F.stddev_samp("x").alias("s"))
    lo, hi, n, s = (st.select(c).scalar() for c in ("lo", "hi", "n", "s"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / (points - 1)
    distinct = x.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    spread = distinct.select("x", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    g = lo + F.col("point") * step
    z = (g - F.col("x")) / h
    kern = F.col("c") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = spread.groupBy("point").agg(F.sum(kern).alias("_k"))
    return dens.select(F.col("point").cast("int").alias("point"), g.alias("x"),
                       (F.col("_k") / (n * h)).alias("density"))


def normality_test(df: DataFrame, col: str) -> DataFrame:
    """D'Agostino-Pearson omnibus test from population moments:
    (n, skewness_z, kurtosis_z, k2, p_value, normal)."""
    x = F.col(col).cast("double")
    m = df.filter(x.isNotNull()).agg(F.count(x).alias("n"), F.skewness(x).alias("b1"),
                                     F.kurtosis(x).alias("ex"))
    n = F.col("n").cast("double")
    b1, b2 = F.col("b1"), F.col("ex") + 3
    y = b1 * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(F.log(F.sqrt(w2)))
    alpha = F.sqrt(2 / (w2 - 1))
    ya = y / alpha
    z1 = delta * F.log(ya + F.sqrt(ya * ya + 1))
    e = 3 * (n - 1) / (n + 1)
    var = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    xk = (b2 - e) / F.sqrt(var)
    sb1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sb1 * (2 / sb1 + F.sqrt(1 + 4 / (sb1 * sb1)))
    term1 = 1 - 2 / (9 * a)
    denom = 1 + xk * F.sqrt(2 / (a - 4))
    ratio = (1 - 2 / a) / denom
    term2 = F.signum(ratio) * F.pow(F.abs(ratio), F.lit(1.0 / 3.0))
    z2 = (term1 - term2) / F.sqrt(2 / (9 * a))
    out = m.select(F.col("n"), z1.alias("skewness_z"), z2.alias("kurtosis_z"))
    out = out.withColumn("k2", F.col("skewness_z") ** 2 + F.col("kurtosis_z") ** 2)
    out = out.withColumn("p_value", F.exp(-F.col("k2") / 2))
    return out.withColumn("normal", F.col("p_value") > 0.05)


def class_shares(df: DataFrame, col: str) -> DataFrame:
    """Count and percentage of rows per class value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select(col, "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark SQL type name, null count and null share (blank text is not null)."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    parts = [F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("dtype"),
                      F.col(c).alias("null_count")) for c in df.columns]
    return wide.select("__rows", F.explode(F.array(*parts)).alias("s")).select(
        "s.column", "s.dtype", "s.null_count",
        (F.lit(100.0) * F.col("s.null_count") / F.col("__rows")).alias("null_pct"))


def grouped_histogram(df: DataFrame, col: str, by: Sequence[str], bins: int = 50, log: bool = False) -> DataFrame:
    """Equal-width histogram per group, of raw or log1p values, each group
    with its own bounds and every bin listed: (groups..., bin, lower, upper, count)."""
    by = list(by)
    x = F.log1p(F.col(col).cast("double")) if log else F.col(col).cast("double")
    vals = df.select(*by, x.alias("_x")).filter(F.col("_x").isNotNull())
    bounds = vals.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi")) \
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    b = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins))).cast("int")
    counts = vals.join(bounds, by).select(*by, b.alias("bin")).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, [*by, "bin"], "left")
            .select(*by, "bin", (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
