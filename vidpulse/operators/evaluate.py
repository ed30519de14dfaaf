"""Evaluation of saved predictions: one grouped aggregate per report.

``pred`` tables carry ``model, split, video_id, actual_log, predicted_log``.
Error is actual - predicted on the log scale; the raw scale is exp(x) - 1.
Groups such as a model hold a third of all rows, so per-group orderings use
the global range sort of ``vidpulse.operators.ordering`` instead of a window
over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.features import size_band
from vidpulse.functions.stats import norm_ppf
from vidpulse.operators.ordering import exact_quantiles, first_n_per_key, position_within
from vidpulse.operators.profile import describe


def with_errors(pred: DataFrame) -> DataFrame:
    return (pred.withColumn("error", F.col("actual_log") - F.col("predicted_log"))
            .withColumn("a", F.exp("actual_log") - 1)
            .withColumn("p", F.exp("predicted_log") - 1))


def _r2(mse: Column, var: Column) -> Column:
    return F.when(var != 0, 1 - mse / var)


def regression_metrics(pred: DataFrame, by: Sequence[str] = ("model", "split")) -> DataFrame:
    """n, MSE, RMSE, MAE and R^2 on log and raw scales, MAPE over non-zero
    actuals and the count of zero actuals, per group."""
    e = with_errors(pred)
    err, raw = F.col("error"), F.col("a") - F.col("p")
    agg = e.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse_log"), F.avg(F.abs(err)).alias("mae_log"),
        F.var_pop("actual_log").alias("_var_log"),
        F.avg(raw * raw).alias("_mse_raw"), F.avg(F.abs(raw)).alias("mae_raw"),
        F.var_pop("a").alias("_var_raw"),
        F.avg(F.when(F.col("a") != 0, 100 * F.abs(raw) / F.abs(F.col("a")))).alias("mape_raw"),
        F.count_if(F.col("a") == 0).alias("zero_actuals"))
    return agg.select(*by, "n", "mse_log", F.sqrt("mse_log").alias("rmse_log"), "mae_log",
                      _r2(F.col("mse_log"), F.col("_var_log")).alias("r2_log"),
                      F.sqrt("_mse_raw").alias("rmse_raw"), "mae_raw",
                      _r2(F.col("_mse_raw"), F.col("_var_raw")).alias("r2_raw"),
                      "mape_raw", "zero_actuals")


def overfit_report(metrics: DataFrame) -> DataFrame:
    """Train minus validation R^2 per model with a verdict."""
    wide = metrics.groupBy("model").agg(
        F.max(F.when(F.col("split") == "train", F.col("r2_log"))).alias("train_r2"),
        F.max(F.when(F.col("split") == "validation", F.col("r2_log"))).alias("validation_r2"),
        F.count_if(F.col("split") == "train").alias("_t"),
        F.count_if(F.col("split") == "validation").alias("_v"))
    gap = F.col("train_r2") - F.col("validation_r2")
    return (wide.filter((F.col("_t") > 0) & (F.col("_v") > 0))
            .select("model", "train_r2", "validation_r2", gap.alias("gap"),
                    F.when(F.col("train_r2") != 0, 100 * gap / F.abs("train_r2")).alias("gap_pct"),
                    F.when(gap < 0.05, "minimal").when(gap < 0.10, "slight").when(gap.isNotNull(), "significant")
                    .alias("verdict")))


def error_profile(pred: DataFrame, by: Sequence[str] = ("model", "split")) -> DataFrame:
    """Distribution of errors and absolute errors per group."""
    e = with_errors(pred).withColumn("abs_error", F.abs("error"))
    d = describe(e, ["error", "abs_error"], by)
    err = d.filter(F.col("column") == "error").drop("column", "n", "cv")
    ab = d.filter(F.col("column") == "abs_error").select(
        *by, F.col("mean").alias("mean_abs"), F.col("median").alias("median_abs"))
    return err.join(ab, list(by)).select(*by, "mean", "median", "std", "min", "max", "skewness",
                                         "kurtosis", "mean_abs", "median_abs")


def within_tolerance(pred: DataFrame, thresholds: Sequence[int] = (500, 1000, 5000),
                     by: Sequence[str] = ("model", "split")) -> DataFrame:
    """Rows with raw absolute error at most t, per group and threshold."""
    e = with_errors(pred).withColumn("_ae", F.abs(F.col("a") - F.col("p")))
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col("_ae") <= t).alias(f"_w{t}") for t in thresholds]
    wide = e.groupBy(*by).agg(*aggs)
    parts = [F.struct(F.lit(t).cast("bigint").alias("t"), F.col(f"_w{t}").alias("n_within")) for t in thresholds]
    long = wide.select(*by, "_rows", F.explode(F.array(*parts)).alias("s"))
    return long.select(*by, "s.t", "s.n_within", (100.0 * F.col("s.n_within") / F.col("_rows")).alias("pct"))


def metrics_by_band(pred: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Per size band of the raw actual: n, MAE, median absolute error, mean
    percentage error capped at 200, R^2 (0 for a constant band) and squared
    correlation (null for a constant side)."""
    e = with_errors(pred).withColumn("band", size_band(F.col("a"))).withColumn(
        "_ae", F.abs(F.col("a") - F.col("p")))
    keys = [*by, "band"]
    raw = F.col("a") - F.col("p")
    agg = e.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_ae").alias("mae"),
        F.avg(F.when(F.col("a") > 0, F.least(F.lit(200.0), 100 * F.col("_ae") / F.col("a")))).alias("mean_pct_error"),
        F.sum(raw * raw).alias("_ss_res"), F.var_pop("a").alias("_va"), F.var_pop("p").alias("_vp"),
        F.covar_pop("a", "p").alias("_cov"))
    med = exact_quantiles(e, keys, "_ae", [0.5]).select(*keys, F.col("value").alias("median_ae"))
    ss_tot = F.col("_va") * F.col("n")
    return agg.join(med, keys).select(
        *keys, "n", "mae", "median_ae", "mean_pct_error",
        F.when(ss_tot != 0, 1 - F.col("_ss_res") / ss_tot).otherwise(0.0).alias("r2"),
        F.when((F.col("_va") > 0) & (F.col("_vp") > 0),
               F.col("_cov") * F.col("_cov") / (F.col("_va") * F.col("_vp"))).alias("corr_sq"))


def tail_metrics(pred: DataFrame, pct: float = 10, by: Sequence[str] = ("model", "split")) -> DataFrame:
    """Log-scale RMSE, MAE, R^2 and mean residual on the lowest and highest
    floor(n * pct / 100) rows by actual value, per group."""
    ranked = position_within(with_errors(pred), list(by), ["actual_log", "video_id"], "_pos")
    k = F.floor(F.col("_vp_n") * pct / 100)
    tail = F.when(F.col("_pos") <= k, "low").when(F.col("_pos") > F.col("_vp_n") - k, "high")
    t = ranked.withColumn("tail", tail).filter(F.col("tail").isNotNull())
    err = F.col("error")
    agg = t.groupBy(*by, "tail").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("_mse"), F.avg(F.abs(err)).alias("mae"),
        F.var_pop("actual_log").alias("_var"), F.avg(err).alias("mean_residual"))
    return agg.select(*by, "tail", "n", F.sqrt("_mse").alias("rmse"), "mae",
                      _r2(F.col("_mse"), F.col("_var")).alias("r2"), "mean_residual")


def calibration_line(pred: DataFrame, by: Sequence[str] = ("model", "split")) -> DataFrame:
    """Least-squares line predicted = intercept + slope * actual per group."""
    agg = pred.groupBy(*by).agg(F.covar_pop("predicted_log", "actual_log").alias("_c"),
                                F.var_pop("actual_log").alias("_v"),
                                F.avg("actual_log").alias("_mx"), F.avg("predicted_log").alias("_my"))
    slope = F.when(F.col("_v") > 0, F.col("_c") / F.col("_v"))
    return agg.select(*by, slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def compare_models(pred: DataFrame) -> DataFrame:
    """Per model: log and raw RMSE and R^2, ranked by log RMSE (ties share the smaller rank)."""
    m = regression_metrics(pred, ["model"]).select("model", "rmse_log", "r2_log", "rmse_raw", "r2_raw")
    # one row per model: a window over the whole small result is fine
    return m.withColumn("rank", F.rank().over(Window.orderBy("rmse_log")).cast("int"))


def rolling_error_std(pred: DataFrame, width: int = 300, by: Sequence[str] = ("model",),
                      block: int = 65536) -> DataFrame:
    """Centred rolling sample std of errors ordered by prediction.

    Window of ``width`` rows at positions i - width/2 .. i + width/2 - 1.
    Positions come from the global sort; rows are cut into blocks of
    ``block`` positions and each block also receives the neighbouring rows its
    edge windows need, so every window is computed inside one block task.
    Positions whose window is incomplete take the mean of the complete
    windows; all are null when the group has fewer than ``width`` rows.
    """
    before, after = width // 2, width - width // 2 - 1
    if block < width:
        block = width
    e = with_errors(pred)
    ranked = position_within(e, list(by), ["predicted_log", "video_id"], "position")
    b = F.floor((F.col("position") - 1) / block).cast("bigint")
    off = (F.col("position") - 1) - b * block
    targets = F.array_compact(F.array(
        b, F.when(off < after, b - 1), F.when(off >= block - before, b + 1)))
    spread = ranked.withColumn("_own", b).withColumn("_blk", F.explode(targets))
    w = Window.partitionBy(*by, "_blk").orderBy("position").rowsBetween(-before, after)
    stats = (spread.withColumn("_s", F.stddev_samp("error").over(w))
             .filter(F.col("_blk") == F.col("_own")))
    complete = (F.col("position") - before >= 1) & (F.col("position") + after <= F.col("_vp_n"))
    stats = stats.withColumn("_s", F.when(complete, F.col("_s")))
    fill = stats.groupBy(*by).agg(F.avg("_s").alias("_fill"))
    out = stats.join(fill, list(by)).select(
        *by, "position", "video_id", "predicted_log",
        F.when(F.col("_vp_n") >= width, F.coalesce("_s", "_fill")).alias("rolling_std"))
    return out


def error_ecdf(pred: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Absolute errors in ascending order with cumulative percentage 100 i / n."""
    e = with_errors(pred).withColumn("abs_error", F.abs("error"))
    r = position_within(e, list(by), ["abs_error", "video_id"], "rank")
    return r.select(*by, "rank", "video_id", "abs_error", (100.0 * F.col("rank") / F.col("_vp_n")).alias("cum_pct"))


def qq_points(pred: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Sorted errors against standard normal quantiles at Filliben positions."""
    r = position_within(with_errors(pred), list(by), ["error", "video_id"], "rank")
    n, i = F.col("_vp_n").cast("double"), F.col("rank").cast("double")
    mn = F.pow(F.lit(0.5), 1 / n)
    m = F.when(i == n, mn).when(i == 1, 1 - mn).otherwise((i - 0.3175) / (n + 0.365))
    return r.select(*by, "rank", norm_ppf(m).alias("theoretical"), F.col("error").alias("sample"))


def quantile_bins(df: DataFrame, col: str, q: int = 10) -> DataFrame:
    """Bin of each value among the distinct interpolated q-quantile edges:
    right-closed intervals, the first also holding its lower edge."""
    edges = exact_quantiles(df, [], col, [i / q for i in range(q + 1)])
    # at most q + 1 edges reach the driver
    values = sorted({r["value"] for r in edges.select("value").collect()})
    inner = F.array(*[F.lit(float(v)) for v in values[1:-1]]) if len(values) > 2 else \
        F.array().cast("array<double>")
    return df.withColumn("bin", F.size(F.filter(inner, lambda e: e < F.col(col))).cast("int"))


def top_errors(pred: DataFrame, k: int = 20, by: str = "model") -> DataFrame:
    """The k largest absolute errors per group, ties by video_id."""
    e = with_errors(pred).withColumn("abs_error", F.abs("error"))
    top = first_n_per_key(e, by, [F.col("abs_error").desc(), F.col("video_id")], k)
    return top.select(by, F.col("rank").cast("int").alias("rank"), "video_id", "actual_log",
                      "predicted_log", "abs_error")


def confusion_counts(pred: DataFrame, classes: int = 5) -> DataFrame:
    """Rows per (actual_class, predicted_class) with all cells, empty ones 0."""
    counts = pred.groupBy("actual_class", "predicted_class").agg(F.count(F.lit(1)).alias("count"))
    grid = pred.sparkSession.range(classes * classes).select(
        (F.col("id") / classes).cast("int").alias("actual_class"),
        F.pmod(F.col("id"), F.lit(classes)).cast("int").alias("predicted_class"))
    return grid.join(counts, ["actual_class", "predicted_class"], "left").select(
        "actual_class", "predicted_class", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def classification_report(pred: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    weighted averages. Built from the small confusion table."""
    cells = pred.groupBy("actual_class", "predicted_class").agg(F.count(F.lit(1)).alias("c"))
    actual = cells.groupBy(F.col("actual_class").alias("k")).agg(F.sum("c").alias("support"))
    predicted = cells.groupBy(F.col("predicted_class").alias("k")).agg(F.sum("c").alias("pred_n"))
    correct = cells.filter(F.col("actual_class") == F.col("predicted_class")).select(
        F.col("actual_class").alias("k"), F.col("c").alias("tp"))
    per = (actual.join(predicted, "k", "full").join(correct, "k", "left")
           .select("k", F.coalesce("support", F.lit(0)).alias("support"),
                   F.coalesce("pred_n", F.lit(0)).alias("pred_n"), F.coalesce("tp", F.lit(0)).alias("tp")))
    prec = F.when(F.col("pred_n") > 0, F.col("tp") / F.col("pred_n")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.withColumn("precision", prec).withColumn("recall", rec).withColumn(
        "f1", F.when((F.col("precision") + F.col("recall")) > 0,
                     2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
        .otherwise(0.0))
    classes = per.select(F.col("k").cast("string").alias("label"), "precision", "recall", "f1",
                         F.col("support").cast("bigint").alias("support"))
    tot = per.agg(F.sum("support").alias("rows"), F.sum("tp").alias("tp"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  F.sum(F.col("precision") * F.col("support")).alias("wp"),
                  F.sum(F.col("recall") * F.col("support")).alias("wr"),
                  F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.col("tp") / F.col("rows")
    summary = tot.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("rows").cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("rows").cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), (F.col("wp") / F.col("rows")).alias("precision"),
                 (F.col("wr") / F.col("rows")).alias("recall"), (F.col("wf") / F.col("rows")).alias("f1"),
                 F.col("rows").cast("bigint").alias("support")))).alias("s")).select("s.*")
    return classes.unionByName(summary.toDF("label", "precision", "recall", "f1", "support"))
