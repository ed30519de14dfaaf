"""Evaluation jobs over the saved outputs of earlier model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import evaluate as EV
from vidpulse.sources.tables import load_table


def _pred(spark: SparkSession, root: str, test_only: bool = False) -> DataFrame:
    p = load_table(spark, root, "predictions").select(
        "video_id", "model", "split", "actual_log", "predicted_log")
    return p.filter(F.col("split") == "test") if test_only else p


_E = """e AS (SELECT *, actual_log - predicted_log AS error, exp(actual_log) - 1 AS a,
                exp(predicted_log) - 1 AS p FROM predictions)"""
_ET = """e AS (SELECT *, actual_log - predicted_log AS error, exp(actual_log) - 1 AS a,
                exp(predicted_log) - 1 AS p FROM predictions WHERE split = 'test')"""

_METRICS = """count(*) AS n, avg(error * error) AS mse_log, sqrt(avg(error * error)) AS rmse_log,
  avg(abs(error)) AS mae_log,
  CASE WHEN var_pop(actual_log) <> 0 THEN 1 - avg(error * error) / var_pop(actual_log) END AS r2_log,
  sqrt(avg((a - p) * (a - p))) AS rmse_raw, avg(abs(a - p)) AS mae_raw,
  CASE WHEN var_pop(a) <> 0 THEN 1 - avg((a - p) * (a - p)) / var_pop(a) END AS r2_raw,
  avg(100 * abs(a - p) / abs(a)) FILTER (WHERE a <> 0) AS mape_raw,
  count(*) FILTER (WHERE a = 0) AS zero_actuals"""


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics of each saved model per split, log and raw scales."""
    return EV.regression_metrics(_pred(spark, root))


REGRESSION_METRICS_SQL = f"WITH {_E} SELECT model, split, {_METRICS} FROM e GROUP BY model, split"


def overfit_report(spark: SparkSession, root: str) -> DataFrame:
    """Train minus validation R^2 per model with a verdict."""
    return EV.overfit_report(EV.regression_metrics(_pred(spark, root)))


OVERFIT_REPORT_SQL = f"""WITH {_E},
m AS (SELECT model, split, {_METRICS} FROM e GROUP BY model, split),
w AS (SELECT t.model, t.r2_log AS train_r2, v.r2_log AS validation_r2
      FROM m t JOIN m v ON t.model = v.model AND t.split = 'train' AND v.split = 'validation')
SELECT model, train_r2, validation_r2, train_r2 - validation_r2 AS gap,
  CASE WHEN train_r2 <> 0 THEN 100 * (train_r2 - validation_r2) / abs(train_r2) END AS gap_pct,
  CASE WHEN train_r2 - validation_r2 < 0.05 THEN 'minimal' WHEN train_r2 - validation_r2 < 0.10 THEN 'slight'
       ELSE 'significant' END AS verdict
FROM w"""


def error_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of errors per model and split."""
    return EV.error_profile(_pred(spark, root))


ERROR_PROFILE_SQL = f"""WITH {_E}
SELECT model, split, avg(error) AS mean, quantile_cont(error, 0.5) AS median, stddev_samp(error) AS std,
  min(error) AS min, max(error) AS max,
  CASE WHEN var_pop(error) > 0 THEN skewness(error) END AS skewness,
  CASE WHEN var_pop(error) > 0 THEN kurtosis(error) END AS kurtosis,
  avg(abs(error)) AS mean_abs, quantile_cont(abs(error), 0.5) AS median_abs
FROM e GROUP BY model, split"""


def within_tolerance(spark: SparkSession, root: str) -> DataFrame:
    """Share of predictions within 500, 1000 and 5000 dislikes."""
    return EV.within_tolerance(_pred(spark, root))


WITHIN_TOLERANCE_SQL = f"""WITH {_E}, t AS (SELECT unnest([500, 1000, 5000])::BIGINT AS t)
SELECT model, split, t, count(*) FILTER (WHERE abs(a - p) <= t) AS n_within,
  100.0 * count(*) FILTER (WHERE abs(a - p) <= t) / count(*) AS pct
FROM e CROSS JOIN t GROUP BY model, split, t"""


def metrics_by_size_band(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics per model on test rows by size band of actual dislikes."""
    return EV.metrics_by_band(_pred(spark, root, test_only=True))


METRICS_BY_SIZE_BAND_SQL = f"""WITH {_ET},
b AS (SELECT *, CASE WHEN a < 100 THEN '<100' WHEN a < 500 THEN '100-500' WHEN a < 2500 THEN '500-2500'
                     WHEN a < 10000 THEN '2500-10000' ELSE '>=10000' END AS band FROM e)
SELECT model, band, count(*) AS n, avg(abs(a - p)) AS mae, quantile_cont(abs(a - p), 0.5) AS median_ae,
  avg(least(200.0, 100 * abs(a - p) / a)) FILTER (WHERE a > 0) AS mean_pct_error,
  CASE WHEN var_pop(a) * count(*) <> 0 THEN 1 - sum((a - p) * (a - p)) / (var_pop(a) * count(*)) ELSE 0.0 END
    AS r2,
  CASE WHEN var_pop(a) > 0 AND var_pop(p) > 0 THEN pow(covar_pop(a, p), 2) / (var_pop(a) * var_pop(p)) END
    AS corr_sq
FROM b GROUP BY model, band"""


def tail_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics on the lowest and highest 10% of actual values per model and split."""
    return EV.tail_metrics(_pred(spark, root))


TAIL_METRICS_SQL = f"""WITH {_E},
r AS (SELECT *, row_number() OVER (PARTITION BY model, split ORDER BY actual_log, video_id) AS pos,
             count(*) OVER (PARTITION BY model, split) AS cnt FROM e),
t AS (SELECT *, CASE WHEN pos <= floor(cnt * 10 / 100) THEN 'low'
                     WHEN pos > cnt - floor(cnt * 10 / 100) THEN 'high' END AS tail FROM r)
SELECT model, split, tail, count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
  CASE WHEN var_pop(actual_log) <> 0 THEN 1 - avg(error * error) / var_pop(actual_log) END AS r2,
  avg(error) AS mean_residual
FROM t WHERE tail IS NOT NULL GROUP BY model, split, tail"""


def calibration_line(spark: SparkSession, root: str) -> DataFrame:
    """Slope and intercept of predicted on actual log values per model and split."""
    return EV.calibration_line(_pred(spark, root))


CALIBRATION_LINE_SQL = """
SELECT model, split,
  CASE WHEN var_pop(actual_log) > 0 THEN covar_pop(predicted_log, actual_log) / var_pop(actual_log) END AS slope,
  CASE WHEN var_pop(actual_log) > 0 THEN avg(predicted_log)
    - covar_pop(predicted_log, actual_log) / var_pop(actual_log) * avg(actual_log) END AS intercept
FROM predictions GROUP BY model, split"""


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Saved models compared on test rows and ranked by log RMSE."""
    return EV.compare_models(_pred(spark, root, test_only=True))


COMPARE_MODELS_SQL = f"""WITH {_ET}, m AS (SELECT model, {_METRICS} FROM e GROUP BY model)
SELECT model, rmse_log, r2_log, rmse_raw, r2_raw, CAST(rank() OVER (ORDER BY rmse_log) AS INTEGER) AS rank
FROM m"""


def rolling_error_std(spark: SparkSession, root: str, width: int = 300) -> DataFrame:
    """Centred rolling std of test errors ordered by prediction, per model."""
    return EV.rolling_error_std(_pred(spark, root, test_only=True), width)


ROLLING_ERROR_STD_SQL = f"""WITH {_ET},
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY predicted_log, video_id) AS position,
             count(*) OVER (PARTITION BY model) AS cnt FROM e),
s AS (SELECT *, CASE WHEN position - 150 >= 1 AND position + 149 <= cnt THEN
        stddev_samp(error) OVER (PARTITION BY model ORDER BY position ROWS BETWEEN 150 PRECEDING AND 149 FOLLOWING)
      END AS sd FROM r),
f AS (SELECT model, avg(sd) AS fill FROM s GROUP BY model)
SELECT model, position, video_id, predicted_log, CASE WHEN cnt >= 300 THEN coalesce(sd, fill) END AS rolling_std
FROM s JOIN f USING (model)"""


def error_ecdf(spark: SparkSession, root: str) -> DataFrame:
    """Empirical distribution of absolute test errors per model."""
    return EV.error_ecdf(_pred(spark, root, test_only=True))


ERROR_ECDF_SQL = f"""WITH {_ET}
SELECT model, row_number() OVER (PARTITION BY model ORDER BY abs(error), video_id) AS rank, video_id,
  abs(error) AS abs_error,
  100.0 * row_number() OVER (PARTITION BY model ORDER BY abs(error), video_id) / count(*) OVER (PARTITION BY model)
    AS cum_pct
FROM e"""


def qq_points(spark: SparkSession, root: str) -> DataFrame:
    """Normal Q-Q points of the test errors per model."""
    return EV.qq_points(_pred(spark, root, test_only=True))


def quantile_bins(spark: SparkSession, root: str, q: int = 10) -> DataFrame:
    """Decile bin of each video's actual log dislikes (boosted model rows)."""
    rows = _pred(spark, root).filter(F.col("model") == "boosted").select("video_id", "actual_log")
    return EV.quantile_bins(rows, "actual_log", q)


QUANTILE_BINS_SQL = """
WITH b AS (SELECT video_id, actual_log FROM predictions WHERE model = 'boosted'),
q AS (SELECT list_sort(list_distinct(quantile_cont(actual_log, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
        AS e FROM b)
SELECT video_id, actual_log,
  CAST(len(list_filter(e[2:len(e) - 1], lambda x: x < actual_log)) AS INTEGER) AS bin
FROM b, q"""


def top_errors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k largest absolute test errors per model."""
    return EV.top_errors(_pred(spark, root, test_only=True), k)


TOP_ERRORS_SQL = f"""WITH {_ET}
SELECT model, CAST(rank AS INTEGER) AS rank, video_id, actual_log, predicted_log, abs_error FROM (
  SELECT *, abs(error) AS abs_error,
    row_number() OVER (PARTITION BY model ORDER BY abs(error) DESC, video_id) AS rank FROM e)
WHERE rank <= 20"""


def _class_test(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "class_predictions").filter(F.col("split") == "test")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the approval classifier."""
    return EV.classification_report(_class_test(spark, root))


CLASSIFICATION_REPORT_SQL = """
WITH t AS (SELECT * FROM class_predictions WHERE split = 'test'),
k AS (SELECT actual_class AS k FROM t UNION SELECT predicted_class FROM t),
per AS (
  SELECT k,
    (SELECT count(*) FROM t WHERE actual_class = k) AS support,
    (SELECT count(*) FROM t WHERE predicted_class = k) AS pred_n,
    (SELECT count(*) FROM t WHERE predicted_class = k AND actual_class = k) AS tp
  FROM k),
pr AS (SELECT *, CASE WHEN pred_n > 0 THEN tp / pred_n ELSE 0.0 END AS precision,
              CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                     ELSE 0.0 END AS f1 FROM pr),
tot AS (SELECT sum(support) AS rows, sum(tp) AS tp FROM f)
SELECT CAST(k AS VARCHAR) AS label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', tp / rows, tp / rows, tp / rows, rows FROM tot
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT rows FROM tot) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support) FROM f"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Test rows per actual and predicted approval class, all 25 cells."""
    return EV.confusion_counts(_class_test(spark, root))


CONFUSION_MATRIX_SQL = """
WITH t AS (SELECT * FROM class_predictions WHERE split = 'test'),
g AS (SELECT a::INTEGER AS actual_class, p::INTEGER AS predicted_class FROM range(5) r1(a), range(5) r2(p))
SELECT g.actual_class, g.predicted_class, count(t.video_id) AS count
FROM g LEFT JOIN t ON t.actual_class = g.actual_class AND t.predicted_class = g.predicted_class
GROUP BY g.actual_class, g.predicted_class"""


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per saved model and UTC week (Monday start) of the scoring time: rows,
    log-scale RMSE and MAE and the mean residual, to watch a model degrade.
    Weeks come from epoch days, so the session time zone does not matter."""
    p = load_table(spark, root, "predictions").select("model", "actual_log", "predicted_log", "scored_at")
    day = F.floor(F.unix_seconds("scored_at") / 86400)
    week = F.date_from_unix_date((F.floor((day + 3) / 7) * 7 - 3).cast("int"))
    err = F.col("actual_log") - F.col("predicted_log")
    return p.groupBy("model", week.alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse_log"),
        F.avg(F.abs(err)).alias("mae_log"), F.avg(err).alias("mean_residual"))


PREDICTION_DRIFT_SQL = """
WITH w AS (SELECT model, actual_log - predicted_log AS e,
             DATE '1970-01-01' + CAST(floor((floor(epoch(scored_at) / 86400) + 3) / 7) * 7 - 3 AS INTEGER) AS week
           FROM predictions)
SELECT model, week, count(*) AS n, sqrt(avg(e * e)) AS rmse_log, avg(abs(e)) AS mae_log, avg(e) AS mean_residual
FROM w GROUP BY model, week"""
