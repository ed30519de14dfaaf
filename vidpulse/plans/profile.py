"""Profiling jobs over the videos and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import profile as P
from vidpulse.operators.clean import current_videos
from vidpulse.operators.ordering import exact_quantiles
from vidpulse.plans.features import build_video_features
from vidpulse.plans.sqlparts import (
    CLEAN_COMMENTS_CTE,
    CURRENT_VIDEOS_CTE,
    VIDEO_FEATURES_CTE,
    with_ctes,
)
from vidpulse.sources.tables import load_table

# Engagement counters and the log target, profiled together.
PROFILED = ["view_count", "likes", "dislikes", "comment_count", "log_dislikes"]
PERCENTS = [0, 25, 50, 75, 90, 95, 99, 100]


def _counters(spark: SparkSession, root: str) -> DataFrame:
    cur = current_videos(load_table(spark, root, "videos"),
                         ["video_id", "view_count", "likes", "dislikes", "comment_count"])
    return cur.withColumn("log_dislikes", F.log1p(F.col("dislikes").cast("double")))


_COUNTERS_CTE = CURRENT_VIDEOS_CTE + """,
cv AS (SELECT view_count::DOUBLE AS view_count, likes::DOUBLE AS likes, dislikes::DOUBLE AS dislikes,
              comment_count::DOUBLE AS comment_count, ln(1 + dislikes) AS log_dislikes FROM cur),
lv AS (UNPIVOT cv ON view_count, likes, dislikes, comment_count, log_dislikes
       INTO NAME "column" VALUE x)"""


def summarize_features(features: DataFrame) -> DataFrame:
    """One-row summary of a feature table: size, comment coverage, sentiment
    spread and approval ratio."""
    has = F.col("no_comments") == 0
    agg = features.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"),
        F.count_if(has).alias("with_comments"),
        F.avg(F.when(has, F.col("avg_compound"))).alias("compound_mean"),
        F.stddev_samp(F.when(has, F.col("avg_compound"))).alias("compound_std"),
        F.avg("like_dislike_score").alias("ratio_mean"))
    med = exact_quantiles(features, [], "like_dislike_score", [0.5]).select("value")
    return agg.select("rows", "videos", "with_comments",
                      (F.lit(100.0) * F.col("with_comments") / F.col("rows")).alias("coverage_pct"),
                      "compound_mean", "compound_std", "ratio_mean",
                      med.scalar().alias("ratio_median"))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the per-video feature table."""
    return summarize_features(build_video_features(spark, root))


DATASET_SUMMARY_SQL = with_ctes(CURRENT_VIDEOS_CTE, CLEAN_COMMENTS_CTE, VIDEO_FEATURES_CTE) + """
SELECT count(*) AS rows, count(DISTINCT video_id) AS videos,
  count(*) FILTER (WHERE no_comments = 0) AS with_comments,
  100.0 * count(*) FILTER (WHERE no_comments = 0) / count(*) AS coverage_pct,
  avg(avg_compound) FILTER (WHERE no_comments = 0) AS compound_mean,
  stddev_samp(avg_compound) FILTER (WHERE no_comments = 0) AS compound_std,
  avg(like_dislike_score) AS ratio_mean, quantile_cont(like_dislike_score, 0.5) AS ratio_median
FROM vf"""


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the raw video table: type, null count and null share."""
    return P.missing_profile(load_table(spark, root, "videos"))


def describe_counters(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of the counters and the log target."""
    return P.describe(_counters(spark, root), PROFILED)


DESCRIBE_COUNTERS_SQL = with_ctes(_COUNTERS_CTE) + """
SELECT "column", count(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
  stddev_samp(x) AS std, min(x) AS min, max(x) AS max,
  CASE WHEN var_pop(x) > 0 THEN skewness(x) END AS skewness,
  CASE WHEN var_pop(x) > 0 THEN kurtosis(x) END AS kurtosis,
  CASE WHEN avg(x) <> 0 THEN stddev_samp(x) / avg(x) END AS cv
FROM lv GROUP BY "column" """


def counter_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact percentiles 0, 25, 50, 75, 90, 95, 99, 100 of the counters and the log target."""
    return P.percentile_table(_counters(spark, root), PROFILED, PERCENTS)


COUNTER_PERCENTILES_SQL = with_ctes(_COUNTERS_CTE) + """,
q AS (SELECT "column", quantile_cont(x, [0, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 1.0]) AS v
      FROM lv GROUP BY "column")
SELECT "column", CAST(p AS INTEGER) AS p, v[i] AS value
FROM q, (SELECT unnest([0, 25, 50, 75, 90, 95, 99, 100]) AS p, unnest(range(1, 9)) AS i)"""


def approx_counter_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles from a bounded sketch, rank error at most n/accuracy."""
    return P.approx_percentile_table(_counters(spark, root), PROFILED, PERCENTS, accuracy)


def iqr_outlier_counts(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Values strictly outside the box-plot fences, per counter and the log target."""
    return P.iqr_outliers(_counters(spark, root), PROFILED, k)


IQR_OUTLIER_COUNTS_SQL = with_ctes(_COUNTERS_CTE) + """,
f AS (SELECT "column", quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, count(x) AS n
      FROM lv GROUP BY "column")
SELECT f."column", q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers,
  100.0 * count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) / n AS pct
FROM f JOIN lv USING ("column") WHERE x IS NOT NULL
GROUP BY f."column", q1, q3, n"""


def target_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of log dislikes."""
    return P.histogram(_counters(spark, root), "log_dislikes", bins)


TARGET_HISTOGRAM_SQL = with_ctes(_COUNTERS_CTE) + """,
x AS (SELECT log_dislikes AS x FROM cv WHERE log_dislikes IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM x),
b AS (SELECT CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((x - lo) / w) + 1, 50) END AS INTEGER) AS bin
      FROM x, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       coalesce(c.n, 0) AS count
FROM (SELECT unnest(range(1, 51)) AS bin) g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin"""


def target_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of log dislikes on an even grid."""
    return P.kernel_density(_counters(spark, root), "log_dislikes", points)


TARGET_DENSITY_SQL = with_ctes(_COUNTERS_CTE) + """,
x AS (SELECT log_dislikes AS x FROM cv WHERE log_dislikes IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h FROM x),
g AS (SELECT unnest(range(0, 200)) AS point)
SELECT CAST(point AS INTEGER) AS point, lo + point * (hi - lo) / 199 AS x,
  sum(exp(-0.5 * pow((lo + point * (hi - lo) / 199 - x.x) / h, 2)) / sqrt(2 * pi())) / (n * h) AS density
FROM g CROSS JOIN s CROSS JOIN x GROUP BY point, lo, hi, n, h"""


def score_class_shares(spark: SparkSession, root: str) -> DataFrame:
    """Videos per approval score class (-1, 0, 1) of the feature table."""
    return P.class_shares(build_video_features(spark, root), "ld_score_ohe")


SCORE_CLASS_SHARES_SQL = with_ctes(CURRENT_VIDEOS_CTE, CLEAN_COMMENTS_CTE, VIDEO_FEATURES_CTE) + """
SELECT ld_score_ohe, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM vf) AS pct
FROM vf GROUP BY ld_score_ohe"""


def compare_target_scales(spark: SparkSession, root: str) -> DataFrame:
    """Raw or log dislikes as target: the scale with the smaller absolute skewness."""
    d = P.describe(_counters(spark, root), ["dislikes", "log_dislikes"])
    wide = d.agg(F.max(F.when(F.col("column") == "dislikes", F.col("skewness"))).alias("skew_raw"),
                 F.max(F.when(F.col("column") == "log_dislikes", F.col("skewness"))).alias("skew_log"))
    return wide.select(
        "skew_raw", "skew_log",
        F.when(F.abs("skew_log") < F.abs("skew_raw"), "log").otherwise("raw").alias("choice"),
        F.coalesce((F.abs("skew_log") < 1) & (F.col("skew_raw") > 5), F.lit(False)).alias("strong"))


COMPARE_TARGET_SCALES_SQL = with_ctes(_COUNTERS_CTE) + """,
s AS (SELECT skewness(dislikes) AS skew_raw, skewness(log_dislikes) AS skew_log FROM cv)
SELECT skew_raw, skew_log, CASE WHEN abs(skew_log) < abs(skew_raw) THEN 'log' ELSE 'raw' END AS choice,
       coalesce(abs(skew_log) < 1 AND skew_raw > 5, false) AS strong FROM s"""


def target_normality_test(spark: SparkSession, root: str) -> DataFrame:
    """D'Agostino-Pearson omnibus normality test of log dislikes."""
    return P.normality_test(_counters(spark, root), "log_dislikes")


def _missing_profile_sql() -> str:
    from vidpulse.sources.tables import SCHEMAS
    parts = [f"SELECT '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS dtype, "
             f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
             f"100.0 * count(*) FILTER (WHERE {f.name} IS NULL) / count(*) AS null_pct FROM videos"
             for f in SCHEMAS["videos"].fields]
    return "\nUNION ALL ".join(parts)


MISSING_VALUE_PROFILE_SQL = _missing_profile_sql()


TARGET_NORMALITY_TEST_SQL = with_ctes(_COUNTERS_CTE) + """,
x AS (SELECT log_dislikes AS v FROM cv WHERE log_dislikes IS NOT NULL),
mu AS (SELECT count(*) AS n, avg(v) AS mean FROM x),
mo AS (SELECT n, avg(pow(v - mean, 2)) AS m2, avg(pow(v - mean, 3)) AS m3, avg(pow(v - mean, 4)) AS m4
       FROM x, mu GROUP BY n),
a AS (SELECT n::DOUBLE AS n, m3 / pow(m2, 1.5) AS b1, m4 / pow(m2, 2) AS b2 FROM mo),
s1 AS (SELECT *, b1 * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
       3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS beta2 FROM a),
s2 AS (SELECT *, -1 + sqrt(2 * (beta2 - 1)) AS w2 FROM s1),
s3 AS (SELECT *, 1 / sqrt(0.5 * ln(w2)) AS delta, sqrt(2 / (w2 - 1)) AS alpha FROM s2),
z1 AS (SELECT *, delta * ln(y / alpha + sqrt(pow(y / alpha, 2) + 1)) AS skewness_z,
       (b2 - 3 * (n - 1) / (n + 1)) / sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))) AS xk,
       6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS sb1
       FROM s3),
z2 AS (SELECT *, 6 + 8 / sb1 * (2 / sb1 + sqrt(1 + 4 / (sb1 * sb1))) AS aa FROM z1),
z3 AS (SELECT *, (1 - 2 / aa) / (1 + xk * sqrt(2 / (aa - 4))) AS ratio FROM z2),
z4 AS (SELECT *, ((1 - 2 / (9 * aa)) - sign(ratio) * pow(abs(ratio), 1.0 / 3)) / sqrt(2 / (9 * aa)) AS kurtosis_z
       FROM z3)
SELECT CAST(n AS BIGINT) AS n, skewness_z, kurtosis_z, skewness_z * skewness_z + kurtosis_z * kurtosis_z AS k2,
  exp(-(skewness_z * skewness_z + kurtosis_z * kurtosis_z) / 2) AS p_value,
  exp(-(skewness_z * skewness_z + kurtosis_z * kurtosis_z) / 2) > 0.05 AS normal
FROM z4"""
