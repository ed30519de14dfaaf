"""Preprocessing and feature-selection jobs over the model rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.operators import preprocess as PP
from vidpulse.operators import selection as SEL
from vidpulse.operators.clean import combine_metadata_shards
from vidpulse.operators.ordering import exact_quantiles_wide
from vidpulse.plans.splits import CHRONOLOGICAL_ROWS_SQL
from vidpulse.plans.training import CANDIDATES, LINEAR_FEATURES, TARGET, rows, split_rows, \
    with_chronological_split
from vidpulse.session import saved
from vidpulse.sources.tables import load_table


def _frame(spark: SparkSession, data: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(data, schema)


def fit_imputer(spark: SparkSession, root: str) -> DataFrame:
    """Fills fitted on training rows: 0 for log columns, median otherwise. They are
    saved in a new folder and returned from there."""
    train = split_rows(with_chronological_split(spark, root), "train")
    fills = _frame(spark, PP.fit_imputer(train, LINEAR_FEATURES), "feature string, strategy string, fill double")
    return saved(fills.coalesce(1), "imputer")


def fit_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Mean and scale (population std, 1 if 0) of imputed training features."""
    train = split_rows(with_chronological_split(spark, root), "train")
    std = PP.fit_standardizer(train, LINEAR_FEATURES)
    return _frame(spark, std["scaler"], "feature string, mean double, scale double")


def one_hot_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genre id as one indicator per dictionary genre, none dropped."""
    _, dictionary = combine_metadata_shards(load_table(spark, root, "video_meta"))
    k = dictionary.count()  # one row per genre
    return rows(spark, root).select("video_id", "genre_id", PP.one_hot("genre_id", list(range(k))).alias("indicators"))


NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)


def numeric_columns(df: DataFrame, exclude: tuple = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def leaking_columns(df: DataFrame, target: str = TARGET) -> list[dict]:
    return SEL.detect_leakage(df, target, numeric_columns(df, (target,)))


def detect_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Model-table columns that copy, log-transform or nearly equal the target."""
    return _frame(spark, leaking_columns(rows(spark, root)), "feature string, reason string")


def input_layout(df: DataFrame, target: str = TARGET, max_levels: int = 50) -> list[dict]:
    """Input layout from the schema: numeric columns (not genre_id) scaled;
    genre_id and strings with at most ``max_levels`` distinct values (null
    counting as one) one-hot per level; other strings dropped. Leaking columns
    and the target are excluded first."""
    leaks = {d["feature"] for d in leaking_columns(df, target)}
    layout = []
    for f in df.schema.fields:
        if f.name == target or f.name in leaks:
            continue
        if isinstance(f.dataType, NUMERIC_TYPES) and f.name != "genre_id":
            layout.append({"source": f.name, "kind": "numeric", "level": None})
        elif f.name == "genre_id" or isinstance(f.dataType, T.StringType):
            # at most max_levels + 1 distinct values reach the driver
            levels = [r[0] for r in df.select(f.name).distinct().limit(max_levels + 1).collect()]
            if len(levels) <= max_levels:
                for v in sorted(levels, key=lambda x: (x is None, str(x))):
                    layout.append({"source": f.name, "kind": "onehot", "level": None if v is None else str(v)})
    return layout


def auto_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """The model input layout derived from the table schema, saved in a new folder
    and returned from there."""
    layout = _frame(spark, input_layout(rows(spark, root)), "source string, kind string, level string")
    return saved(layout.coalesce(1), "input_layout")


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of each candidate with log dislikes, with p-values and flags."""
    res = SEL.target_correlations(rows(spark, root), CANDIDATES, TARGET)
    return _frame(spark, res, "feature string, n bigint, r double, abs_r double, p_value double, "
                              "significant boolean, strong boolean")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise Pearson matrix of the candidates and the target, long form."""
    res = SEL.correlation_matrix(rows(spark, root), CANDIDATES + [TARGET])
    return _frame(spark, res, "a string, b string, n bigint, r double")


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Uncentred variance inflation of the model features, nulls as 0."""
    return _frame(spark, SEL.vif(rows(spark, root), LINEAR_FEATURES),
                  "feature string, vif double, acceptable boolean")


def _pca_inputs(df: DataFrame, features: list[str]) -> dict:
    """Median-filled then standardised features over all rows (a constant
    column becomes 0)."""
    q = exact_quantiles_wide(df, features, [0.5]).select("column", "value").collect()
    fills = {r["column"]: r["value"] for r in q}
    filled = {f: F.coalesce(F.col(f).cast("double"), F.lit(fills.get(f)).cast("double")) for f in features}
    scaler = PP.fit_scaler(df.select(*[e.alias(f) for f, e in filled.items()]), features)
    return PP.scale_exprs(scaler, filled)


def principal_components(spark: SparkSession, root: str) -> DataFrame:
    """Explained variance of principal components of the standardised features."""
    df = rows(spark, root)
    vals, _ = SEL.principal_components(SEL.covariance_matrix(df, _pca_inputs(df, LINEAR_FEATURES)))
    return _frame(spark, SEL.variance_table(vals),
                  "component int, variance_ratio double, cumulative double, first_for int")


def select_k_best(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Candidates ranked by univariate F score; the best k kept."""
    corr = SEL.target_correlations(rows(spark, root), CANDIDATES, TARGET)
    return _frame(spark, SEL.f_scores(corr, k), "feature string, f_score double, rank int")


def first_component_ranking(df: DataFrame, features: list[str], top: int = 10) -> list[str]:
    vals, vecs = SEL.principal_components(SEL.covariance_matrix(df, _pca_inputs(df, features)))
    load = sorted(zip(features, np.abs(vecs[:, 0])), key=lambda t: (-t[1], t[0]))
    return [f for f, _ in load[:top]]



def _imputer_sql() -> str:
    parts = []
    for f in LINEAR_FEATURES:
        if "log" in f:
            parts.append(f"SELECT '{f}' AS feature, 'constant' AS strategy, 0.0 AS fill")
        else:
            parts.append(f"SELECT '{f}', 'median', quantile_cont({f}, 0.5) FROM s WHERE split = 'train'")
    return CHRONOLOGICAL_ROWS_SQL + "\n" + "\nUNION ALL ".join(parts)


FIT_IMPUTER_SQL = _imputer_sql()


def _scaler_sql() -> str:
    fills = ",\n".join(
        f"coalesce({f}::DOUBLE, {'0.0' if 'log' in f else f'(SELECT quantile_cont({f}, 0.5) FROM s WHERE split = {chr(39)}train{chr(39)})'}) AS {f}"
        for f in LINEAR_FEATURES)
    parts = [f"SELECT '{f}' AS feature, avg({f}) AS mean, "
             f"CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS scale FROM filled"
             for f in LINEAR_FEATURES]
    return (CHRONOLOGICAL_ROWS_SQL + f",\nfilled AS (SELECT {fills} FROM s WHERE split = 'train')\n"
            + "\nUNION ALL ".join(parts))


FIT_SCALER_SQL = _scaler_sql()

ONE_HOT_GENRES_SQL = CHRONOLOGICAL_ROWS_SQL + """,
k AS (SELECT count(*) AS k FROM gdict)
SELECT video_id, genre_id,
  list_transform(range(k), lambda i: CAST(CASE WHEN genre_id = i THEN 1 ELSE 0 END AS INTEGER)) AS indicators
FROM model_rows, k"""


def _pair_stats(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"count(*) FILTER (WHERE {both}) AS n, covar_pop({a}, {b}) FILTER (WHERE {both}) AS c, "
            f"var_pop({a}) FILTER (WHERE {both}) AS va, var_pop({b}) FILTER (WHERE {both}) AS vb")


def _k_best_sql(k: int = 20) -> str:
    parts = [f"SELECT '{f}' AS feature, {_pair_stats(f + '::DOUBLE', TARGET)} FROM model_rows" for f in CANDIDATES]
    return (CHRONOLOGICAL_ROWS_SQL + ",\nst AS (" + "\nUNION ALL ".join(parts) + """),
r AS (SELECT feature, n, CASE WHEN n >= 3 AND va > 0 AND vb > 0 THEN c / sqrt(va * vb) END AS r FROM st),
f AS (SELECT feature, r * r / (1 - r * r) * (n - 2) AS f_score FROM r WHERE r IS NOT NULL)
SELECT feature, f_score, CAST(row_number() OVER (ORDER BY f_score DESC, feature) AS INTEGER) AS rank
FROM f QUALIFY rank <= """ + str(k))


SELECT_K_BEST_SQL = _k_best_sql()


def _correlation_sql() -> str:
    cols = CANDIDATES + [TARGET]
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            parts.append(f"SELECT '{a}' AS a, '{b}' AS b, {_pair_stats(a + '::DOUBLE', b + '::DOUBLE')} FROM model_rows")
    return (CHRONOLOGICAL_ROWS_SQL + ",\nst AS (" + "\nUNION ALL ".join(parts) + """),
r AS (SELECT a, b, n, CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN greatest(-1.0, least(1.0, c / sqrt(va * vb))) END
      AS r FROM st)
SELECT a, b, n, r FROM r UNION ALL SELECT b, a, n, r FROM r WHERE a <> b""")


CORRELATION_MATRIX_SQL = _correlation_sql()
