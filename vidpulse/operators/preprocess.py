"""Fitted preprocessing: imputation, standardisation and one-hot layout.

Fitting reads aggregates only (medians from the distributed exact quantile,
means and standard deviations from one aggregate); applying is a projection of
column expressions, so a fitted step is a small JSON-serialisable dict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.operators.ordering import exact_quantiles_wide


def fit_imputer(train: DataFrame, features: Sequence[str]) -> list[dict]:
    """Per feature: constant 0 when its name contains 'log', else the
    interpolated median of its non-null training values (null if none)."""
    medians = [f for f in features if "log" not in f]
    fills = {}
    if medians:
        q = exact_quantiles_wide(train, medians, [0.5]).select("column", "value").collect()
        fills = {r["column"]: r["value"] for r in q}
    return [{"feature": f, "strategy": "constant", "fill": 0.0} if "log" in f
            else {"feature": f, "strategy": "median", "fill": fills.get(f)} for f in features]


def impute_exprs(imputer: list[dict]) -> dict[str, Column]:
    return {s["feature"]: F.coalesce(F.col(s["feature"]).cast("double"),
                                     F.lit(s["fill"]).cast("double")) for s in imputer}


def fit_scaler(filled: DataFrame, features: Sequence[str]) -> list[dict]:
    """Mean and population standard deviation (1 when 0) of filled training values."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__m"), F.stddev_pop(f).alias(f"{f}__s")]
    row = filled.agg(*aggs).first()
    out = []
    for f in features:
        s = row[f"{f}__s"]
        out.append({"feature": f, "mean": row[f"{f}__m"], "scale": s if s else 1.0})
    return out


def scale_exprs(scaler: list[dict], source: dict[str, Column] | None = None) -> dict[str, Column]:
    src = source or {}
    return {s["feature"]: (src.get(s["feature"], F.col(s["feature"])) - F.lit(s["mean"])) / F.lit(s["scale"])
            for s in scaler}


def fit_standardizer(train: DataFrame, features: Sequence[str]) -> dict:
    """Imputer then scaler fitted on training rows, as one serialisable dict."""
    imputer = fit_imputer(train, features)
    filled = train.select(*[e.alias(f) for f, e in impute_exprs(imputer).items()])
    return {"features": list(features), "imputer": imputer, "scaler": fit_scaler(filled, features)}


def standardized_exprs(std: dict) -> dict[str, Column]:
    return scale_exprs(std["scaler"], impute_exprs(std["imputer"]))


def one_hot(col: str, levels: Sequence) -> Column:
    """Array of indicators, 1 at the position of the value's level."""
    return F.array(*[F.when(F.col(col).eqNullSafe(F.lit(v)), 1).otherwise(0) for v in levels])
