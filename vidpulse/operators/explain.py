"""Exact tree Shapley values for MLlib tree ensembles.

The saved model's node table (bounded by trees x nodes) is read with Spark and
turned into leaf paths on the driver. For one leaf, the path-dependent value
of a feature coalition S is value * prod_{f in S} a_f(x) * prod_{f not in S} r_f,
where a_f says whether the row satisfies every split on f along the path and
r_f is the product of the cover fractions of those splits. The Shapley value of
such a product game has a closed form through the elementary symmetric
polynomials of the other features' (a, r) pairs; summing over leaves and
trees (with tree weights) gives exact path-dependent tree Shapley values,
computed per partition with numpy in ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def leaf_paths(spark: SparkSession, model_path: str, weights: Sequence[float]) -> list[tuple]:
    """Per leaf: (tree weight * leaf value, [(feature, [(threshold, goes_left)], r)]),
    plus each tree's cover-weighted expected value in the last slot."""
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold").collect()
    trees: dict[int, dict[int, tuple]] = {}
    for r in nodes:
        trees.setdefault(r["treeID"], {})[r["id"]] = r
    out = []
    for tid, tree in sorted(trees.items()):
        w = float(weights[tid])
        root_id = min(tree)

        def walk(nid, conds, frac):
            node = tree[nid]
            if node["leftChild"] < 0:
                feats: dict[int, list] = {}
                rfrac: dict[int, float] = {}
                for f, thr, left, fr in conds:
                    feats.setdefault(f, []).append((thr, left))
                    rfrac[f] = rfrac.get(f, 1.0) * fr
                out.append((w * node["prediction"], [(f, feats[f], rfrac[f]) for f in feats], w))
                return
            cover = node["impurityStats"][0]
            f, thr = node["featureIndex"], node["leftCategoriesOrThreshold"][0]
            for child, left in ((node["leftChild"], True), (node["rightChild"], False)):
                c = tree[child]["impurityStats"][0]
                walk(child, conds + [(f, thr, left, c / cover if cover else 0.0)], frac)

        walk(root_id, [], 1.0)
    return out


def _expected(paths: list[tuple]) -> float:
    return float(sum(v * np.prod([r for _, _, r in feats]) for v, feats, _ in paths))


def _weights(d: int) -> list[float]:
    return [factorial(k) * factorial(d - 1 - k) / factorial(d) for k in range(d)]


def shapley_values(x: np.ndarray, paths: list[tuple], n_features: int) -> np.ndarray:
    """Exact path-dependent Shapley values, shape (rows, features)."""
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    for value, feats, _ in paths:
        d = len(feats)
        if d == 0:
            continue
        a = []
        for f, conds, _ in feats:
            ok = np.ones(n, dtype=bool)
            for thr, left in conds:
                ok &= (x[:, f] <= thr) if left else (x[:, f] > thr)
            a.append(ok.astype(float))
        r = [rf for _, _, rf in feats]
        w = _weights(d)
        for i, (f, _, _) in enumerate(feats):
            poly = [np.ones(n)]
            for j in range(d):
                if j == i:
                    continue
                nxt = [poly[0] * r[j]]
                for k in range(1, len(poly)):
                    nxt.append(poly[k] * r[j] + poly[k - 1] * a[j])
                nxt.append(poly[-1] * a[j])
                poly = nxt
            total = sum(w[k] * poly[k] for k in range(d))
            phi[:, f] += value * (a[i] - r[i]) * total
    return phi


def attribute(df: DataFrame, key: str, features: Sequence[str], paths: list[tuple]) -> tuple[DataFrame, float]:
    """Per-row Shapley values (``key``, ``phi`` array in feature order,
    ``prediction``) and the base value."""
    base = _expected(paths)
    nf = len(features)

    def run(batches):
        for pdf in batches:
            x = pdf[list(features)].to_numpy(dtype=float)
            phi = shapley_values(x, paths, nf) if len(pdf) else np.zeros((0, nf))
            yield pd.DataFrame({key: pdf[key].to_numpy(), "phi": list(phi),
                                "prediction": base + phi.sum(axis=1)})

    key_type = df.schema[key].dataType.simpleString()
    out = df.select(key, *features).mapInPandas(run, f"{key} {key_type}, phi array<double>, prediction double")
    return out, base


def mean_abs_attribution(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean absolute Shapley value per feature."""
    agg = rows.agg(*[F.avg(F.abs(F.col("phi")[i])).alias(f"m{i}") for i in range(len(features))]).first()
    data = [(f, float(agg[f"m{i}"] or 0.0)) for i, f in enumerate(features)]
    return rows.sparkSession.createDataFrame(data, "feature string, mean_abs_attribution double")
