"""Feature selection: correlations, leakage, multicollinearity and
principal components, each from one aggregate pass."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.stats import t_two_sided_p


def _pair_aggs(a: Column, b: Column, tag: str) -> list[Column]:
    both = a.isNotNull() & b.isNotNull()
    am, bm = F.when(both, a), F.when(both, b)
    return [F.count_if(both).alias(f"{tag}_n"), F.covar_pop(am, bm).alias(f"{tag}_c"),
            F.var_pop(am).alias(f"{tag}_va"), F.var_pop(bm).alias(f"{tag}_vb")]


def _r(row, tag: str, min_n: int) -> tuple[int, float | None]:
    n, c, va, vb = row[f"{tag}_n"], row[f"{tag}_c"], row[f"{tag}_va"], row[f"{tag}_vb"]
    if n is None or n < min_n or not va or not vb or va <= 0 or vb <= 0:
        return n or 0, None
    r = c / math.sqrt(va * vb)
    return n, max(-1.0, min(1.0, r))


def pairwise_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]], min_n: int = 2) -> dict:
    """Pearson r over pairwise-complete rows for each pair, in one aggregate;
    null when either side is constant there or n < ``min_n``."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += _pair_aggs(F.col(a).cast("double"), F.col(b).cast("double"), f"p{i}")
    row = df.agg(*aggs).first()
    return {pair: _r(row, f"p{i}", min_n) for i, pair in enumerate(pairs)}


def target_correlations(df: DataFrame, features: Sequence[str], target: str) -> list[dict]:
    """Per feature: n, r, |r|, two-sided p from Student's t, flags."""
    res = pairwise_correlations(df, [(f, target) for f in features], min_n=3)
    out = []
    for f in features:
        n, r = res[(f, target)]
        if r is None:
            p = None
        elif abs(r) >= 1.0:
            p = 0.0
        else:
            p = t_two_sided_p(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)
        out.append({"feature": f, "n": n, "r": r, "abs_r": None if r is None else abs(r), "p_value": p,
                    "significant": None if p is None else p < 0.05,
                    "strong": None if r is None else abs(r) > 0.3})
    return out


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> list[dict]:
    """Long-form Pearson matrix over pairwise-complete rows, both orders."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    res = pairwise_correlations(df, pairs, min_n=2)
    out = []
    for (a, b), (n, r) in res.items():
        out.append({"a": a, "b": b, "n": n, "r": r})
        if a != b:
            out.append({"a": b, "b": a, "n": n, "r": r})
    return out


def detect_leakage(df: DataFrame, target: str, candidates: Sequence[str], threshold: float = 0.995,
                   rtol: float = 1e-6, atol: float = 1e-6) -> list[dict]:
    """Columns equal to the target, log1p-related in either direction, or
    correlated at |r| >= threshold; nulls count as 0 on both sides."""
    t = F.coalesce(F.col(target).cast("double"), F.lit(0.0))

    def close(a: Column, b: Column) -> Column:
        return F.coalesce(F.abs(a - b) <= atol + rtol * F.abs(b), F.lit(False))

    aggs = []
    for i, c in enumerate(candidates):
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.bool_and(F.coalesce(x == t, F.lit(False))).alias(f"e{i}"),
                 F.bool_and(close(x, F.log1p(t))).alias(f"l{i}"),
                 F.bool_and(close(t, F.log1p(x))).alias(f"m{i}"),
                 F.covar_pop(x, t).alias(f"c{i}"), F.var_pop(x).alias(f"v{i}")]
    aggs.append(F.var_pop(t).alias("vt"))
    row = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(candidates):
        if row[f"e{i}"]:
            out.append({"feature": c, "reason": "equal"})
        elif row[f"l{i}"] or row[f"m{i}"]:
            out.append({"feature": c, "reason": "log_related"})
        else:
            v, vt = row[f"v{i}"], row["vt"]
            if v and vt and v > 0 and vt > 0 and abs(row[f"c{i}"] / math.sqrt(v * vt)) >= threshold:
                out.append({"feature": c, "reason": "correlated"})
    return out


def vif(df: DataFrame, features: Sequence[str]) -> list[dict]:
    """Uncentred variance inflation with nulls as 0: G = X^T X,
    vif_i = G_ii (G^-1)_ii; null when G is singular."""
    xs = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]
    k = len(xs)
    aggs = [F.sum(xs[i] * xs[j]).alias(f"g{i}_{j}") for i in range(k) for j in range(i, k)]
    row = df.agg(*aggs).first()
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"] or 0.0
    try:
        if np.linalg.matrix_rank(g) < k:
            raise np.linalg.LinAlgError
        inv = np.linalg.inv(g)
        vals = [float(g[i, i] * inv[i, i]) for i in range(k)]
    except np.linalg.LinAlgError:
        vals = [None] * k
    return [{"feature": f, "vif": v, "acceptable": None if v is None else v < 10} for f, v in zip(features, vals)]


def covariance_matrix(df: DataFrame, exprs: dict[str, Column]) -> np.ndarray:
    """Population covariance of the given column expressions, one aggregate."""
    names = list(exprs)
    base = df.select(*[e.alias(f"_c{i}") for i, e in enumerate(exprs.values())])
    k = len(names)
    aggs = [F.covar_pop(f"_c{i}", f"_c{j}").alias(f"v{i}_{j}") for i in range(k) for j in range(i, k)]
    row = base.agg(*aggs).first()
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"v{i}_{j}"] or 0.0
    return cov


def principal_components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns), signs fixed so
    the largest absolute loading of each component is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[i, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return np.clip(vals, 0.0, None), vecs


def variance_table(vals: np.ndarray, marks: Sequence[int] = (75, 90, 95)) -> list[dict]:
    total = float(vals.sum())
    out, cum, reached = [], 0.0, set()
    for i, v in enumerate(vals):
        ratio = float(v) / total if total > 0 else None
        prev = cum
        cum += ratio or 0.0
        hit = [m for m in marks if m not in reached and cum * 100 >= m - 1e-9]
        reached.update(hit)
        out.append({"component": i + 1, "variance_ratio": ratio, "cumulative": cum,
                    "first_for": max(hit) if hit else None})
        del prev
    return out


def f_scores(correlations: list[dict], k: int) -> list[dict]:
    """Univariate regression F = r^2 / (1 - r^2) (n - 2); top k by F, ties by name."""
    rows = []
    for c in correlations:
        r, n = c["r"], c["n"]
        if r is None:
            continue
        f = float("inf") if abs(r) >= 1 else r * r / (1 - r * r) * (n - 2)
        rows.append({"feature": c["feature"], "f_score": f})
    rows.sort(key=lambda d: (-d["f_score"], d["feature"]))
    return [dict(d, rank=i + 1) for i, d in enumerate(rows[:k])]


def consensus_ranking(lists: Sequence[tuple[Sequence[str], float]]) -> list[dict]:
    """Weighted points: a feature at 0-based position i of a list of length L
    gets L - i points times the list weight; rank by score, tiers of 5/10/15."""
    score: dict[str, float] = {}
    for names, weight in lists:
        L = len(names)
        for i, f in enumerate(names):
            score[f] = score.get(f, 0.0) + weight * (L - i)
    rows = sorted(((f, s) for f, s in score.items() if s > 0), key=lambda t: (-t[1], t[0]))
    out = []
    for i, (f, s) in enumerate(rows):
        rank = i + 1
        tier = "top5" if rank <= 5 else "top10" if rank <= 10 else "top15" if rank <= 15 else None
        out.append({"feature": f, "score": s, "rank": rank, "tier": tier})
    return out
