"""Rare-target oversampling properties."""

import numpy as np
from pyspark.sql import functions as F

from vidpulse.operators.preprocess import fit_standardizer
from vidpulse.operators.resample import between_neighbours, oversample_rare


def test_synthetic_rows_stay_in_the_rare_tails(spark):
    rng = np.random.default_rng(4)
    y = rng.exponential(size=500)
    x = rng.normal(size=500)
    df = spark.createDataFrame([(f"r{i}", float(x[i]), float(y[i])) for i in range(500)] + [("null", None, 0.5)],
                               "video_id string, x double, t double")
    out = oversample_rare(df, "video_id", ["x"], "t", tail=0.1, k=3, per_row=2, seed=9)
    orig = out.filter(~F.col("synthetic"))
    syn = out.filter("synthetic")
    assert orig.count() == 501
    lo, hi = np.quantile(np.append(y, 0.5), [0.1, 0.9])
    rare = int(((np.append(y, 0.5) <= lo) | (np.append(y, 0.5) >= hi)).sum())
    assert syn.count() == 2 * rare
    vals = [r.t for r in syn.collect()]
    assert all(v <= lo + 1e-12 or v >= hi - 1e-12 for v in vals)
    again = oversample_rare(df, "video_id", ["x"], "t", tail=0.1, k=3, per_row=2, seed=9).filter("synthetic")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, syn.collect()))


def test_synthetic_rows_lie_between_similar_rows(spark):
    """Rare rows of two kinds that differ in a feature: no synthetic row mixes them."""
    rows = [(f"r{i}", float(i % 2 * 100 + i / 50), i % 2, 10.0 + i / 50) for i in range(40)]
    df = spark.createDataFrame(rows + [("gap", None, 0, 11.0)], "id string, x double, kind int, t double")
    standard = fit_standardizer(df, ["x", "kind"])
    own = {r.id: r for r in df.na.fill(standard["imputer"][0]["fill"], ["x"]).collect()}
    found = between_neighbours(df, "id", standard, "t", k=5, whole=["kind"]).collect()
    assert len(found) == 41 and {r.parent for r in found} == set(own)
    for r in found:
        a, b = own[r.parent], own[r.neighbour]
        assert r.parent != r.neighbour and r.kind in (a.kind, b.kind) and (r.parent == "gap" or a.kind == b.kind)
        way = (r.t - a.t) / (b.t - a.t) if a.t != b.t else 0.5
        assert 0 < way < 1 and abs(a.x + way * (b.x - a.x) - r.x) < 1e-6
    assert between_neighbours(df.where("id = 'r1'"), "id", standard, "t").count() == 0
