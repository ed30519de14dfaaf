"""Estimates of hidden dislikes: honesty and skill."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from vidpulse.plans.estimates import (RangeModel, estimate_dislikes, estimate_hidden_dislikes, estimate_inputs, fit_ranges,
                                      predict_dislike_ranges)
from vidpulse.plans.training import BOOSTED_FEATURES, with_chronological_split


def r2(rows):
    y, p = np.log1p([r.dislikes for r in rows]), np.log1p([r.estimated_dislikes for r in rows])
    return 1 - np.mean((y - p) ** 2) / np.var(y)


def test_own_dislikes_never_count(spark, small_root):
    inputs, features = estimate_inputs(spark, small_root)
    inputs = inputs.cache()
    before = {r.video_id: r for r in estimate_dislikes(inputs, features)[0].collect()}
    for video in sorted(v for v, r in before.items() if r.dislikes is not None)[:3]:
        changed = inputs.withColumn("dislikes", F.when(F.col("video_id") == video, 10**9).otherwise(F.col("dislikes")))
        after = {r.video_id: r.estimated_dislikes for r in estimate_dislikes(changed, features)[0].collect()}
        assert after[video] == pytest.approx(before[video].estimated_dislikes, rel=1e-6)
        assert sum(abs(after[v] - r.estimated_dislikes) > 1e-3 for v, r in before.items()) > len(before) / 2


def test_all_counts_hidden(spark, small_root):
    inputs, features = estimate_inputs(spark, small_root)
    hidden = inputs.withColumn("dislikes", F.lit(None).cast("long"))
    assert {r.estimated_dislikes for r in estimate_dislikes(hidden, features)[0].collect()} == {0.0}
    assert estimate_dislikes(inputs.limit(0), features)[0].count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_ranges_hold_nine_in_ten(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = with_chronological_split(spark, root).select("video_id", "split", "dislikes", "log_dislikes").toPandas()
    found = predict_dislike_ranges(spark, root).toPandas()
    test = rows[rows.split == "test"].merge(found, on="video_id", how="outer")
    assert test.notna().all(axis=None) and np.isfinite(test.upper_dislikes).all()
    assert ((0 <= test.lower_dislikes) & (test.lower_dislikes <= test.upper_dislikes)).all()
    slack = 1 / math.sqrt((rows.split == "validation").sum())
    assert 0.85 - slack <= test.dislikes.between(test.lower_dislikes, test.upper_dislikes).mean() <= 0.95 + slack
    low, high = np.quantile(rows[rows.split == "train"].log_dislikes, [0.05, 0.95])
    assert np.median(np.log1p(test.upper_dislikes) - np.log1p(test.lower_dislikes)) <= 0.75 * (high - low)


def test_ranges_ignore_dislikes_of_test_rows(spark, small_root, tmp_path):
    rows = with_chronological_split(spark, small_root)
    model = fit_ranges(rows, BOOSTED_FEATURES)
    changed = rows.withColumn("log_dislikes", F.when(F.col("split") == "test", 50.0).otherwise(F.col("log_dislikes")))
    bounds = lambda m: np.array(rows.orderBy("video_id").select(*m.bounds()).collect())
    np.testing.assert_allclose(bounds(fit_ranges(changed, BOOSTED_FEATURES)), bounds(model), rtol=1e-6)
    model.save(spark, str(tmp_path / "model"))
    np.testing.assert_allclose(bounds(RangeModel.load(spark, str(tmp_path / "model"))), bounds(model))
