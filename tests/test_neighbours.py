"""Nearest rows against a search of all pairs."""

import numpy as np
import pytest

from vidpulse.operators.neighbours import nearest_rows


def brute_force(rows, k):
    points = np.array([r[1:] for r in rows])
    found = {}
    for key, *point in rows:
        far = ((points - point) ** 2).sum(axis=1)
        found[key] = [o for _, o in sorted((d, r[0]) for d, r in zip(far, rows) if r[0] != key)][:k]
    return found


@pytest.mark.parametrize("rows_per_box", [10, 4000])
def test_equals_search_of_all_pairs(spark, rows_per_box):
    rng = np.random.default_rng(3)
    spread = rng.integers(-20, 20, (250, 3))  # whole numbers, so many distances tie
    flags = np.column_stack([rng.integers(0, 2, 40), np.zeros((40, 2), int)])  # two points that many rows share
    far = np.array([[1000, 1000, 1000]])
    rows = [(f"r{i:03}", *map(float, p)) for i, p in enumerate(np.vstack([spread, flags, far]))]
    df = spark.createDataFrame(rows, "id string, x double, y double, z double")
    found = {r.id: r.neighbours for r in nearest_rows(df, "id", ["x", "y", "z"], 4, rows_per_box).collect()}
    assert found == brute_force(rows, 4)


def test_few_rows(spark):
    df = spark.createDataFrame([(2, 0.0), (1, -0.0), (3, 5.0)], "id long, x double")
    assert {r.id: r.neighbours for r in nearest_rows(df, "id", ["x"], 5).collect()} == {1: [2, 3], 2: [1, 3], 3: [1, 2]}
    assert [r.neighbours for r in nearest_rows(df.where("id = 3"), "id", ["x"]).collect()] == [[]]
    assert nearest_rows(df.limit(0), "id", ["x"]).count() == 0
