"""Networks: gradients against finite differences, training, search designs and saved weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidpulse.operators import neural
from vidpulse.operators.neural import Design, Training
from vidpulse.plans.networks import draw_designs


@pytest.mark.parametrize("dropout", [0.0, 0.4])
def test_gradient_is_the_slope_of_the_error(dropout):
    sizes, rng = [3, 5, 4, 1], np.random.default_rng(1)
    x, y = rng.normal(size=(7, 3)), rng.normal(size=7)
    weights = neural.first_weights(sizes, 0.5, 2).astype(float)
    weights += rng.normal(scale=0.1, size=weights.shape)  # no output lies on the bend at 0, where the error has no slope

    def slopes(w):
        return neural.gradient(w, sizes, x, y, dropout, np.random.default_rng(3))

    def error(w):  # the same outputs are left out each time
        draws, h = np.random.default_rng(3), x
        *hidden, (m, b) = neural.layers_of(w, sizes)
        for a, c in hidden:
            h = np.maximum(h @ a + c, 0)
            if dropout:
                h = h * (draws.random(h.shape, np.float32) >= dropout) / (1 - dropout)
        return np.mean(((h @ m + b)[:, 0] - y) ** 2)

    steps = np.eye(len(weights)) * 1e-6
    want = [(error(weights + s) - error(weights - s)) / 2e-6 for s in steps]
    np.testing.assert_allclose(slopes(weights), want, rtol=1e-3, atol=1e-5)


def test_networks_learn_from_several_tasks_and_survive_saving(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neural, "ROWS_PER_TASK", 500)
    rows = spark.range(1000).select("id", (F.col("id") % 4).cast("int").alias("fold"), F.randn(1).alias("a"), F.randn(2).alias("b"))
    rows = rows.withColumn("y", F.when(F.col("id") != 3, 3 + F.abs("a") - F.col("b"))).cache()
    inputs, design = {"a": F.col("a"), "b": F.when(F.col("id") != 5, F.col("b"))}, Design((16, 8), 0.0, 0.01, 32)
    first, other = neural.train_networks(rows, [Training(design, 0, 12), Training(design, None, 3)], inputs, "y", F.col("fold"))
    assert first.loss < 0.2 and 0 < first.epochs <= 12  # the variance of y is about 1.4
    assert other.loss is None and other.epochs == 3
    neural.save_network(spark, str(tmp_path / "network"), first, design, {"features": ["a", "b"]}, {})
    weights, units, standardizer = neural.load_network(spark, str(tmp_path / "network"))
    assert standardizer == {"features": ["a", "b"]}
    scored = neural.predict(rows.where("fold = 0"), weights, units, inputs, ["y"])
    assert scored.agg(F.avg(F.pow(F.col("y") - F.col("predicted_log"), 2))).first()[0] == pytest.approx(first.loss, rel=1e-3)


def test_drawn_designs_differ_and_stay_in_bounds():
    designs = draw_designs(30, 42)
    assert len(set(designs)) == 30 and designs == draw_designs(30, 42)
    for d in designs:
        assert 1 <= len(d.units) <= 4 and all(u % 64 == 0 and 64 <= u <= 512 for u in d.units)
        assert 0 <= d.dropout <= 0.5 and 1e-5 <= d.learning_rate <= 1e-2 and d.batch_size in (64, 128, 256, 512)
