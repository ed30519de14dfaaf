"""The network against numeric gradients, windows, held-out accuracy and odd rows."""

import numpy as np

from vidpulse.llm.queries import score_documents
from vidpulse.llm.toxicity import STRIDE, WINDOW, WindowNetwork, score_toxicity, windows


def test_windows_cover_every_word():
    at, of = windows(np.array([0, 5, 5, 5 + 3 * WINDOW]))
    assert set(at[at >= 0]) == set(range(5 + 3 * WINDOW))
    assert of.tolist()[:2] == [0, 1] and (np.diff(at[of == 2][:, 0]) == STRIDE).all()


def test_learning_follows_the_gradient():
    network, words = WindowNetwork(), ["one", "two", "three", "four"]
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    at = np.full((3, WINDOW), -1)
    at[0, :5], at[1, :2], at[2] = [0, 1, 2, 1, 3], [3, 0], np.arange(WINDOW) % 4
    y = np.array([1.0, 0.0, 1.0])

    def loss():
        logits = network.forward(network.vectors(words)[0].astype(float), at)
        return float(np.mean(np.log1p(np.exp(logits)) - y * logits))

    before = {k: v.copy() for k, v in network.p.items()}
    numeric = {}
    for name in before:
        place = tuple(n // 2 for n in before[name].shape) if name != "table" else (int(network.vectors(words)[1][0][0]), 3)
        values = []
        for step in (1e-3, -1e-3):
            network.p[name] = before[name].copy()
            network.p[name][place] += step
            values.append(loss())
        network.p[name] = before[name].copy()
        numeric[name] = (place, (values[0] - values[1]) / 2e-3)
    network.learn(*network.vectors(words), at, y, 0.0)
    for name, (place, slope) in numeric.items():
        assert abs(network.means[name][0][place] * 10 - slope) < 1e-3 + 0.02 * abs(slope), name


def test_held_out_accuracy(spark, small_root):
    root = small_root.replace("sf0.001", "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in score_documents(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 400 and np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.98


def test_odd_rows(spark, docs, empty):
    labels = spark.createDataFrame([(40, 1), (50, 0), (60, 0)], "doc_id bigint, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(found) == docs.count() and all(0 <= s <= 1 for s in found.values()) and found[0] == found[10]
    assert score_toxicity(empty, labels).count() == 0
