"""Neighbours against all pairs: recall, exact scores, ties and odd vectors."""

import numpy as np

from vidpulse.llm.queries import nearest_embeddings
from vidpulse.llm.vector_search import nearest_vectors


def plain(keys, vectors, query, own, k):
    scores = (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))
    order = [i for i in np.lexsort((keys, -scores)) if keys[i] != own][:k]
    return [(int(keys[i]), float(scores[i])) for i in order]


def test_recall_and_scores(spark, small_root):
    root = small_root.replace("sf0.001", "sf0.01")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    keys, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in nearest_embeddings(spark, root).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    asked = [i for i, k in enumerate(keys) if k % 50 == 0]
    assert len(found) == len(asked)
    hits = 0
    for i in asked:
        want = plain(keys, vectors, vectors[i], keys[i], 5)
        hits += len({k for k, _ in want} & {k for k, _ in found[keys[i]]})
        assert all(abs(dict(want).get(k, s) - s) < 1e-12 for k, s in found[keys[i]])
    assert hits >= 0.95 * 5 * len(asked)


def test_odd_vectors_and_ties(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(20)] + [(20, [2.0, 4.0, 6.5]), (21, None), (22, [0.0, 0.0, 0.0]),
                                                        (23, [1.0, None, 2.0]), (24, [float("nan"), 1.0, 1.0]), (25, [-1.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(3)
    found = nearest_vectors(df, df.where("vec_id in (0, 21, 22, 23, 24, 25)"), 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found][:3] == [(0, 1), (0, 2), (0, 3)]
    assert {r.query_id for r in found} == {0, 25}
    assert nearest_vectors(df.limit(0), df.limit(0)).count() == 0
    assert [r.vec_id for r in nearest_vectors(df.where("vec_id > 19"), df.where("vec_id = 20"), 3).collect()] == [25]
