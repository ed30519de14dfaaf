"""Nearest neighbours by cosine through low-dimensional stable projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Dimensions of the projections; the closed form of the test needs an even number.
PROJECTED = 8
#: Vectors in one tree, and in one of its leaves.
TREE_ROWS, LEAF_ROWS = 50_000, 128
#: Queries that are sent to all tasks at once.
QUERY_ROWS = 20_000


def chi_square(x: float, freedom: int = PROJECTED) -> float:
    """The distribution function for an even number of degrees of freedom."""
    if x > 700:
        return 1.0
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """The leaves of a kd-tree: rows split at the median of their widest dimension."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def cosines(rows: np.ndarray, norms: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision, summed alike for every row so that equal vectors tie."""
    return (rows * query).sum(axis=1) / (norms * np.sqrt((query * query).sum()))


class ProjectionIndex:
    """A kd-tree over Gaussian projections of unit vectors."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(keys, kind="stable")
        keys, vectors = keys[order], vectors[order]
        # of equal vectors, only the k + 1 smallest keys can be among k neighbours
        _, group = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}")[:, 0], return_inverse=True)
        together = np.argsort(group, kind="stable")
        begins = np.flatnonzero(np.diff(group[together], prepend=-1))
        rank = np.arange(len(together)) - np.repeat(begins, np.diff(np.append(begins, len(together))))
        chosen = np.sort(together[rank <= k])
        keys, vectors = keys[chosen], vectors[chosen]
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.axes = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTED))
        points = (vectors / norms[:, None]) @ self.axes
        leaves = kd_leaves(points)
        order = np.concatenate(leaves)
        self.keys, self.vectors, self.norms, self.k = keys[order], vectors[order], norms[order], k
        self.ends = np.cumsum([len(x) for x in leaves])
        self.low = np.array([points[x].min(axis=0) for x in leaves])
        self.high = np.array([points[x].max(axis=0) for x in leaves])

    def search(self, key: int, query: np.ndarray, confidence: float) -> list[tuple[int, float]]:
        """Leaves are verified by growing projected distance, until a closer vector
        would have shown up with probability ``confidence``."""
        point = query / np.sqrt((query * query).sum()) @ self.axes
        bounds = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)
        best, done, step = [], 0, 4
        order = np.argsort(bounds, kind="stable")
        while done < len(order):
            if len(best) == self.k:
                reach = max(2 - 2 * best[-1][1], 1e-12)
                if bounds[order[done]] > 0 and chi_square(bounds[order[done]] / reach) >= confidence:
                    break
            rows = np.concatenate([np.arange(self.ends[x - 1] if x else 0, self.ends[x]) for x in order[done:done + step]])
            rows = rows[self.keys[rows] != key]
            scores = cosines(self.vectors[rows], self.norms[rows], query)
            top = np.lexsort((self.keys[rows], -scores))[:self.k]
            best = sorted([*best, *zip(self.keys[rows[top]].tolist(), scores[top].tolist())], key=lambda x: (-x[1], x[0]))[:self.k]
            done, step = done + step, 2 * step
        return best


def _usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows with a vector of finite components, not all of them zero or null."""
    whole = F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.select(F.col(key).cast("bigint").alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(
        whole & F.exists(vector, lambda x: x != 0))


def nearest_vectors(candidates: DataFrame, queries: DataFrame, k: int = 5, confidence: float = 0.98,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest candidates by cosine of each query: ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller key.

    Each task indexes its candidates in trees of bounded size. Queries go to all
    tasks in blocks of at most about QUERY_ROWS rows, and each task returns its best
    ``k`` for each query. Recall depends on ``confidence``; scores are exact. A query
    doesn't find the row with its own key. Vectors that are null, zero or hold null or
    non-finite components take no part; all vectors must have the same length.
    """
    queries = _usable(queries, key, vector)
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    parts = [_search(_usable(candidates, key, vector), queries.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == b), k, confidence)
             for b in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(candidates: DataFrame, queries: DataFrame, k: int, confidence: float) -> DataFrame:
    asked = queries.distinct().orderBy("key").collect()
    shared = candidates.sparkSession.sparkContext.broadcast(
        (np.array([r.key for r in asked], np.int64), np.array([r.vector for r in asked], float)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TREE_ROWS:
                yield answers(held)
                held = []
        if sum(b.num_rows for b in held):
            yield answers(held)

    def answers(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        keys = table.column(0).to_numpy()
        vectors = table.column(1).combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
        index = ProjectionIndex(keys, vectors, k)
        found = [(q, key, score) for q, v in zip(*shared.value) for key, score in index.search(q, v, confidence)]
        columns = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                          ["query_id", "vec_id", "score"])

    return candidates.mapInArrow(run, "query_id bigint, vec_id bigint, score double")
