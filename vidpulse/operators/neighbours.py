"""Exact nearest rows by Euclidean distance, without comparing all pairs.

Space is cut into boxes of near-equal row counts, by medians of a sample that holds a
few rows per box. Each row first looks in its own box. How far its neighbours are
there tells which other boxes could hold nearer ones, and only these are searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.operators.ordering import first_n_per_key, seeded_key
from vidpulse.session import saved

ROWS_PER_BOX = 4_000
SAMPLE_PER_BOX = 32
#: Numbers in one block of distances, so that a task's memory stays bounded.
BLOCK = 4_000_000


class Boxes:
    """A balanced tree of cuts: node ``i`` sends values above ``cut[i]`` of dimension
    ``dim[i]`` to node ``2i + 2`` and others to ``2i + 1``."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, width = depth, sample.shape[1]
        self.dim, self.cut = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1)
        parts, low, high = [sample], [np.full(width, -np.inf)], [np.full(width, np.inf)]
        for node in range(2**depth - 1):  # parents come before their children
            rows = parts[node]
            dim = int(np.argmax(rows.var(axis=0))) if len(rows) else 0
            values = np.sort(rows[:, dim])
            cut = values[(len(values) - 1) // 2] if len(values) else 0.0
            if len(values) and cut == values[-1]:  # more than half share the top value: cut below it
                cut = values[max(np.searchsorted(values, cut) - 1, 0)]
            self.dim[node], self.cut[node] = dim, cut
            above = rows[:, dim] > cut
            left_high, right_low = high[node].copy(), low[node].copy()
            left_high[dim], right_low[dim] = min(cut, high[node][dim]), max(cut, low[node][dim])
            parts += [rows[~above], rows[above]]
            low += [low[node], right_low]
            high += [left_high, high[node]]
            parts[node] = None
        self.low, self.high = np.array(low[2**depth - 1:]), np.array(high[2**depth - 1:])

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.dim[node]] > self.cut[node])
        return node - (2**self.depth - 1)

    def within(self, point: np.ndarray, distance: float) -> np.ndarray:
        """The boxes that reach into a ball around ``point``."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0.0)
        return np.flatnonzero(_sum_of_squares(gap) <= distance)


def _sum_of_squares(gaps: np.ndarray) -> np.ndarray:
    """Over the last axis in a fixed order, so that equal distances are equal numbers."""
    total = np.zeros(gaps.shape[:-1])
    for i in range(gaps.shape[-1]):
        total += gaps[..., i] ** 2
    return total


def _nearest(queries: np.ndarray, rows: pd.DataFrame, n: int) -> Iterator[tuple[list, list]]:
    """For each query the squared distances and keys of its ``n`` nearest, ties to the smaller key."""
    by_key = rows[["point", "keys"]].explode("keys").sort_values("keys")
    points, keys = np.stack(by_key["point"]), by_key["keys"].to_numpy()
    step = max(1, BLOCK // points.size)
    for start in range(0, len(queries), step):
        far = _sum_of_squares(queries[start:start + step, None, :] - points[None])
        limit = np.partition(far, n - 1, axis=1)[:, n - 1] if far.shape[1] > n else np.full(len(far), np.inf)
        for distances, most in zip(far, limit):
            near = np.flatnonzero(distances <= most)
            near = near[np.argsort(distances[near], kind="stable")][:n]
            yield distances[near].tolist(), keys[near].tolist()


def nearest_rows(rows: DataFrame, key: str, features: Sequence[str], k: int = 5, rows_per_box: int = ROWS_PER_BOX) -> DataFrame:
    """``key`` and ``neighbours``: the keys of the ``k`` other rows nearest to each row,
    nearest first, ties to the smaller key; all others if there are fewer.

    Keys must be unique and features finite. Rows at the same point are searched once,
    and never more than ``k + 1`` of them are kept there, however many there are.
    """
    n, kind = k + 1, rows.schema[key].dataType.simpleString()  # a row finds itself too
    # adding 0.0 turns -0.0 into 0.0
    placed = rows.select(key, F.array(*(F.col(f).cast("double") + 0.0 for f in features)).alias("point"))
    points = saved(first_n_per_key(placed, "point", [key], n, salt_col=seeded_key(0, key))
                   .groupBy("point").agg(F.collect_list(key).alias("keys")), "points")
    depth = max(0, math.ceil(math.log2(max(points.count(), 1) / rows_per_box)))
    sample = points.orderBy(seeded_key(1, "point"), "point").limit(SAMPLE_PER_BOX * 2**depth).select("point").collect() if depth else []
    boxes = Boxes(np.array([r.point for r in sample]).reshape(-1, len(features)), depth)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(box=boxes.of(np.stack(batch["point"])))

    def own_box(batch: pd.DataFrame) -> pd.DataFrame:
        queries, own = np.stack(batch["point"]), batch["box"].iloc[0]
        found = list(_nearest(queries, batch, n))
        others = [np.setdiff1d(boxes.within(q, far[-1] if len(far) == n else np.inf), [own]).tolist()
                  for q, (far, _) in zip(queries, found)]
        return pd.DataFrame({"point": batch["point"].to_numpy(), "far": [f for f, _ in found], "near": [k for _, k in found], "others": others})

    def other_box(visits: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        found = list(_nearest(np.stack(visits["point"]), batch, n)) if len(visits) and len(batch) else []
        return pd.DataFrame({"point": visits["point"].to_numpy()[:len(found)], "far": [f for f, _ in found], "near": [k for _, k in found]})

    schema = f"point array<double>, far array<double>, near array<{kind}>"
    boxed = points.mapInPandas(assign, f"point array<double>, keys array<{kind}>, box int")
    found = boxed.groupBy("box").applyInPandas(own_box, f"{schema}, others array<int>")
    if depth:
        boxed, found = saved(boxed, "boxed-points"), saved(found, "own-box")
        visits = found.select("point", F.explode("others").alias("box"))
        # a box in the middle is visited by many rows, so its visits are split; one row per box
        parts = F.broadcast(visits.groupBy("box").agg(F.ceil(F.count("*") / rows_per_box).cast("int").alias("parts")))
        visits = saved(visits.join(parts, "box").withColumn("part", F.pmod(F.xxhash64("point"), "parts").cast("int")), "visits")
        copies = boxed.join(parts, "box").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        found = found.drop("others").unionByName(
            visits.groupBy("box", "part").cogroup(copies.groupBy("box", "part")).applyInPandas(other_box, schema))
    met = F.flatten(F.collect_list(F.arrays_zip("far", "near")))
    nearest = found.groupBy("point").agg(F.slice(F.array_sort(met), 1, n)["near"].alias("near"))
    return placed.join(nearest, "point").select(key, F.slice(F.array_remove("near", F.col(key)), 1, k).alias("neighbours"))
