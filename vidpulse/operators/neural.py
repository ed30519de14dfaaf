"""Feed-forward ReLU networks with dropout, many trained at once on rows that stay distributed.

Each epoch is one Spark job for all networks still in training. Every task goes through its
rows in mini-batches, for each network from that network's shared weights. The weights that
the tasks end with are averaged on executors, so one vector per network reaches the driver
however many rows there are. Small tables have few tasks of rows, so there the networks are
dealt to several tasks per part of the rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000
# Standardised inputs further out than this are moved in, so that no single row drives a step.
WIDEST_INPUT = 6.0


class Design(NamedTuple):
    units: tuple[int, ...]
    dropout: float = 0.0
    learning_rate: float = 0.001
    batch_size: int = 128


class Training(NamedTuple):
    """A network to train on all folds but ``held_out``, which says when to stop."""
    design: Design
    held_out: int | None
    epochs: int = 100


class Trained(NamedTuple):
    weights: np.ndarray
    epochs: int
    loss: float | None  # lowest mean squared error on the fold held out


def layers_of(weights: np.ndarray, sizes: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of a flat vector as one matrix and one bias per layer."""
    layers, at = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        layers.append((weights[at:at + a * b].reshape(a, b), weights[at + a * b:at + a * b + b]))
        at += a * b + b
    return layers


def first_weights(sizes: Sequence[int], mean: float, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    weights = np.zeros(sum(a * b + b for a, b in zip(sizes[:-1], sizes[1:])), np.float32)
    for matrix, bias in layers_of(weights, sizes):
        matrix[:] = rng.normal(scale=math.sqrt(2 / len(matrix)), size=matrix.shape)
    matrix *= 0.1  # start near the mean
    bias[:] = mean
    return weights


def outputs(weights: np.ndarray, sizes: Sequence[int], x: np.ndarray) -> np.ndarray:
    *hidden, (matrix, bias) = layers_of(weights, sizes)
    for m, b in hidden:
        x = np.maximum(x @ m + b, 0)
    return (x @ matrix + bias)[:, 0]


def gradient(weights: np.ndarray, sizes: Sequence[int], x: np.ndarray, y: np.ndarray, dropout: float = 0.0,
             rng: np.random.Generator | None = None) -> np.ndarray:
    """Gradient of the mean squared error, with a share of hidden outputs left out at random."""
    layers, inputs = layers_of(weights, sizes), [x]
    for m, b in layers[:-1]:
        h = np.maximum(inputs[-1] @ m + b, 0)
        if dropout:
            h *= (rng.random(h.shape, np.float32) >= dropout) / np.float32(1 - dropout)
        inputs.append(h)
    m, b = layers[-1]
    back = (2 / len(y)) * (inputs[-1] @ m + b - y[:, None])
    slopes = np.empty_like(weights)
    for i, (down, across) in reversed(list(enumerate(layers_of(slopes, sizes)))):
        down[:], across[:] = inputs[i].T @ back, back.sum(0)
        if i:
            back = (back @ layers[i][0].T) * (inputs[i] > 0)
            if dropout:
                back /= np.float32(1 - dropout)
    return slopes


class Adam:
    """Steps of one task through one epoch. Moments start afresh, so that only weights travel."""

    def __init__(self, size: int, rate: float):
        self.rate, self.steps = rate, 0
        self.mean, self.square = np.zeros(size, np.float32), np.zeros(size, np.float32)

    def step(self, weights: np.ndarray, slopes: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (slopes - self.mean)
        self.square += 0.001 * (slopes * slopes - self.square)
        scale = self.rate * math.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        weights -= scale * self.mean / (np.sqrt(self.square) + 1e-8)


def _one_epoch(shared, sizes: dict[int, list[int]], trainings: dict[int, Training], epoch: int):
    """Of each network: its error on the rows held out, then its weights after the task's other rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = {k: w.copy() for k, w in shared.value.items()}
        steps = {k: Adam(len(w), trainings[k].design.learning_rate) for k, w in weights.items()}
        rngs = {k: np.random.default_rng([k, epoch]) for k in weights}
        seen, missed, tested = dict.fromkeys(weights, 0), dict.fromkeys(weights, 0.0), dict.fromkeys(weights, 0)
        for rows in batches:
            x, y, fold = np.stack(rows["x"]).astype(np.float32), rows["y"].to_numpy(np.float32), rows["fold"].to_numpy()
            for k, w in weights.items():
                design, held_out, _ = trainings[k]
                if held_out is not None:
                    test = fold == held_out
                    error = outputs(shared.value[k], sizes[k], x[test]) - y[test]
                    missed[k] += float(error @ error)
                    tested[k] += len(error)
                own = np.arange(len(y)) if held_out is None else np.flatnonzero(~test)
                order = rngs[k].permutation(own)
                for at in range(0, len(order), design.batch_size):
                    some = order[at:at + design.batch_size]
                    steps[k].step(w, gradient(w, sizes[k], x[some], y[some], design.dropout, rngs[k]))
                seen[k] += len(order)
        for k, w in weights.items():
            yield pd.DataFrame({"network": [k], "weights": [w.tobytes()], "seen": [seen[k]], "missed": [missed[k]], "tested": [tested[k]]})
    return run


def _averaged(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean weights per network, each task's counting as much as the rows it saw."""
    sums: dict[int, list] = {}
    for part in parts:
        for r in part.itertuples():
            total = sums.setdefault(r.network, [0.0, 0, 0.0, 0])
            new = (np.frombuffer(r.weights, np.float32) * np.float64(r.seen), r.seen, r.missed, r.tested)
            sums[r.network] = [a + b for a, b in zip(total, new)]
    for k, (weights, seen, missed, tested) in sums.items():
        mean = (weights / max(seen, 1)).astype(np.float32).tobytes()
        yield pd.DataFrame({"network": [k], "weights": [mean], "seen": [seen], "missed": [missed], "tested": [tested]})


def _dealt(networks: dict[int, np.ndarray], hands: int) -> list[dict[int, np.ndarray]]:
    """Networks in ``hands`` groups of about the same work."""
    groups: list[dict] = [{} for _ in range(min(hands, len(networks)))]
    for k in sorted(networks, key=lambda k: -len(networks[k])):
        min(groups, key=lambda g: sum(map(len, g.values())))[k] = networks[k]
    return groups


def train_networks(rows: DataFrame, trainings: Sequence[Training], inputs: dict[str, Column], target: str,
                   fold: Column | None = None, patience: int = 10, seed: int = 42) -> list[Trained]:
    """Train all networks on the squared error of ``target``; rows without a target are left out.

    A network with a fold held out ends after ``patience`` epochs without a lower error on it
    and keeps its best weights. The others run through all their epochs.
    """
    spark = rows.sparkSession
    # Spark runs a task per core, so matrix products must not start threads of their own.
    spark.sparkContext.environment.setdefault("OPENBLAS_NUM_THREADS", "1")
    x = F.array(*[bounded(c) for c in inputs.values()])
    data = rows.select(x.alias("x"), F.col(target).cast("double").alias("y"), (F.lit(0) if fold is None else fold).alias("fold"))
    data = data.where("y is not null and not isnan(y)")
    count, mean = data.agg(F.count("*"), F.avg("y")).first()
    if not count:
        raise ValueError("no rows with a target to train on")
    tasks = math.ceil(count / ROWS_PER_TASK)
    data = data.repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    hands = math.ceil(spark.sparkContext.defaultParallelism / tasks)
    todo = dict(enumerate(trainings))
    sizes = {k: [len(inputs), *t.design.units, 1] for k, t in todo.items()}
    active = {k: first_weights(sizes[k], mean, seed + k) for k in todo}
    best = {k: Trained(w, 0, None) for k, w in active.items()}
    schema = "network int, weights binary, seen long, missed double, tested long"
    for epoch in range(max(t.epochs for t in trainings) + 1):  # the last job only reads the last weights' errors
        shared = [spark.sparkContext.broadcast(group) for group in _dealt(active, hands)]
        parts = [data.mapInPandas(_one_epoch(s, sizes, todo, epoch), schema) for s in shared]
        found = reduce(DataFrame.union, parts).repartition("network").mapInPandas(_averaged, schema).collect()
        for r in found:
            k, loss = r.network, r.missed / r.tested if r.tested else None
            if todo[k].held_out is None or loss is None:
                best[k] = Trained(active[k], epoch, None)
            elif best[k].loss is None or loss < best[k].loss:
                best[k] = Trained(active[k], epoch, loss)
            active[k] = np.frombuffer(r.weights, np.float32)
            if epoch >= todo[k].epochs or epoch - best[k].epochs >= patience:
                del active[k]
        for s in shared:
            s.destroy()
        if not active:
            break
    data.unpersist()
    return [best[k] for k in todo]


def bounded(value: Column) -> Column:
    """A standardised input within ``WIDEST_INPUT``, 0 if missing."""
    value = F.coalesce(F.nanvl(value.cast("double"), F.lit(0.0)), F.lit(0.0))
    return F.greatest(F.least(value, F.lit(WIDEST_INPUT)), F.lit(-WIDEST_INPUT))


def predict(rows: DataFrame, weights: np.ndarray, units: Sequence[int], inputs: dict[str, Column], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` and ``predicted_log``."""
    sizes = [len(inputs), *units, 1]
    shared = rows.sparkSession.sparkContext.broadcast(weights)
    data = rows.select(*keep, F.array(*[bounded(c) for c in inputs.values()]).alias("x"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            x = np.stack(part.pop("x")).astype(np.float32)
            yield part.assign(predicted_log=outputs(shared.value, sizes, x).astype(float))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)
    return data.mapInPandas(run, f"{schema}, predicted_log double")


def save_network(spark: SparkSession, path: str, network: Trained, design: Design, standardizer: dict, metrics: dict) -> None:
    """Weights, design, fills, scaling, feature order and metrics in one new folder."""
    row = (list(design.units), network.weights.tobytes(), json.dumps(design._asdict()), json.dumps(standardizer), json.dumps(metrics))
    spark.createDataFrame([row], "units array<int>, weights binary, design string, standardizer string, metrics string") \
        .coalesce(1).write.parquet(path)


def load_network(spark: SparkSession, path: str) -> tuple[np.ndarray, list[int], dict]:
    """Weights, units per layer and standardizer of a saved network."""
    saved = spark.read.parquet(path).first()
    return np.frombuffer(saved.weights, np.float32), saved.units, json.loads(saved.standardizer)
