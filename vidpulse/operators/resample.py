"""Oversampling of rare target ranges for regression (after Torgo, Ribeiro,
Pfahringer and Branco, 2013): synthetic rows lie between a rare row and one of the
rare rows most like it.

Randomness comes from hashes of the key and the seed, so results do not depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.operators.neighbours import nearest_rows
from vidpulse.operators.ordering import exact_quantiles, seeded_key
from vidpulse.operators.preprocess import fit_standardizer, impute_exprs, standardized_exprs


def _uniform(seed: int, *cols: str) -> Column:
    """A repeatable uniform number in (0, 1) from the hash of the columns."""
    return (F.pmod(seeded_key(seed, *cols), F.lit(1 << 30)).cast("double") + 0.5) / float(1 << 30)


def between_neighbours(rare: DataFrame, key: str, standard: dict, target: str, k: int = 5, per_row: int = 1,
                       whole: Sequence[str] = (), seed: int = 42) -> DataFrame:
    """``per_row`` synthetic rows for each row of ``rare``, at a random place between it
    and one of its ``k`` nearest rows by the features of ``standard``, a fitted
    standardiser.

    Missing features take their fills. Features in ``whole`` can't lie between two
    values, so they are those of the nearer parent. ``parent`` and ``neighbour`` name
    both parents. A row alone in ``rare`` has no neighbour and yields nothing.
    """
    filled = impute_exprs(standard["imputer"])
    near = nearest_rows(rare.select(key, *(c.alias(f) for f, c in standardized_exprs(standard).items())), key, standard["features"], k)
    parents = near.where(F.size("neighbours") > 0).select(
        F.col(key).alias("parent"), "neighbours", F.explode(F.sequence(F.lit(0), F.lit(per_row - 1))).alias("copy"))
    parents = parents.select("parent", "copy", _uniform(seed + 1, "parent", "copy").alias("way"), F.get(
        "neighbours", F.floor(_uniform(seed, "parent", "copy") * F.size("neighbours")).cast("int")).alias("neighbour"))
    values = F.struct(F.col(target).cast("double").alias(target), *(c.alias(f) for f, c in filled.items()))
    pairs = parents.join(rare.select(F.col(key).alias("parent"), values.alias("a")), "parent").join(
        rare.select(F.col(key).alias("neighbour"), values.alias("b")), "neighbour")

    def between(name: str) -> Column:
        a, b = F.col("a")[name], F.col("b")[name]
        return F.when(F.col("way") < 0.5, a).otherwise(b) if name in whole else a + F.col("way") * (b - a)

    return pairs.select(F.concat(F.col("parent").cast("string"), F.lit("#s"), "copy").alias(key),
                        *(between(f).alias(f) for f in [*filled, target]), "parent", "neighbour", F.lit(True).alias("synthetic"))


def with_synthetic(df: DataFrame, synthetic: DataFrame, key: str, features: Sequence[str], target: str) -> DataFrame:
    """``df`` with the synthetic rows added; its own rows have no parents."""
    numbers = [F.col(c).cast("double").alias(c) for c in [*features, target]]
    return df.select(F.col(key).cast("string").alias(key), *numbers, F.lit(False).alias("synthetic")).unionByName(
        synthetic, allowMissingColumns=True)


def oversample_rare(df: DataFrame, key: str, features: Sequence[str], target: str, tail: float = 0.1,
                    k: int = 5, per_row: int = 1, whole: Sequence[str] = (), seed: int = 42) -> DataFrame:
    """Originals plus synthetic rows inside the lowest and the highest ``tail`` of the
    target, with a ``synthetic`` flag and both parents."""
    limits = {r["p"]: r["value"] for r in exact_quantiles(df, [], target, [tail, 1 - tail]).collect()}
    standard = fit_standardizer(df, features)
    sides = [F.col(target) <= limits.get(tail), (F.col(target) >= limits.get(1 - tail)) & (F.col(target) > limits.get(tail))]
    low, high = (between_neighbours(df.where(side), key, standard, target, k, per_row, whole, seed) for side in sides)
    return with_synthetic(df, low.unionByName(high), key, features, target)
