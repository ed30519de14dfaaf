"""Repeatable splits and folds. Membership comes from a seeded hash of the
key and the global range sort, so it does not depend on partitioning, and
split sizes are exact."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.times import upload_epoch
from vidpulse.operators.ordering import position_within, seeded_key, with_position


def chronological_split(rows: DataFrame, fractions: tuple[float, float] = (0.75, 0.10),
                        rounding: str = "floor", time_col: str = "published_at") -> DataFrame:
    """Oldest rows train, the next validation, the newest test.

    Order: upload instant (unparseable last), then video_id. With ``floor``
    the cuts are floor(f_train n) and floor(f_val n); with ``ceil_holdout``
    validation and test sizes are ceil(f_val n) and ceil(f_test n) with
    f_test = 1 - f_train - f_val. Adds ``position`` and ``split``.
    """
    ordered = rows.withColumn("_t", upload_epoch(time_col))
    ranked = with_position(ordered, [F.col("_t").asc_nulls_last(), F.col("video_id")], "position")
    n = ranked.agg(F.count(F.lit(1))).scalar()
    if rounding == "floor":
        # the small offset keeps an exact product such as 0.1 * 1340 from flooring one short
        n_train = F.floor(n * fractions[0] + 1e-9)
        n_val = F.floor(n * fractions[1] + 1e-9)
    else:
        n_val = F.ceil(n * fractions[1] - 1e-9)
        n_test = F.ceil(n * (1 - fractions[0] - fractions[1]) - 1e-9)
        n_train = n - n_val - n_test
    pos = F.col("position")
    split = F.when(pos <= n_train, "train").when(pos <= n_train + n_val, "validation").otherwise("test")
    return ranked.withColumn("split", split).drop("_t")


def random_split(rows: DataFrame, holdout: float = 0.25, test_share: float = 0.6, seed: int = 42,
                 key: str = "video_id") -> DataFrame:
    """Exact-size random split: held = ceil(holdout n), test = ceil(test_share
    held), validation = held - test, train = n - held."""
    ranked = with_position(rows.withColumn("_h", seeded_key(seed, key)), ["_h", key], "_pos")
    n = ranked.agg(F.count(F.lit(1))).scalar()
    held = F.ceil(n * holdout - 1e-9)
    test = F.ceil(held * test_share - 1e-9)
    n_train = n - held
    pos = F.col("_pos")
    split = F.when(pos <= n_train, "train").when(pos <= n_train + (held - test), "validation").otherwise("test")
    return ranked.withColumn("split", split).drop("_h", "_pos")


def _quotas(counts: dict, share: float) -> dict:
    """Largest-remainder test quotas: each within 1 of share * count, summing
    to ceil(share * total)."""
    total = sum(counts.values())
    target = math.ceil(share * total - 1e-9)
    base = {k: math.floor(share * c + 1e-12) for k, c in counts.items()}
    rest = target - sum(base.values())
    order = sorted(counts, key=lambda k: (-(share * counts[k] - base[k]), str(k)))
    for k in order[:rest]:
        if share * counts[k] - base[k] > 1e-12:
            base[k] += 1
    return base


def stratified_split(rows: DataFrame, stratum: str, share: float = 0.2, seed: int = 42,
                     key: str = "video_id") -> DataFrame:
    """Train/test split keeping class shares: per class the test count is
    within 1 of share * count; test rows total ceil(share * n)."""
    counts = {r[stratum]: r["count"] for r in rows.groupBy(stratum).count().collect()}  # one row per class
    quotas = _quotas(counts, share)
    quota_col = F.lit(None).cast("bigint")
    for k, q in quotas.items():
        quota_col = F.when(F.col(stratum).eqNullSafe(F.lit(k)), F.lit(q)).otherwise(quota_col)
    ranked = position_within(rows.withColumn("_h", seeded_key(seed, key)), [stratum], ["_h", key], "_pos")
    return (ranked.withColumn("split", F.when(F.col("_pos") <= quota_col, "test").otherwise("train"))
            .drop("_h", "_pos", "_vp_n"))


def assign_folds(rows: DataFrame, k: int = 5, seed: int = 42, key: str = "video_id", mode: str = "shuffled",
                 order: list[str] | None = None, stratum: str | None = None) -> DataFrame:
    """Folds 0..k-1 of near-equal size.

    ``shuffled``: seeded hash order, folds below n mod k hold one row more.
    ``contiguous``: consecutive blocks of ``order`` (ceil(n / k) rows each,
    the last ones smaller). ``stratified``: within each ``stratum`` the
    seeded order is dealt round-robin, so every fold keeps the class shares.
    """
    if mode == "contiguous":
        ranked = with_position(rows, [*(order or []), key], "_pos")
        n = ranked.agg(F.count(F.lit(1))).scalar()
        size = F.ceil(n / F.lit(float(k)))
        return ranked.withColumn("fold", F.floor((F.col("_pos") - 1) / size).cast("int")).drop("_pos")
    if mode == "stratified":
        ranked = position_within(rows.withColumn("_h", seeded_key(seed, key)), [stratum], ["_h", key], "_pos")
        return ranked.withColumn("fold", F.pmod(F.col("_pos") - 1, F.lit(k)).cast("int")) \
            .drop("_h", "_pos", "_vp_n")
    ranked = with_position(rows.withColumn("_h", seeded_key(seed, key)), ["_h", key], "_pos")
    return ranked.withColumn("fold", F.pmod(F.col("_pos") - 1, F.lit(k)).cast("int")).drop("_h", "_pos")
