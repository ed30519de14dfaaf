"""Order-dependent operators that scale: global positions, per-group ranks,
bounded top-n per key and exact quantiles.

None of them uses a window without ``partitionBy`` on a full table or a window
whose partition is a whole (possibly hot) group. Global order comes from a
range-partitioned sort: each range partition numbers its rows locally and a
tiny table of per-partition counts (one row per partition) gives the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.session import saved

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _numbered(df: DataFrame, order: Sequence[str | Column], partitions: int | None) -> DataFrame:
    """Rows in global order: ``_vp_part`` numbers the ranges and ``_vp_local`` the
    rows of a range from 0.

    Range bounds are sampled anew by each plan that reads them, so the numbered
    rows are written once and every later step reads the same ranges, also after
    a lost executor.
    """
    order_cols = _cols(order)
    ranged = df.repartitionByRange(partitions, *order_cols) if partitions else df.repartitionByRange(*order_cols)
    row_id = F.col("_vp_mid")
    return saved(ranged.sortWithinPartitions(*order_cols)
                 .withColumn("_vp_mid", F.monotonically_increasing_id())
                 .withColumn("_vp_part", F.shiftright(row_id, _LOCAL_BITS))
                 .withColumn("_vp_local", row_id.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
                 .drop("_vp_mid"), "ordered")


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add the 1-based global row number of each row in ``order``.

    ``order`` must be a total order (add a unique tiebreak) so that positions
    are repeatable when a lost partition is recomputed.
    """
    numbered = _numbered(df, order, partitions)
    before = Window.orderBy("_vp_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range partition: a proven small table
    offsets = numbered.groupBy("_vp_part").agg(F.count(F.lit(1)).alias("_vp_cnt")).select(
        "_vp_part", F.coalesce(F.sum("_vp_cnt").over(before), F.lit(0)).alias("_vp_offset"))
    return (numbered.join(F.broadcast(offsets), "_vp_part")
            .withColumn(name, F.col("_vp_offset") + F.col("_vp_local") + 1)
            .drop("_vp_part", "_vp_local", "_vp_offset"))


def _slices(numbered: DataFrame) -> DataFrame:
    """Per group (``_vp_key``) and range: the group's first row there, and its rows in
    earlier ranges and in all. Groups follow each other in
    the order, so there are no more slices than groups and ranges together."""
    whole = Window.partitionBy("_vp_key")
    before = whole.orderBy("_vp_part").rowsBetween(Window.unboundedPreceding, -1)
    return numbered.groupBy("_vp_key", "_vp_part").agg(
        F.min("_vp_local").alias("_vp_first"), F.count(F.lit(1)).alias("_vp_cnt")).select(
        "_vp_key", "_vp_part", "_vp_first", F.coalesce(F.sum("_vp_cnt").over(before), F.lit(0)).alias("_vp_before"),
        F.sum("_vp_cnt").over(whole).alias("_vp_n"))


def _group_key(groups: Sequence[str]) -> Column:
    """The group as one value that is never null, so that null groups join too."""
    return F.struct(*groups) if groups else F.struct(F.lit(0).alias("all"))


def position_within(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                    name: str = "position", partitions: int | None = None) -> DataFrame:
    """1-based row number within each group, and the group's size ``_vp_n``.

    One global sort spreads a group that holds most rows over many tasks. Rows
    then meet their group's start by group and range, never by group alone, so no
    task gets more rows than a range holds.
    """
    numbered = _numbered(df, [*groups, *_cols(order)], partitions).withColumn("_vp_key", _group_key(groups))
    return (numbered.join(_slices(numbered), ["_vp_key", "_vp_part"])
            .withColumn(name, F.col("_vp_before") + F.col("_vp_local") - F.col("_vp_first") + 1)
            .drop("_vp_key", "_vp_part", "_vp_local", "_vp_first", "_vp_before"))


def seeded_key(seed: int, *keys: str | Column) -> Column:
    """A repeatable pseudo-random bigint of the key, independent of partitioning."""
    return F.xxhash64(F.lit(int(seed)), *_cols(keys))


def first_n_per_key(df: DataFrame, key: str, order: Sequence[str | Column], n: int,
                    rank_name: str = "rank", salt_col: str | Column | None = None,
                    salts: int = 64) -> DataFrame:
    """The first ``n`` rows of each key in ``order``, ranked 1..n.

    Two exact stages: keep the first ``n`` inside each (key, salt) slice, then
    rank the at most ``n * salts`` survivors per key. A key that holds a third
    of all rows is therefore cut down by many tasks before one task ranks it.
    ``order`` must be a total order within a key.
    """
    order_cols = _cols(order)
    salt_src = _cols([salt_col])[0] if salt_col is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_vp_salt", F.pmod(salt_src, F.lit(salts)))
    w1 = Window.partitionBy(key, "_vp_salt").orderBy(*order_cols)
    stage1 = salted.withColumn("_vp_r", F.row_number().over(w1)).filter(F.col("_vp_r") <= n)
    w2 = Window.partitionBy(key).orderBy(*order_cols)
    return (stage1.withColumn(rank_name, F.row_number().over(w2))
            .filter(F.col(rank_name) <= n)
            .drop("_vp_salt", "_vp_r"))


def _bin(value: str) -> Column:
    """A bin that never falls as the value grows, about 0.1% of the value wide. It
    depends on nothing but the value, so every step and every retry agrees on it."""
    size = F.least(F.coalesce(F.ln(F.abs(value)) * 1024, F.lit(-1e6)), F.lit(1e6)) + 2e6  # the logarithm of 0 is null
    return F.floor(F.when(F.col(value) < 0, -size).when(F.col(value) == 0, 0).otherwise(size))


def exact_quantiles(long_df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles (position p*(n-1), 0-based) per group.

    ``long_df`` holds one value per row; nulls are skipped. Returns
    ``groups + [p, n, value]`` where ``p`` is the probability.

    Equal values are counted first, so a value that most rows share is one row. Counts
    per bin of near values then tell which few bins hold the quantiles, and only the
    values in these are put in order.
    """
    groups = list(groups)
    counted = (long_df.select(*groups, F.col(value).cast("double").alias("_vp_v")).where("_vp_v IS NOT NULL")
               .groupBy(*groups, "_vp_v").agg(F.count(F.lit(1)).alias("_vp_c"))
               .withColumns({"_vp_key": _group_key(groups), "_vp_bin": _bin("_vp_v")}))
    whole = Window.partitionBy("_vp_key")
    bins = counted.groupBy("_vp_key", "_vp_bin").agg(F.sum("_vp_c").alias("_vp_size")).withColumns({
        "_vp_before": F.coalesce(F.sum("_vp_size").over(
            whole.orderBy("_vp_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_vp_n": F.sum("_vp_size").over(whole)})

    def met(start: Column, size: Column) -> Column:
        """The quantiles between whose two neighbours one lies among ``size`` rows from ``start``."""
        def place(p: float) -> Column:
            at = F.lit(float(p)) * (F.col("_vp_n") - 1)
            low = F.floor(at)
            return F.struct(F.lit(float(p)).alias("p"), (at - low).alias("part"), low.between(start, start + size - 1).alias("low"),
                            F.least(low + 1, F.col("_vp_n") - 1).between(start, start + size - 1).alias("high"))
        return F.filter(F.array(*map(place, probs)), lambda q: q["low"] | q["high"])

    needed = bins.where(F.size(met(F.col("_vp_before"), F.col("_vp_size"))) > 0).drop("_vp_size")
    upto = F.sum("_vp_c").over(Window.partitionBy("_vp_key", "_vp_bin").orderBy("_vp_v"))
    placed = counted.join(needed, ["_vp_key", "_vp_bin"]).withColumn("_vp_start", F.col("_vp_before") + upto - F.col("_vp_c"))
    found = placed.select(*groups, "_vp_n", "_vp_v", F.inline(met(F.col("_vp_start"), F.col("_vp_c")))).groupBy(*groups, "p").agg(
        F.max("_vp_n").alias("n"), F.max("part").alias("_vp_part"),
        F.max(F.when(F.col("low"), F.col("_vp_v"))).alias("_vp_low"),
        F.max(F.when(F.col("high"), F.col("_vp_v"))).alias("_vp_high"))
    return found.select(*groups, "p", "n", (
        F.col("_vp_low") + F.col("_vp_part") * (F.col("_vp_high") - F.col("_vp_low"))).alias("value"))


def exact_quantiles_wide(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                         groups: Sequence[str] = ()) -> DataFrame:
    """``exact_quantiles`` of several columns at once.
    Returns ``groups + [column, p, n, value]``."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("_vp_x")) for c in columns]))
    long_df = df.select(*groups, stack.alias("_vp_s")).select(*groups, "_vp_s.column", "_vp_s._vp_x")
    return exact_quantiles(long_df, [*groups, "column"], "_vp_x", probs)
