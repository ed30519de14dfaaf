"""Dealing documents into shards of near-equal size without parting copies."""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.storage import written

#: Packed items for each shard, about: groups as large as this share of a shard
#: are packed by themselves, smaller ones ride in parcels.
PARCELS_PER_SHARD = 256
#: Rows that one task numbers, about.
ROWS_PER_RANGE = 2_000_000


class CapacityTree:
    """Open bins by remaining capacity: a balanced tree of two levels, sorted
    leaves of bounded length under a sorted list of their smallest entries."""

    LEAF = 512

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = [[]]

    def add(self, left: int, number: int) -> None:
        at = self._leaf((left, number))
        insort(self.leaves[at], (left, number))
        if len(self.leaves[at]) > self.LEAF:
            half = self.LEAF // 2
            self.leaves[at:at + 1] = [self.leaves[at][:half], self.leaves[at][half:]]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room for ``size``."""
        at = self._leaf((size, -1))
        for leaf in range(at, min(at + 2, len(self.leaves))):
            place = bisect_left(self.leaves[leaf], (size, -1))
            if place < len(self.leaves[leaf]):
                found = self.leaves[leaf].pop(place)
                if not self.leaves[leaf] and len(self.leaves) > 1:
                    del self.leaves[leaf]
                return found
        return None

    def _leaf(self, entry: tuple[int, int]) -> int:
        return max(0, bisect_left(self.leaves, entry, key=lambda leaf: leaf[0] if leaf else entry) - 1)


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """A bin for each item and the number of bins: items from the largest to
    the smallest, each into the fitting bin with the least room, or a new one.
    An item above ``capacity`` gets a bin of its own."""
    tree, bins, chosen = CapacityTree(), 0, [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[item])
        if found is None:
            found, bins = (capacity, bins), bins + 1
        chosen[item] = found[1]
        tree.add(found[0] - sizes[item], found[1])
    return chosen, bins


def smallest_capacity(sizes: list[int], shards: int) -> list[int]:
    """Bins for all items with the least capacity found at which best-fit
    decreasing needs no more than ``shards`` bins."""
    low = max([-(-sum(sizes) // shards), *sizes])
    high, best = 2 * low, None
    while best is None or low < high:
        middle = high if best is None else (low + high) // 2
        chosen, bins = best_fit_decreasing(sizes, middle)
        if bins <= shards:
            high, best = middle, chosen
        else:
            low = middle + 1
    return best


def _bucket(column: str, below: Column | int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(below) if isinstance(below, int) else below).cast("string")


def _with_items(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``item``, the unit in which they are packed."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    parcel = max(1, total // (shards * PARCELS_PER_SHARD))
    large = rows.groupBy("same").agg(F.sum("size").alias("group_size")).where(F.col("group_size") > parcel)
    # at most shards * PARCELS_PER_SHARD rows, give or take the rounding of a parcel
    parts = F.when(F.col("group_size") * shards > total, F.ceil(F.col("group_size") / parcel)).otherwise(F.lit(1))
    joined = rows.join(F.broadcast(large.select("same", parts.alias("parts"))), "same", "left")
    return joined.withColumn("item", F.when(
        F.col("parts").isNull(), F.concat(F.lit("parcel "), _bucket("same", shards * PARCELS_PER_SHARD))
    ).when(F.col("parts") == 1, F.col("same")).otherwise(F.concat("same", F.lit(" "), _bucket("key", F.col("parts")))))


def _with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, numbered from 0 within each shard: counts of hashed
    ranges of keys give each range its first slot, so no task numbers a shard."""
    ranges = max(1, -(-rows.count() // ROWS_PER_RANGE))
    rows = rows.withColumn("range", _bucket("key", ranges))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("shard", "range").count().select(
        "shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy("shard", "range").orderBy("key"))
    return rows.withColumn("own", own).join(F.broadcast(firsts), ["shard", "range"]).withColumn(
        "slot", F.col("first") + F.col("own") - 1)


def deal_into_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``
    (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) per document;
    the shards are of near-equal size.

    Documents with equal texts form an indivisible group. Large groups are packed
    by themselves and small ones in parcels by the hash of their text, best fit
    first by decreasing size; the number of items depends on the number of shards,
    not of documents. Only a group larger than a whole shard is cut, into parts of
    about a parcel. Null texts form a group of their own with size 1 and the
    checksum of an empty text; repeated rows are copies like any others.
    """
    rows = written(docs.select(
        F.col(key).alias("key"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.coalesce(F.md5(text), F.lit("")).alias("same")),
        "shard-rows")
    rows = _with_items(rows, shards)
    items = rows.groupBy("item").agg(F.sum("size").alias("size")).orderBy("item").collect()
    chosen = smallest_capacity([i["size"] for i in items], shards) if items else []
    places = docs.sparkSession.createDataFrame([(i["item"], s) for i, s in zip(items, chosen)], "item string, shard int")
    dealt = _with_slots(rows.join(F.broadcast(places), "item"))
    return dealt.select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")
