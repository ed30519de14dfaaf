"""Near-duplicate documents by SimHash fingerprints that meet at anchor points."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.components import components
from vidpulse.llm.storage import written

#: Number of set bits at each place, for all byte values.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: An anchor is a 32-bit value whose first 31 bits are a word of the Hamming code
#: with 5 check bits: every value has exactly one anchor within one of those bits.
CHECK_BITS, HALF = 5, 32
CHECKS = [sum(1 << p for p in range(HALF - 1) if p + 1 >> c & 1) for c in range(CHECK_BITS)]


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text as a signed integer: a bit is 1 if it is
    set in over half the hashes of the shingles, repeats included."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(p, 42) for p in parts], "<u8")
    set_bits = [np.bincount(column, minlength=256) @ BYTE_BITS for column in hashes.view(np.uint8).reshape(-1, 8).T]
    bits = 2 * np.concatenate(set_bits) > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle: int = 3) -> Column:
    """SimHash over shingles of ``shingle`` words with A-Z in lower case; a shorter
    text is one shingle, and a text without words has fingerprint 0."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle) for t in texts.to_pylist()], pa.int64())

    return prints(text)


def _anchor_moves(distance: int) -> list[list[int]]:
    """By syndrome: the bits to flip in a value to reach each anchor within ``distance``."""
    moves: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for n in range(distance + 1):
        for places in combinations(range(HALF), n):
            syndrome = 0
            for p in places:
                syndrome ^= (p + 1) % HALF
            moves[syndrome].append(sum(1 << p for p in places))
    return moves


def _halves(prints: DataFrame) -> DataFrame:
    """A row for each half of each fingerprint, with the syndrome of its value."""
    low = F.col("print").bitwiseAND(F.lit((1 << HALF) - 1))
    halves = F.array(F.struct(F.lit(0).alias("half"), low.alias("value")),
                     F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("print", HALF).alias("value")))
    rows = prints.select("print", F.inline(halves))
    syndrome = sum((F.bit_count(F.col("value").bitwiseAND(F.lit(mask))) % 2) * (1 << c) for c, mask in enumerate(CHECKS))
    return rows.withColumn("syndrome", syndrome.cast("int"))


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Every pair of fingerprints (``a`` > ``b``) that differ in 1 to ``distance`` bits.

    ``prints`` has distinct values in ``print``. A pair differs in half the distance
    or less in one of its 32-bit halves. There, the anchor nearest to one of them
    lies within the covering radius (1) plus that distance of the other: so each
    half goes to all anchors within that reach, and pairs are compared per anchor,
    only where one of them is at home, which gives each pair once.
    """
    near = distance // 2
    moves = F.lit(_anchor_moves(1 + near)).cast("array<array<bigint>>")
    halves = _halves(prints)
    move = F.explode(F.get(moves, F.col("syndrome"))).alias("move")
    copies = halves.select("half", F.col("print").alias("a"), "value", move).select(
        "half", F.col("value").bitwiseXOR(F.col("move")).alias("anchor"), "a")
    home = F.when(F.col("syndrome") == 0, F.col("value")).otherwise(
        F.col("value").bitwiseXOR(F.expr("shiftleft(1L, syndrome - 1)")))
    homes = halves.select("half", home.alias("anchor"), F.col("print").alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    apart = F.bit_count(differ.bitwiseAND(F.lit((1 << HALF) - 1)))
    pairs = copies.join(homes.hint("merge"), ["half", "anchor"]).where(
        (F.col("a") > F.col("b")) & (F.bit_count(differ) <= distance) & ((F.col("half") == 0) == (apart <= near)))
    return pairs.select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (signed 64-bit integer) and ``component_id`` (the
    smallest key that a chain of links reaches, its own included) per document.

    Documents are linked if their fingerprints differ in ``distance`` bits or fewer.
    Equal fingerprints are one node, so copies cost no pairs. Null and empty texts
    have fingerprint 0 and are linked like any others; repeated rows each give a row.
    All tables here grow with the documents, so joins sort both sides: a broadcast
    table would have to fit in the memory of Spark's driver.
    """
    rows = written(docs.select(F.col(key).alias("key"), fingerprint(text, shingle).alias("print")), "fingerprints")
    groups = written(rows.groupBy("print").agg(F.min("key").alias("first")), "fingerprint-groups")
    tied = components(fingerprint_links(groups.select("print"), distance))
    rooted = groups.join(tied.withColumnRenamed("node", "print").hint("merge"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")).hint("merge"), "root")
    named = written(named.select("print", "component_id"), "fingerprint-components")
    found = rows.join(named.hint("merge"), "print")
    return found.select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")
