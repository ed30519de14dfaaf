"""Removal of long byte strings that appeared earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.sampling import BASE, BYTE_VALUES, RollingHash, mixed, sampled_runs
from vidpulse.llm.storage import free_shuffles, written
from vidpulse.llm.words import return_free_memory, text_blocks


def _first_places(hashes: np.ndarray, key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are the first with their hash by ``key`` and ``start``, and which
    have a later place than that. Repeats of the first place are neither."""
    order = np.lexsort((start, key, hashes))
    heads = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    head = order[np.repeat(heads, np.diff(np.append(heads, len(order))))]
    first, known = np.zeros((2, len(order)), bool)
    first[order[heads]] = True
    known[order] = (key[order] != key[head]) | (start[order] != start[head])
    return first, known


def _place_hash(key: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mixed(key.astype(np.uint64) * np.uint64(BASE) + start.astype(np.uint64))


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """The sampled suffixes of all documents: ``seed`` and ``covered`` hashes, ``key``,
    ``start`` and ``count`` of their windows, and ``known`` for those that the same
    task met at an earlier place. These get a seed of their own, so a passage that
    a third of the documents hold sends one row per block of text to its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_free_memory()
        for keys, texts in text_blocks(batches):
            parts = [t.encode() for t in texts]
            lengths = np.array([len(p) for p in parts])
            first, count, seed, covered = sampled_runs(BYTE_VALUES[np.frombuffer(b"".join(parts), np.uint8)], lengths, window)
            doc = np.searchsorted(np.cumsum(lengths), first, side="right")
            start, key = first - (np.cumsum(lengths) - lengths)[doc], np.array(keys, np.int64)[doc]
            _, known = _first_places(covered, key, start)
            seed = np.where(known, _place_hash(key, start), seed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed.view(np.int64)), pa.array(covered.view(np.int64)), pa.array(key),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(known)],
                ["seed", "covered", "key", "start", "count", "known"])

    return docs.mapInArrow(run, "seed bigint, covered bigint, key bigint, start int, count int, known boolean")


def _stretches(docs: DataFrame, contested: DataFrame, window: int) -> DataFrame:
    """The bytes of contested runs: ``seed``, ``key``, ``start``, ``data``."""
    wanted = contested.groupBy("key").agg(F.collect_set(F.struct("seed", "start", "count")).alias("runs"))
    size = F.col("run.count") + (window - 1)
    runs = docs.join(wanted, "key").select("key", F.encode("text", "UTF-8").alias("data"), F.explode("runs").alias("run"))
    return runs.select("run.seed", "key", "run.start", F.substring("data", F.col("run.start") + 1, size).alias("data"))


def _repeated_windows(stretches: DataFrame, window: int) -> DataFrame:
    """Runs of windows (``key``, ``start``, ``count``) that occur in an earlier
    stretch with the same seed.

    Of equal windows in a batch only the first goes on to be compared with other
    batches, so a window that many documents hold is a row per batch, not per document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_free_memory()
        for batch in batches:
            if not batch.num_rows:
                continue
            seed, key, start = (batch.column(i).to_numpy() for i in range(3))
            parts = batch.column(3).to_pylist()
            size = np.array([len(p) for p in parts])
            windows = size - window + 1
            row = np.repeat(np.arange(len(parts)), windows)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            at = (np.cumsum(size) - size)[row] + offset
            hashes = RollingHash(BYTE_VALUES[np.frombuffer(b"".join(parts), np.uint8)]).of(at, at + window)
            key, start = key[row], start[row] + offset
            first, known = _first_places(hashes ^ mixed(seed.view(np.uint64))[row], key, start)
            begins = np.flatnonzero(known & ~np.append(False, known[:-1] & (row[1:] == row[:-1])))
            ends = np.flatnonzero(known & ~np.append(known[1:] & (row[1:] == row[:-1]), False))
            rows = np.append(np.flatnonzero(first), begins)
            count = np.append(np.ones(np.count_nonzero(first), np.int64), ends - begins + 1)
            hashes = np.where(known[rows], _place_hash(key[rows], start[rows]), hashes[rows])
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed[row[rows]]), pa.array(hashes.view(np.int64)), pa.array(key[rows]),
                 pa.array(start[rows].astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(known[rows])],
                ["seed", "hash", "key", "start", "count", "known"])

    found = stretches.mapInArrow(run, "seed bigint, hash bigint, key bigint, start int, count int, known boolean")
    place = F.struct("key", "start")
    earliest = F.min(place).over(Window.partitionBy("seed", "hash"))
    return found.withColumn("earliest", earliest).where(F.col("known") | (place > F.col("earliest"))).select("key", "start", "count")


def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    kept, rows = [], []
    for text, start, end in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        data = (text or "").encode()
        pieces, upto, spans, reached = [], 0, 0, -1
        for s, e in sorted(zip(start or (), end or ())):
            if s > reached:
                pieces.append(data[max(upto, 0):s])
                spans += 1
            reached = upto = max(reached, e)
        pieces.append(data[upto:])
        kept.append(b"".join(pieces))
        rows.append((len(data), len(data) - len(kept[-1]), spans))
    counts = np.array(rows, np.int64).reshape(-1, 3).T.copy()
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *map(pa.array, counts)],
                                      ["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, window: int = 100, key: str = "doc_id", text: str = "text",
                   result: str = "repeats") -> DataFrame:
    """``docs`` with a struct ``result``: ``kept`` (the UTF-8 bytes that stay),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).

    A byte goes if some string of ``window`` bytes that covers it also starts earlier
    in the corpus: in a document with a smaller (integer) ``key``, or before in the
    same one. Nothing matches across documents. Matches are exact up to collisions
    of 64-bit hashes within one seed.

    A suffix array over every byte would be many times the text, so only the suffix
    at the smallest seed of each window is sampled, about one in 35. The samples are
    sorted by seed and by all bytes their windows cover. A run of windows whose bytes
    occurred before is repeated as a whole; where only the seed did, its windows are
    compared one by one. Null, empty and short texts stay as they are. Repeated rows
    with the same key count as one document, and each keeps what the one would keep.
    Documents without a key come after all others, equal texts as one document.
    """
    last = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text), 2)
    number = F.coalesce(F.col(key).cast("bigint"), last)
    rows = docs.select(number.alias("key"), F.col(text).alias("text"))
    by_seed, place = Window.partitionBy("seed"), F.struct("key", "start")
    equal = by_seed.orderBy("covered").rangeBetween(Window.currentRow, Window.currentRow)
    runs = _runs(rows, window).repartition("seed").withColumn("repeated", F.col("known") | (place > F.min(place).over(equal)))
    runs = runs.withColumn("shared", F.min("covered").over(by_seed) != F.max("covered").over(by_seed))
    found = written(runs.where("repeated or shared").select("seed", "key", "start", "count", "repeated"), "repeated-runs")
    free_shuffles(docs.sparkSession)
    windows = written(_repeated_windows(_stretches(rows, found.where("not repeated"), window), window), "repeated-windows")
    free_shuffles(docs.sparkSession)
    spans = found.where("repeated").select("key", "start", "count").union(windows).groupBy("key").agg(
        F.collect_list("start").alias("starts"), F.collect_list(F.col("start") + F.col("count") + (window - 1)).alias("ends"))
    spans = spans.select(F.struct("key", "starts", "ends").alias("spans"))
    joined = docs.join(spans, number == F.col("spans.key"), "left")
    cut = F.arrow_udf(_cut, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    return joined.withColumn(result, cut(text, "spans.starts", "spans.ends")).drop("spans")


def readable(kept: str) -> Column:
    """Kept bytes as text, without characters of which only a part is left."""

    def decode(values: pa.Array) -> pa.Array:
        return pa.array([(v or b"").decode(errors="ignore") for v in values.to_pylist()], pa.string())

    return F.arrow_udf(decode, "string")(kept)
