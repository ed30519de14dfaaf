"""Removal of word passages that a document with a smaller key already has."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.sampling import BYTE_VALUES, RollingHash, sampled_runs
from vidpulse.llm.storage import free_shuffles, written
from vidpulse.llm.words import text_blocks

#: Words of reference passages in one automaton.
SHARD_WORDS = 100_000


class SuffixAutomaton:
    """All sequences of words that occur in some passages."""

    def __init__(self, passages: list[bytes]):
        self.after: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        for passage in passages:
            state = 0
            for word in passage.split():
                state = self._extend(state, word)

    def _state(self, length: int, after: dict, link: int) -> int:
        self.length.append(length)
        self.after.append(after)
        self.link.append(link)
        return len(self.link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.after[last].get(word)
        if known is not None:
            return self._exact(last, word, known)
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.after[last]:
            self.after[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exact(last, word, self.after[last][word])
        return state

    def _exact(self, last: int, word: bytes, known: int) -> int:
        """The state for one more ``word`` after ``last``, split off if it also
        stands for longer sequences."""
        if self.length[known] == self.length[last] + 1:
            return known
        state = self._state(self.length[last] + 1, dict(self.after[known]), self.link[known])
        while last >= 0 and self.after[last].get(word) == known:
            self.after[last][word] = state
            last = self.link[last]
        self.link[known] = state
        return state

    def matching_statistics(self, words: list[bytes]) -> list[int]:
        """For each word, the length of the longest known sequence that ends there."""
        after, link, length = self.after, self.link, self.length
        state, matched, found = 0, 0, []
        for word in words:
            to = after[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = after[state].get(word)
            if to is not None:
                state = to
                matched += 1
            found.append(matched)
        return found


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts, and the number of words of each text."""
    parts = [t.encode() + b" " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    blank = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    upto = np.searchsorted(starts, np.cumsum([len(p) for p in parts]))
    return RollingHash(BYTE_VALUES[data]).of(starts, ends), np.diff(upto, prepend=0)


def _seeds(docs: DataFrame, window: int) -> DataFrame:
    """Where all windows sample their seeds: ``start`` and ``end`` of the words they cover.

    A seed is one row per block of text, for its smallest ``key``. ``rest`` packs the other
    places in the block, up to the key ``last``, so that a passage that a third of the
    documents hold is only as many rows as there are blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_blocks(batches):
            hashes, lengths = _word_hashes(texts)
            first, count, seed, _ = sampled_runs(hashes, lengths, window)
            upto = np.cumsum(lengths)
            doc = np.searchsorted(upto, first, side="right")
            start = first - (upto - lengths)[doc]
            places = np.stack([np.array(keys, np.int64)[doc], start, start + count + (window - 1)], axis=1)
            order = np.lexsort((places[:, 0], seed))
            seed, places = seed[order], places[order]
            head = np.append(True, seed[1:] != seed[:-1])[:len(seed)]
            heads = np.flatnonzero(head)
            others = np.diff(np.append(heads, len(seed))) - 1
            offsets = np.append(0, 24 * np.cumsum(others)).astype(np.int32)
            rest = pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(offsets), pa.py_buffer(places[~head].tobytes())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed[heads].view(np.int64)), *(pa.array(places[heads, i]) for i in range(3)),
                 pa.array(places[heads + others, 0]), rest], ["seed", "key", "start", "end", "last", "rest"])

    return docs.mapInArrow(run, "seed bigint, key bigint, start bigint, end bigint, last bigint, rest binary")


def _places(seeds: DataFrame) -> DataFrame:
    """``key``, ``start``, ``end`` of all places of seeds that several documents have, and
    ``ref``, the smallest key of these documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ref, key, start, end = (batch.column(i).to_numpy() for i in range(4))
            rest = batch.column(4).to_pylist()
            others = np.frombuffer(b"".join(rest), np.int64).reshape(-1, 3)
            refs = np.append(ref, np.repeat(ref, [len(r) // 24 for r in rest]))
            places = [np.append(a, others[:, i]) for i, a in enumerate((key, start, end))]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (refs, *places)], ["ref", "key", "start", "end"])

    same = Window.partitionBy("seed")
    shared = seeds.withColumn("ref", F.min("key").over(same)).withColumn("most", F.max("last").over(same)).where("most > ref")
    return shared.select("ref", "key", "start", "end", "rest").mapInArrow(run, "ref bigint, key bigint, start bigint, end bigint")


def _passages(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """The words at all places: ``ref``, ``key``, ``start`` and ``words``. Passages of the
    reference itself (``key`` = ``ref``) are dealt into ``part``s of limited size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, at in zip(*(column.to_pylist() for column in batch.columns)):
                words, held = text.encode().split(), 0
                for ref, spans in groupby(sorted((p["ref"], p["start"], p["end"]) for p in at), key=lambda p: p[0]):
                    for start, end in _merged((s, e) for _, s, e in spans):
                        step = SHARD_WORDS if ref == key else end
                        for begin in range(start, max(start + 1, end - window + 1), step):
                            upto = min(end, begin + step + window - 1)
                            rows.append((ref, held // SHARD_WORDS if ref == key else None, key, begin, b" ".join(words[begin:upto])))
                            held += upto - begin
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["ref", "part", "key", "start", "words"])

    at = places.groupBy("key").agg(F.collect_list(F.struct("ref", "start", "end")).alias("at"))
    found = docs.where("text is not null").join(at, "key").select("key", "text", "at")
    return found.mapInArrow(run, "ref bigint, part int, key bigint, start bigint, words binary")


def _merged(spans: Iterator[tuple[int, int]]) -> list[list[int]]:
    """Sorted spans, with those that overlap or touch as one."""
    out: list[list[int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _matches(passages: DataFrame, window: int) -> DataFrame:
    """Every passage against the automaton of its reference: repeated spans (``key``,
    ``start``, ``end``), and windows that the reference lacks with a ``digest``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton = None, None
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                ref, part, key, start = (batch.column(i)[row].as_py() for i in range(4))
                words = batch.column(4)[row].as_py().split()
                if shard != (ref, part):
                    shard, automaton = (ref, part), SuffixAutomaton(batch.column(5)[row].as_py())
                lengths = automaton.matching_statistics(words)
                ends = [i + 1 for i, n in enumerate(lengths) if n >= window]
                rows += [(key, start + s, start + e, None) for s, e in _merged((e - window, e) for e in ends)]
                rows += [(key, start + i - window + 1, start + i + 1, blake2b(b" ".join(words[i - window + 1:i + 1]), digest_size=16).digest())
                         for i in range(window - 1, len(words)) if lengths[i] < window]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.binary()])],
                                             ["key", "start", "end", "digest"])

    references = passages.where("key = ref").groupBy("ref", "part").agg(F.collect_list("words").alias("reference"))
    joined = passages.where("key > ref").drop("part").join(references.hint("merge"), "ref")
    return joined.select("ref", "part", "key", "start", "words", "reference").mapInArrow(
        run, "key bigint, start bigint, end bigint, digest binary")


def _kept(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    kept, counts = [], []
    for text, start, end in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        words = (text or "").encode().split()
        pieces, upto = [], 0
        for s, e in _merged(sorted(zip(start or (), end or ()))):
            pieces += words[upto:s]
            upto = e
        pieces += words[upto:]
        kept.append(b" ".join(pieces))
        counts.append((len(words), len(words) - len(pieces)))
    counts = np.array(counts, np.int64).reshape(-1, 2).T.copy()
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), *map(pa.array, counts)], ["kept", "n_words", "n_removed"])


def remove_known_passages(docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``kept`` (the words that stay, joined by spaces), ``n_words`` and ``n_removed``.

    Words are separated by ASCII white space. A word goes if ``window`` successive words
    that include it also occur in a document with a smaller (integer) ``key``, judged on
    the texts as they are given.

    Windows sample short seeds. The first document with a seed is the reference of all
    others that have it: suffix automata of its shared passages, in shards of
    ``SHARD_WORDS`` words, are sent to the passages with these seeds, whose matching
    statistics show what is repeated. Where a reference is much in demand, its partition is
    split and the automaton built in each part. Windows that the reference lacks are few;
    they are compared with each other by a 128-bit digest.

    Null and empty texts have no words. Repeated rows with the same key count as one
    document. Documents without a key come after all others, equal texts as one document.
    """
    last = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text), 2)
    number = F.coalesce(F.col(key).cast("bigint"), last)
    rows = docs.select(number.alias("key"), F.col(text).alias("text"))
    passages = written(_passages(rows, _places(_seeds(rows, window)), window), "shared-passages")
    free_shuffles(docs.sparkSession)
    matches = written(_matches(passages, window), "passage-matches")
    others = matches.where("digest is not null")
    firsts = others.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("most")).where("most > first")
    later = others.join(firsts, "digest").where("key > first")
    spans = matches.where("digest is null").select("key", "start", "end").union(later.select("key", "start", "end"))
    spans = spans.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    rows = docs.select(F.col(key).alias("id"), number.alias("key"), F.col(text).alias("text"))
    cut = F.arrow_udf(_kept, "kept string, n_words bigint, n_removed bigint")
    return rows.join(spans, "key", "left").withColumn("cut", cut("text", "starts", "ends")).select(F.col("id").alias(key), "cut.*")
