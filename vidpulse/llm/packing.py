"""Packing documents into training sequences beside their lexical neighbours."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vidpulse.llm.storage import written
from vidpulse.llm.words import WordTable, return_free_memory, text_blocks

K1, B = 1.2, 0.75  # the usual constants of BM25
#: Terms in more than this share of the documents are stop words: they say little
#: about likeness and have the longest lists, so they only count for documents
#: that share no other term.
TELLING = 0.1
#: Random orders of all terms by which documents are sorted.
ORDERS = 4
#: Words given to the tokenizer in one call, as its results are far larger than the ids.
WORDS_AT_ONCE = 2000


class DroppedSpaceTable(WordTable):
    """Packed ids of each word, for tokenizers that drop white space and case."""

    def load(self):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        return Tokenizer.from_str(self.model.decode())

    def values_of(self, words: list[str]) -> list[bytes]:
        groups = (words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE))
        return [array("I", x.ids).tobytes() for group in groups
                for x in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]

    def ids(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end_id`` after each, and the length of
        each text. Texts are cut at spaces, and before a comma or full stop
        between a letter and a space, where this kind of tokenizer cuts anyway."""
        column = pc.replace_substring(pc.ascii_lower(pa.array(texts, pa.large_string())), "\n", " ")
        column = pc.replace_substring_regex(column, "([a-z])([.,]) ", r"\1 \2 ")
        words = pc.split_pattern(column, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.add([distinct])
        packed = list(map(self.get, distinct))
        known = np.frombuffer(b"".join(packed) + np.array([end_id], np.uint32).tobytes(), np.uint32)
        size = np.array([len(x) // 4 for x in packed] + [1])
        ends = words.offsets.to_numpy()[1:] - words.offsets.to_numpy()[0]
        codes = np.insert(coded.indices.to_numpy(), ends, len(distinct))
        own = size[codes]
        upto = np.cumsum(own)
        lengths = np.diff(upto[ends + np.arange(len(ends))], prepend=0)
        return known[np.repeat((np.cumsum(size) - size)[codes] - upto + own, own) + np.arange(upto[-1])], lengths


def id_runs(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of packed ids in a row, and how many each value has."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) // 4
    return np.frombuffer(data, np.uint32, bounds[-1])[bounds[0]:], np.diff(bounds)


def term_orders(counts: np.ndarray, documents: int) -> np.ndarray:
    """The place of each term in ``ORDERS`` random orders, given how often it occurs.

    The first term of a document in such an order is the same for two documents with
    a probability that grows with the terms they share, rare ones above all. Stop
    words come after all other terms, and terms that occur once are last.
    """
    weight = np.log1p(counts.sum() / np.maximum(counts, 1))
    draws = np.random.default_rng(0).exponential(size=(ORDERS, len(counts))) / weight
    common = counts > max(2, documents * TELLING)
    draws[:, common] = draws.max(initial=0) + counts[common]
    draws[:, counts < 2] = np.inf
    return np.argsort(np.argsort(draws, axis=1), axis=1).astype(np.uint32)


class LexicalIndex:
    """A BM25 inverted index over the token ids of one block of distinct documents."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        n = len(lengths)
        pairs = ids.astype(np.uint64) << np.uint64(32)
        pairs |= np.repeat(np.arange(n, dtype=np.uint64), lengths)
        pairs, times = np.unique(pairs, return_counts=True)
        self.docs, terms = pairs.astype(np.uint32).astype(np.int32), (pairs >> np.uint64(32)).astype(np.uint32)
        self.starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
        self.ends = np.append(self.starts[1:], len(terms))
        del pairs, terms
        shared = self.ends - self.starts
        idf = np.log(1 + (n - shared + 0.5) / (shared + 0.5)).astype(np.float32)
        size = (K1 * (1 - B + B * lengths / max(1.0, lengths.mean()))).astype(np.float32)
        times = times.astype(np.float32)
        self.weights = np.repeat(idf, shared) * times * np.float32(K1 + 1) / (times + size[self.docs])
        useful = np.repeat((shared > 1) & (shared <= max(2, n * TELLING)), shared)
        without = np.bincount(self.docs[useful], minlength=n) == 0
        useful |= without[self.docs] & np.repeat(shared > 1, shared)
        number, docs = np.repeat(np.arange(len(shared), dtype=np.int32), shared)[useful], self.docs[useful]
        by_doc = np.argsort(docs, kind="stable")
        self.terms = number[by_doc]
        self.bounds = np.searchsorted(docs[by_doc], np.arange(n + 1))
        self.n = n

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a telling term with ``doc``, or any term if
        it has no telling one, best first."""
        found = [slice(self.starts[t], self.ends[t]) for t in self.terms[self.bounds[doc]:self.bounds[doc + 1]]]
        if not found:
            return np.empty(0, np.int64)
        scores = np.bincount(np.concatenate([self.docs[s] for s in found]),
                             np.concatenate([self.weights[s] for s in found]), self.n)
        scores[~unused] = 0
        best = np.argsort(-scores, kind="stable")
        return best[: np.count_nonzero(scores)]


def retrieval_order(ids: np.ndarray, lengths: np.ndarray, copies: np.ndarray, window: int) -> np.ndarray:
    """All distinct documents of a block in packing order: the document that opens a
    window is its seed, and the seed's unused neighbours fill the window. Each
    takes the room of all its ``copies``."""
    index, unused, room = LexicalIndex(ids, lengths), np.ones(len(lengths), bool), lengths * copies
    order, end, first, ranking = [], 0, 0, iter(())
    while len(order) < len(lengths):
        doc = next((d for d in ranking if unused[d]), None)
        alone = doc is None
        if alone:
            while not unused[first]:
                first += 1
            doc = first
        order.append(doc)
        unused[doc] = False
        opened = end // window != (end + room[doc]) // window
        end += room[doc]
        if alone or opened:
            ranking = iter(index.neighbours(doc, unused))
    return np.array(order)


def sequence_starts(total: int, window: int) -> np.ndarray:
    """Where sequences start in a run of ``total`` tokens: full windows, then
    ever smaller powers of two, so that no sequence needs padding."""
    sizes = [window] * (total // window) + [1 << b for b in range(window.bit_length(), -1, -1) if total % window >> b & 1]
    return np.cumsum([0, *sizes])


def _coded(docs: DataFrame, tokenizer: bytes, end_id: int, known_words: int, characters: int, key: str, text: str) -> DataFrame:
    """``key`` and packed ``ids`` of all documents."""
    shared = DroppedSpaceTable.shared(docs.sparkSession, tokenizer, limit=known_words)
    kind = to_arrow_type(docs.schema[key].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared()
        for keys, texts in text_blocks(batches, characters):
            ids, lengths = table.ids(texts, end_id)
            bounds = np.append(0, 4 * np.cumsum(lengths)).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), packed], [key, "ids"])
        return_free_memory()

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


def _term_counts(coded: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                counts = np.bincount(id_runs(batch.column(0))[0], minlength=len(total))
                counts[:len(total)] += total
                total = counts
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], ["term", "n"])

    found = coded.select("ids").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(found["term"].to_pylist(), default=-1) + 1, np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return counts


def _beside_alike(coded: DataFrame, end_id: int) -> DataFrame:
    """Coded documents, sorted so that those with the same telling terms lie together.

    Rows with equal terms are in input order, so any number of them can be dealt
    over several tasks.
    """
    counts = _term_counts(coded)
    orders = term_orders(counts, int(counts[end_id]) if len(counts) else 0)

    @F.arrow_udf("binary")
    def first_terms(ids: pa.Array) -> pa.Array:
        if not len(ids):
            return pa.array([], pa.binary())
        terms, lengths = id_runs(ids)
        firsts = [np.minimum.reduceat(order[terms], np.cumsum(lengths) - lengths) for order in orders]
        return pa.array([f.tobytes() for f in np.stack(firsts, axis=1).astype(">u4")], pa.binary())

    place = ["likeness", "row"]
    return coded.withColumn("likeness", first_terms("ids")).repartitionByRange(*place).sortWithinPartitions(*place)


def _token_blocks(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Keys and packed ids in blocks of about so many ``tokens``."""
    held, size = [], 0
    for batch in batches:
        while batch.num_rows:
            ends = size + np.cumsum(id_runs(batch.column(1))[1])
            upto = int(np.searchsorted(ends, tokens)) + 1
            held.append(batch.slice(0, upto))
            size, batch = ends[min(upto, len(ends)) - 1], batch.slice(upto)
            if size >= tokens:
                yield tuple(pa.concat_arrays([b.column(i) for b in held]) for i in range(2))
                held, size = [], 0
    if held:
        yield tuple(pa.concat_arrays([b.column(i) for b in held]) for i in range(2))


def pack_sequences(docs: DataFrame, tokenizer: bytes, end_id: int, window: int = 4096,
                   block_tokens: int = 2_000_000, known_words: int = 150_000,
                   text_characters: int = 3_000_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the token ids of all documents into sequences of ``window`` tokens.

    A worker remembers the ids of ``known_words`` words, at about 250 bytes each, and codes
    ``text_characters`` characters at once, at about 40 bytes each.
    The coded documents of the whole corpus are sorted by telling terms, so that
    related ones meet wherever they came from, and cut into blocks of about
    ``block_tokens`` tokens with one shard of a BM25 index each. The document that
    opens a window is the seed; its best unused neighbours follow until the window is
    full, and a document that doesn't fit goes on in the next window. Copies of a
    text in a block follow each other. Every sequence is full but for the last
    ones of a block, whose lengths are powers of two.

    One row per piece of a document: ``key``, ``start`` (its ids before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens before it there). Each
    document ends with ``end_id``, so a null or empty text is a piece of one token.
    The tokenizer must drop white space and never join words across a space.
    """
    coded = _coded(docs, tokenizer, end_id, known_words, text_characters, key, text)
    coded = written(coded.withColumn("row", F.monotonically_increasing_id()), "coded-documents")
    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(keys: pa.Array, packed: pa.Array, first_sequence: int) -> tuple[pa.RecordBatch, int]:
        texts = packed.dictionary_encode()
        of = texts.indices.to_numpy()
        all_ids, sizes = id_runs(texts.dictionary)
        order = retrieval_order(all_ids, sizes, np.bincount(of), window)
        order, lengths = np.argsort(np.argsort(order)[of], kind="stable"), sizes[of]
        ends = np.cumsum(lengths[order])
        begins = ends - lengths[order]
        cuts = sequence_starts(int(ends[-1]), window)
        at = np.union1d(begins, cuts[:-1])
        length = np.diff(np.append(at, ends[-1]))
        place = np.searchsorted(begins, at, side="right") - 1
        sequence = np.searchsorted(cuts, at, side="right") - 1
        start, doc = at - begins[place], order[place]
        begin = (np.cumsum(sizes) - sizes)[of[doc]] + start
        ids = [all_ids[b:b + n].tobytes() for b, n in zip(begin.tolist(), length.tolist())]
        columns = [keys.take(pa.array(doc)), pa.array(start), pa.array(length),
                   pa.array(ids, pa.binary()), pa.array(lengths[doc]), pa.array(sequence + first_sequence),
                   pa.array(at - cuts[sequence])]
        return pa.RecordBatch.from_arrays(columns, names), first_sequence + len(cuts) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_free_memory()
        sequence = TaskContext.get().partitionId() << 40
        for keys, packed in _token_blocks(batches, block_tokens):
            rows, sequence = pack(keys, packed, sequence)
            yield rows
            return_free_memory()

    kind = docs.schema[key].dataType.simpleString()
    return _beside_alike(coded, end_id).select(key, "ids").mapInArrow(
        run, f"`{key}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
             "sequence_id bigint, offset bigint")
