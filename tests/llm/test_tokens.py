"""Ids, counts and packed pieces against the tokenizer libraries on whole texts."""

import os
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from vidpulse.llm.packing import WORDS_AT_ONCE, DroppedSpaceTable, pack_sequences, retrieval_order, sequence_starts
from vidpulse.llm.piece_encoding import encode_and_decode
from vidpulse.llm.token_counts import count_tokens
from vidpulse.llm.words import SLICE, text_blocks, tokenizer_file


@pytest.fixture(scope="module")
def processor(tokenizers_dir):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers_dir, "piece_bpe_32k.model"))


def test_pieces_equal_the_library(docs, empty, processor):
    model = tokenizer_file("piece_bpe_32k.model")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = {r.doc_id: r for r in encode_and_decode(docs, model).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        assert found[key].ids == processor.encode(text)
        assert found[key].decoded == processor.decode(found[key].ids)
    assert encode_and_decode(empty, model).count() == 0


@pytest.mark.parametrize("table_size", [1, 1000])
def test_counts_equal_the_library(docs, empty, processor, table_size):
    model = tokenizer_file("piece_bpe_32k.model")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, model, table_size).collect()}
    assert found == {k: (len(t.encode()), len(processor.encode(t))) for k, t in texts.items()}
    assert count_tokens(empty, model).count() == 0


@pytest.mark.parametrize("window,block", [(64, 500), (4096, 10_000_000)])
def test_packing_keeps_every_id_once_and_needs_no_padding(docs, empty, window, block):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary.decode())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in pack_sequences(docs, vocabulary, 2, window, block).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id][r.start] = ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for key, text in texts.items():
        joined = [i for start in sorted(pieces[key]) for i in pieces[key][start]]
        assert joined == library.encode(text, add_special_tokens=False).ids + [2]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window and end & (end - 1) == 0
    assert pack_sequences(empty, vocabulary, 2).count() == 0


def test_neighbours_share_a_sequence(spark):
    """Made-up topics: documents of one topic lie together although they come mixed."""
    topics = [[f"{a}x{b}q" for b in "abcdefghijkl"] for a in "abcdefghijklmnop"]
    rows = [(i, " ".join(np.random.default_rng(i).permutation(topics[i % 16]))) for i in range(128)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    placed = pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), 2, 256).orderBy("sequence_id", "offset").collect()
    order = [r.doc_id % 16 for r in placed if r.start == 0]
    assert sum(a == b for a, b in zip(order, order[1:])) > 80


def packing_order(docs, block):
    placed = pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), 2, 64, block).orderBy("sequence_id", "offset").collect()
    return [r.doc_id for r in placed if r.start == 0]


def test_neighbours_meet_from_anywhere_in_the_corpus(spark):
    """Made-up topics whose documents lie far apart, in many blocks and tasks."""
    topics = [[f"{a}x{b}q" for b in "abcdefghijkl"] for a in "abcdefghijklmnop"]
    rows = [(i, " ".join(np.random.default_rng(i).permutation(topics[i % 16]))) for i in range(256)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8)
    order = [key % 16 for key in packing_order(docs, 400)]
    assert len(order) == 256 and sum(a == b for a, b in zip(order, order[1:])) > 160


def test_copies_and_common_terms_find_neighbours():
    """Two groups of texts, of which all terms are in half the documents."""
    groups = [[10, 11, 12, 13, 2], [20, 21, 22, 23, 2]]
    ids = np.array([t for i in range(16) for t in np.roll(groups[i % 2], i)], np.uint32)
    order = retrieval_order(ids, np.full(16, 5), np.ones(16, np.int64), 40)
    assert sum(a == b for a, b in zip(order % 2, order[1:] % 2)) >= 13


def test_copies_lie_together(spark):
    """Made-up copies that come mixed with other texts."""
    rows = [(i, "seven copies of one text" if i % 3 == 0 else f"another{i} text{i} of its{i} own") for i in range(21)]
    order = packing_order(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), 100_000)
    places = [i for i, key in enumerate(order) if key % 3 == 0]
    assert len(order) == 21 and places[-1] - places[0] == 6


def test_sequence_starts():
    assert sequence_starts(4096 + 5, 4096).tolist() == [0, 4096, 4100, 4101]
    assert sequence_starts(0, 4096).tolist() == [0]


def test_large_inputs_are_handled_in_small_parts():
    class Tokenizer:
        largest = 0

        def encode_batch_fast(self, words, add_special_tokens):
            self.largest = max(self.largest, len(words))
            return [SimpleNamespace(ids=[len(w)]) for w in words]

    class Batch:
        largest = 0
        num_rows = 3 * SLICE + 1

        def slice(self, start, length):
            Batch.largest = max(Batch.largest, length)
            rows = range(start, min(start + length, self.num_rows))
            return pa.record_batch({"key": list(rows), "text": [str(i) for i in rows]})

        def column(self, i):
            raise AssertionError("the whole batch is read at once")

    table = DroppedSpaceTable(b"")
    table.tokenizer = Tokenizer()
    words = ["a" * (i % 7) for i in range(2 * WORDS_AT_ONCE + 1)]
    assert [np.frombuffer(v, np.uint32).tolist() for v in table.values_of(words)] == [[len(w)] for w in words]
    assert table.tokenizer.largest == WORDS_AT_ONCE
    blocks = list(text_blocks([Batch()], characters=1000))
    assert [k for keys, _ in blocks for k in keys] == list(range(Batch.num_rows)) and Batch.largest == SLICE
