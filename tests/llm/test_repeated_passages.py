"""Removed words against a direct reading of the rule."""

import numpy as np
import pytest

from vidpulse.llm import repeated_passages
from vidpulse.llm.repeated_passages import SuffixAutomaton, remove_known_passages


def plain(rows, window):
    """Kept words, all words and removed words of each key."""
    first = {}
    words = {key: (text or "").encode().split() for key, text in rows}
    for key in sorted(words):
        for i in range(len(words[key]) - window + 1):
            first.setdefault(tuple(words[key][i:i + window]), key)
    out = {}
    for key, own in words.items():
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - window + 1):
            gone[i:i + window] |= first[tuple(own[i:i + window])] < key
        out[key] = (b" ".join(w for w, g in zip(own, gone) if not g).decode(), len(own), int(gone.sum()))
    return out


def check(df, window=13):
    found = [(r.doc_id, (r.kept, r.n_words, r.n_removed)) for r in remove_known_passages(df, window).collect()]
    rows = [tuple(r) for r in df.select("doc_id", "text").collect()]
    assert len(found) == len(rows) and dict(found) == plain(rows, window)


def test_odd_documents(docs, empty):
    check(docs)
    assert remove_known_passages(empty).count() == 0


@pytest.mark.parametrize("window,shard", [(13, 100_000), (13, 40), (5, 100_000), (2, 7)])
def test_pasted_passages(spark, monkeypatch, window, shard):
    """Made-up texts of few words, with passages pasted between different neighbours,
    some of them in most documents."""
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", shard)
    rng = np.random.default_rng(window + shard)
    some = lambda n, kinds=40: [f"w{i}" for i in rng.integers(0, kinds, n)]
    passages = [some(n) for n in (12, 13, 14, 30, 100)] + [["again"] * 40, ["a", "b"] * 20]
    texts = []
    for key in rng.permutation(150).tolist():
        parts = [passages[rng.integers(7)] if rng.random() < 0.5 else some(rng.integers(1, 20)) for _ in range(4)]
        texts.append((key, "\n ".join(" ".join(p) for p in [*parts, passages[1], some(3)])))
    texts += texts[:9] + [(900, texts[0][1]), (901, " ".join(passages[4])), (902, "\x0b".join(passages[4]))]
    check(spark.createDataFrame(texts, "doc_id bigint, text string").repartition(5), window)


def test_missing_keys(spark):
    text = " ".join(f"own{i}" for i in range(20))
    df = spark.createDataFrame([(None, text), (None, text), (None, text + " more"), (3, "other")], "doc_id bigint, text string")
    kept = sorted(r.n_removed for r in remove_known_passages(df).collect())
    assert kept in ([0, 0, 0, 20], [0, 0, 20, 20])


def test_matching_statistics():
    rng = np.random.default_rng(2)
    passages = [bytes(rng.choice(list(b"abc"), 60).tolist()) for _ in range(3)]
    spaced = [b" ".join(bytes([c]) for c in p) for p in passages]
    text = bytes(rng.choice(list(b"abcd"), 200, p=[.33, .33, .33, .01]).tolist())
    longest = [max(n for n in range(i + 2) if any(text[i + 1 - n:i + 1] in p for p in passages)) for i in range(200)]
    assert SuffixAutomaton(spaced).matching_statistics([bytes([c]) for c in text]) == longest
