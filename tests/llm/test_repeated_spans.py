"""Removed bytes against a direct reading of the rule."""

import numpy as np
import pytest

from vidpulse.llm.repeated_spans import remove_repeats


def plain(texts, window):
    """Kept bytes of each document, by remembering every string of ``window`` bytes."""
    seen, out = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if data[i:i + window] in seen:
                gone[i:i + window] = True
            seen.add(data[i:i + window])
        spans = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        out[key] = (bytes(b for b, g in zip(data, gone) if not g), len(data), int(gone.sum()), spans)
    return out


def check(df, texts, window):
    found = {r.doc_id: (bytes(r.repeats.kept), r.repeats.n_bytes, r.repeats.n_removed, r.repeats.n_spans)
             for r in remove_repeats(df, window).collect()}
    assert found == plain(texts, window)


def test_odd_documents(docs, empty):
    check(docs, {r.doc_id: r.text for r in docs.collect()}, 100)
    assert remove_repeats(empty).count() == 0


@pytest.mark.parametrize("window", [100, 37])
def test_edited_copies(spark, window):
    """Made-up texts pasted from shared passages and copies with small edits."""
    rng = np.random.default_rng(window)
    letters = list("abcdefgh é\n")
    passages = ["".join(rng.choice(letters, rng.integers(30, 400))) for _ in range(12)] + ["ab" * 150, "z" * 130]
    texts = {}
    for key in rng.permutation(160).tolist():
        text = "".join(rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choice(letters, 60)) for _ in range(5))
        for at in rng.integers(0, len(text), rng.integers(0, 4)):
            text = text[:at] + "#" + text[at + 1:]
        texts[key] = text
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    check(df, texts, window)
    twice = {r.doc_id: r.repeats for r in remove_repeats(df.union(df), window).collect()}
    assert {k: bytes(r.kept) for k, r in twice.items()} == {k: v[0] for k, v in plain(texts, window).items()}


def test_repeated_rows_and_batches(spark):
    """Made-up passages between different bytes, in rows that come several times
    and are read in batches of three."""
    rng = np.random.default_rng(5)
    some = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    passage = some(150)
    texts = {key: some(60) + passage + some(60) for key in range(12)}
    df = spark.createDataFrame(list(texts.items()) * 5, "doc_id bigint, text string").repartition(3)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = [(r.doc_id, bytes(r.repeats.kept)) for r in remove_repeats(df, 100).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted(found) == sorted((k, v[0]) for k, v in plain(texts, 100).items() for _ in range(5))
