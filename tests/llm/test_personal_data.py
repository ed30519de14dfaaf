"""Spans against Python's regular expressions. All data here is made up for the test."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidpulse.llm.personal_data import boost, checked_spans, evaluate, find_personal_data, mask_spans

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(2)
    parts = ["a.b@c.example", "x@y", "@", ".", "+1 (555) 010-1234", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255", "1.2.3.4.5.6.7.8",
             "300.1.1.1", "é👍", " ", "  ", "\n", "+", "%d", "7", "-", "00000000000000", "word"]
    return ["".join(rng.choice(parts, rng.integers(1, 14))) for _ in range(400)] + [None, "", "9" * 30_000, "a" * 60_000, "1." * 20_000, "5 " * 3000]


def test_checked_spans(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = df.select("text", checked_spans(F.coalesce("text", F.lit(""))).alias("s")).collect()
    assert len(found) == len(texts)
    for text, spans in found:
        assert [(s.kind, s.start, s.end) for s in spans] == plain(text or "") and all(s.value == text[s.start:s.end] for s in spans)


def test_added_spans_and_masks(spark, docs, empty):
    rows = [(i, f"call +1 (555) 010-{1000 + i} or {i * 7919 % 99991} now") for i in range(300)]
    rows += [(1000 + i, f"build {i * 104729 + 10**8} of x") for i in range(200)] + [(5000, "call (555) 010-7777 now"), (5001, None)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    masked = {r.doc_id: r.m for r in found.select("doc_id", mask_spans(F.col("text"), F.concat("personal.checked", "personal.added")).alias("m")).collect()}
    assert masked[0] == "call [phone] or 0 now" and masked[5000] == "call [phone] now" and masked[5001] is None
    assert masked[1003] == rows[303][1]
    assert find_personal_data(docs).count() == docs.count() and find_personal_data(empty).count() == 0


def test_boosting_learns_an_interaction():
    x = np.random.default_rng(0).integers(0, 10, (2000, 3)).astype(float)
    y = ((x[:, 0] > 4) & (x[:, 1] > 6)).astype(float)
    assert ((evaluate(boost(x[:1000], y[:1000]), x[1000:]) > 0) == y[1000:]).mean() > 0.98
