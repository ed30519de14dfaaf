"""Fingerprint links and groups against all pairs."""

import numpy as np
import xxhash

from vidpulse.llm.components import _stars, components
from vidpulse.llm.fingerprint_links import fingerprint_links, near_duplicates, simhash


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    root = {k: k for k in prints}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {k: top(k) for k in keys}


def test_links_are_complete(spark):
    rng = np.random.default_rng(5)
    values = {int(v) for v in rng.integers(-2**63, 2**63, 40)} | {0, -1, 1, 1 << 31, -(1 << 63)}
    for v in list(values):  # chains of values that are 1 to 3 bits apart
        for _ in range(12):
            for b in rng.choice(64, rng.integers(1, 4), replace=False):
                v = (v ^ 1 << int(b)) if b < 63 else v ^ -(1 << 63)
            values.add(v)
    found = fingerprint_links(spark.createDataFrame([(v,) for v in values], "print bigint")).collect()
    want = {(a, b) for a in values for b in values if a > b and ((a ^ b) & 2**64 - 1).bit_count() <= 2}
    assert len(found) == len(want) and {(r.a, r.b) for r in found} == want


def test_near_duplicates(docs, empty):
    prints = {r.doc_id: plain_simhash(r.text or "") for r in docs.collect()}
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint & 2**64 - 1 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups(prints)
    assert near_duplicates(empty).count() == 0
    assert simhash(None, 3) == 0


def test_components_of_paths_and_stars(spark):
    links = [(i + 1, i) for i in range(100, 160)] + [(500, i) for i in range(200, 240)] + [(900, 800)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 200 for i in [*range(201, 240), 500]} | {900: 800}


def test_no_join_broadcasts_a_table_that_grows(spark, docs):
    prints = spark.createDataFrame([(1,), (2,)], "print bigint")
    links = spark.createDataFrame([(2, 1)], "a bigint, b bigint")
    for found in (fingerprint_links(prints), _stars(links), near_duplicates(docs)):
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
