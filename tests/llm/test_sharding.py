"""Shards: every row once, copies together, sizes near equal."""

from collections import defaultdict

import numpy as np

from vidpulse.llm.sharding import best_fit_decreasing, deal_into_shards


def test_shards(docs, empty):
    found = deal_into_shards(docs, 4).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in found} == {k: len(t.encode()) + 1 for k, t in texts.items()}
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert deal_into_shards(empty, 4).count() == 0


def test_sizes_are_near_equal_with_a_hot_group(spark):
    rows = [(i, "copy of a hot text" if i % 3 == 0 else f"text {i * 7919}") for i in range(6000)]
    rows += [(10_000 + i, f"pair {i // 2}" * 9) for i in range(400)]
    found = deal_into_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 8).collect()
    sizes, text, shards = defaultdict(int), dict(rows), defaultdict(set)
    for r in found:
        sizes[r.shard] += r["size"]
        shards[text[r.doc_id]].add(r.shard)
    assert len(sizes) == 8 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(len(s) == 1 for t, s in shards.items() if "hot" not in t)


def test_best_fit_takes_the_tightest_bin():
    sizes = np.random.default_rng(1).integers(1, 50, 3000).tolist()
    chosen, bins = best_fit_decreasing(sizes, 60)
    left = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):  # the same by looking at every bin
        fitting = [(room, b) for b, room in enumerate(left) if room >= sizes[item]]
        if not fitting:
            left.append(60)
        b = min(fitting)[1] if fitting else len(left) - 1
        left[b] -= sizes[item]
        assert chosen[item] == b
    assert bins == len(left)
