"""The tree of conversations against its definition."""

from collections import defaultdict

import numpy as np
import pytest

from vidpulse.llm import prefix_tree as module
from vidpulse.llm.prefix_tree import TernaryTree, end_node, prefix_tree, turn_paths


def plain(conversations):
    """Nodes by their turns: depth, smallest key, that of the parent, members,
    children, leaves and saved bytes."""
    members = defaultdict(list)
    for key, turns in conversations:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(key)
    first = {node: min((k for k in keys if k is not None), default=None) for node, keys in members.items()}
    rows = []
    for node, keys in members.items():
        under = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        rows.append((len(node), first[node], first[node[:-1]] if node else None, len(keys),
                     sum(len(n) == len(node) + 1 for n in under), sum(n not in parents for n in under),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)))
    return sorted(rows, key=str)


def check(spark, conversations):
    rows = [(key, i, role, text, "x") for key, turns in conversations for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, path string").repartition(3)
    silent = spark.createDataFrame([(k, []) for k, turns in conversations if not turns], "conv_id bigint, path array<binary>")
    paths = turn_paths(df).union(silent)
    found = prefix_tree(paths).collect()
    assert sorted((tuple(r[2:]) for r in found), key=str) == plain(conversations)
    assert len({r.node for r in found}) == len(found)
    ends = {r.conv_id: r.node for r in paths.select("conv_id", end_node("path").alias("node")).collect()}
    depth = {r.node: r.depth for r in found}
    assert all(depth[ends[key]] == len(turns) for key, turns in conversations)


@pytest.mark.parametrize("shard_turns", [1, 7, 10_000])
def test_made_up_conversations(spark, monkeypatch, shard_turns):
    """Made-up turns in conversations that share beginnings, one of them very long."""
    monkeypatch.setattr(module, "SHARD_TURNS", shard_turns)
    rng = np.random.default_rng(1)
    turns = [("user", "hi"), ("bot", "hi"), ("user", ""), ("", "user"), ("bot", "é 日本"), ("user", "hi there")]
    chats = [(3 * k, [turns[t] for t in rng.integers(0, 6, rng.integers(0, 5))]) for k in range(60)]
    chats += [(1000 + k, chats[5][1]) for k in range(20)] + [(1, turns * 20), (2, turns * 20 + turns[:1]), (None, turns[:2])]
    check(spark, chats)


def test_null_turns_and_order(spark):
    rows = [(1, 2, "a", "x"), (1, None, None, "y"), (1, 1, "a", None), (2, 0, "", "y"), (2, 5, "a", ""), (2, 7, "a", "x")]
    paths = turn_paths(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert len({str(r.path) for r in paths.collect()}) == 1
    assert prefix_tree(paths.limit(0)).count() == 0


def test_search_trees_are_balanced():
    tree = TernaryTree([[i] for i in range(1023)])
    deepest = 0
    for i in range(1023):
        at, steps = tree.below[0], 1
        while tree.turn[at] != i:
            at, steps = (tree.low if i < tree.turn[at] else tree.high)[at], steps + 1
        deepest = max(deepest, steps)
    assert deepest == 10
