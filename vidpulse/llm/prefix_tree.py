"""The tree of shared beginnings of conversations, for training that computes each only once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.storage import written

#: Turns of distinct conversations in one shard of the tree.
SHARD_TURNS = 200_000
#: The node that all conversations start from.
ROOT = hashlib.md5(b"").digest()
PARTIAL = ("node binary, parent binary, depth int, first bigint, parent_first bigint, members bigint, children bigint, "
           "leaves bigint, saved bigint, size bigint, border boolean")


def turn_paths(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``key`` and ``path``, the ids of its turns in order.

    An id is 24 bytes: a 128-bit digest of role and text, and the UTF-8 size of the
    text. Null roles and texts count as empty, a null ``order`` comes first, and turns
    with the same one are in the order of role, the text's first 64 characters and id.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    turn_id = F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text).cast("bigint")), 16, "0")))
    place = [F.col(order).alias("at"), role.alias("role"), F.left(text, F.lit(64)).alias("start")]
    placed = turns.select(F.col(key), F.struct(*place, turn_id.alias("id")).alias("turn"))
    return placed.groupBy(key).agg(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["id"]).alias("path"))


def end_node(path: str | Column) -> Column:
    """The id of the node where a conversation with this ``path`` ends."""
    return F.aggregate(path, F.lit(ROOT), lambda node, turn: F.unhex(F.md5(F.concat(node, turn))))


class TernaryTree:
    """A ternary search tree over sequences of turn numbers.

    Node 0 is the empty sequence. ``below`` leads to the turns that may follow a
    node, a binary search tree linked by ``low`` and ``high``; 0 is no link. ``parent``
    is the node that a turn follows, and always has a smaller number.
    """

    def __init__(self, paths: list[list[int]]):
        self.turn, self.parent = [-1], [-1]
        self.low, self.high, self.below = [0], [0], [0]
        self.ends = [0] * len(paths)
        spans = [(0, len(paths))]
        while spans:  # the median of sorted paths first keeps the search trees balanced
            start, end = spans.pop()
            if start < end:
                middle = (start + end) // 2
                self.ends[middle] = self._insert(paths[middle])
                spans += [(start, middle), (middle + 1, end)]

    def _insert(self, path: list[int]) -> int:
        node = 0
        for turn in path:
            links, at = self.below, node
            found = links[at]
            while found and self.turn[found] != turn:
                links, at = self.low if turn < self.turn[found] else self.high, found
                found = links[at]
            if not found:
                found = links[at] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(node)
                for links in (self.low, self.high, self.below):
                    links.append(0)
            node = found
        return node

    def branch(self, node: int) -> Iterator[int]:
        """The node and all that lead to it."""
        while node >= 0:
            yield node
            node = self.parent[node]


class Totals:
    """What is summed over the subtree of a node."""

    __slots__ = ("first", "members", "children", "leaves", "saved")

    def __init__(self, first: float = inf, members: int = 0, children: int = 0, leaves: int = 0, saved: int = 0):
        self.first, self.members, self.children, self.leaves, self.saved = first, members, children, leaves, saved

    def add(self, other: Totals) -> None:
        self.first = min(self.first, other.first)
        self.members += other.members
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved

    def close(self, size: int, parent: Totals | None) -> None:
        """Count the node itself, once its whole subtree is known, and pass the sums on."""
        self.leaves += not self.children
        self.saved += (self.members - 1) * size
        if parent:
            parent.add(Totals(self.first, self.members, 1, self.leaves, self.saved))

    def row(self) -> tuple:
        return self.members, self.children, self.leaves, self.saved


def _known(first: float) -> int | None:
    return None if first == inf else first


def _shard(paths: list[list[bytes]], members: list[int], firsts: list[int | None]) -> list[tuple]:
    """The nodes of one shard of sorted paths. Those on its first and last path may go
    on in other shards, so they are left open and hold the sums of their closed children."""
    turns = sorted(set().union(*paths))
    number = {turn: i for i, turn in enumerate(turns)}
    tree = TernaryTree([[number[turn] for turn in path] for path in paths])
    totals = [Totals() for _ in tree.turn]
    for end, n, first in zip(tree.ends, members, firsts):
        totals[end].add(Totals(inf if first is None else first, n))
    border = {*tree.branch(tree.ends[0]), *tree.branch(tree.ends[-1])}
    size = [0] + [int.from_bytes(turns[t][16:]) for t in tree.turn[1:]]
    for i in range(len(totals) - 1, -1, -1):
        if i not in border:
            totals[i].close(size[i], totals[tree.parent[i]])
    node, depth, rows = [ROOT], [0], []
    for i, found in enumerate(totals):
        up = tree.parent[i]
        if i:
            node.append(hashlib.md5(node[up] + turns[tree.turn[i]]).digest())
            depth.append(depth[up] + 1)
        known_parent = None if up in border or not i else _known(totals[up].first)
        rows.append((node[i], node[up] if i else None, depth[i], _known(found.first), known_parent, *found.row(), size[i], i in border))
    return rows


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), *((n, pa.int64()) for n in (
        "first", "parent_first", "members", "children", "leaves", "saved", "size")), ("border", pa.bool_())])
    shard = lambda held: pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*_shard(*map(list, zip(*held)))), kind.types)], schema=kind)
    held, turns = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            held.append(row)
            turns += len(row[0])
            if turns >= SHARD_TURNS:
                yield shard(held)
                held, turns = [], 0
    if held:
        yield shard(held)


def _join_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the open nodes of all shards and close them, deepest first."""
    totals, places = {}, {}
    for batch in batches:
        for node, parent, depth, first, size, *sums in zip(*(column.to_pylist() for column in batch.columns)):
            totals.setdefault(node, Totals()).add(Totals(inf if first is None else first, *sums))
            places[node] = depth, parent, size
    for node, (_, parent, size) in sorted(places.items(), key=lambda place: -place[1][0]):
        totals[node].close(size, totals.get(parent))
    rows = [(node, parent, depth, _known(totals[node].first), _known(totals[parent].first) if parent else None, *totals[node].row())
            for node, (depth, parent, _) in places.items()]
    if rows:
        types = [pa.binary(), pa.binary(), pa.int32(), *[pa.int64()] * 6]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                         ["node", "parent", "depth", "first", "parent_first", "members", "children", "leaves", "saved"])


def prefix_tree(paths: DataFrame, key: str = "conv_id", path: str = "path") -> DataFrame:
    """The tree of all beginnings of the conversations in ``paths`` (see ``turn_paths``).

    Each distinct sequence of first turns is a node, and the empty one is the root; the
    conversations that start with it are its members. Returns ``node`` and ``parent``
    (ids), ``depth``, ``first`` (smallest ``key`` of a member), ``parent_first`` (that of
    the parent), ``members``, ``children``, ``leaves`` (nodes without children in the
    subtree) and ``saved``: the bytes of text that need no second pass if members share
    the subtree's turns. Conversations without turns are members of the root alone, ones
    without a key count but are never first, and no conversations give no nodes.

    Equal conversations are counted first, so a frequent one is a single row. Distinct ones
    are sorted by their turns and cut into shards of ``SHARD_TURNS`` turns, with a ternary
    search tree each. Only nodes on the first or last path of a shard can go on in
    another; these are merged in one task, which so gets two paths per shard. The turn
    ids of one conversation must fit into a row.
    """
    distinct = paths.groupBy(F.col(path).alias("path")).agg(F.count("*").alias("members"), F.min(F.col(key).cast("bigint")).alias("first"))
    shards = written(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_grow, PARTIAL), "prefix-tree-shards")
    open_nodes = shards.where("border").select("node", "parent", "depth", "first", "size", "members", "children", "leaves", "saved")
    columns = ["node", "parent", "depth", "first", "parent_first", "members", "children", "leaves", "saved"]
    joined = written(open_nodes.repartition(1).mapInArrow(_join_borders, shards.select(*columns).schema), "prefix-tree-borders")
    inner = shards.where("not border")
    parents = joined.select(F.col("node").alias("parent"), F.col("first").alias("from_border"))
    below = inner.join(parents, "parent", "left").withColumn("parent_first", F.coalesce("from_border", "parent_first"))
    return below.select(*columns).union(joined)
