"""The trie of conversation beginnings: which conversations share their first turns.

Each turn gets an id of 16 bytes, a digest of role and text.  A conversation is the string of
its turns' ids, and every task files the strings it reads in adaptive radix trees: an inner
node's table of children grows with their number, and a stretch without branches is one node.
Only depths at a whole turn are nodes of the result.

A node's name is a digest of its whole path.  Parts of one node from different tasks are
added up by name, so no task needs to hold all conversations that begin alike, and a tree that
has grown large is written out and begun anew.  A very long conversation is filed in stretches,
each in the tree of the node at which it starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.runtime import Scratch, materialize

TURN = 16  # bytes of a turn's id
ROOT = bytes(TURN)
STRETCH = 512  # turns of a conversation filed at once
TREE_TURNS = 200_000  # turns filed before a task writes out its trees
IDS_PER_LINE = 4096


def child_name(node: bytes, turn: bytes) -> bytes:
    """The name of the node that a turn leads to."""
    return hashlib.md5(node + turn).digest()


class RadixNode:
    """A stretch of bytes without branches, and the children after it by their first byte.

    Up to 16 children are kept as a short list of bytes, up to 48 behind an index of 256 bytes, and more
    in a table of 256 places.
    """

    __slots__ = ("stretch", "members", "first", "keys", "children")

    def __init__(self, stretch: bytes, members: int, first: int):
        self.stretch, self.members, self.first = stretch, members, first
        self.keys: bytearray | None = bytearray()
        self.children: list[RadixNode | None] = []

    def _place(self, byte: int) -> int:
        """Where the child for a byte is in ``children``; -1 if there is none."""
        if self.keys is None:
            return byte if self.children[byte] is not None else -1
        return self.keys[byte] - 1 if len(self.keys) == 256 else self.keys.find(byte)

    def child(self, byte: int) -> RadixNode | None:
        place = self._place(byte)
        return None if place < 0 else self.children[place]

    def put(self, byte: int, node: RadixNode) -> None:
        place = self._place(byte)
        if place >= 0:
            self.children[place] = node
            return
        if len(self.children) == 16:
            index = bytearray(256)
            for at, key in enumerate(self.keys):
                index[key] = at + 1
            self.keys = index
        elif len(self.children) == 48:
            table: list[RadixNode | None] = [None] * 256
            for key, at in enumerate(self.keys):
                if at:
                    table[key] = self.children[at - 1]
            self.keys, self.children = None, table
        if self.keys is None:
            self.children[byte] = node
            return
        self.children.append(node)
        if len(self.keys) == 256:
            self.keys[byte] = len(self.children)
        else:
            self.keys.append(byte)

    def add(self, key: bytes, conversation: int) -> None:
        """Files one conversation's string below this node."""
        node, at = self, 0
        node.members, node.first = node.members + 1, min(node.first, conversation)
        while at < len(key):
            below = node.child(key[at])
            if below is None:
                node.put(key[at], RadixNode(key[at:], 1, conversation))
                return
            same = _common(below.stretch, key, at)
            if same < len(below.stretch):
                upper = RadixNode(below.stretch[:same], below.members, below.first)
                below.stretch = below.stretch[same:]
                upper.put(below.stretch[0], below)
                node.put(key[at], upper)
                below = upper
            node, at = below, at + same
            node.members, node.first = node.members + 1, min(node.first, conversation)


def _common(stretch: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``stretch`` equal those of ``key`` from ``at`` on."""
    if key.startswith(stretch, at):
        return len(stretch)
    return next((n for n, (a, b) in enumerate(zip(stretch, key[at:])) if a != b), len(key) - at)


def whole_turns(tree: RadixNode, name: bytes, depth: int) -> Iterator[tuple[int, bytes, bytes, bytes, int, int]]:
    """Depth, name, parent's name, last turn, members and smallest member of every node at a whole turn."""
    waiting = [(child, b"", name, depth) for child in tree.children if child is not None]
    while waiting:
        node, started, name, depth = waiting.pop()
        path = started + node.stretch
        for at in range(0, len(path) - TURN + 1, TURN):
            turn, parent = path[at : at + TURN], name
            name, depth = child_name(parent, turn), depth + 1
            yield depth, name, parent, turn, node.members, node.first
        rest = path[len(path) - len(path) % TURN :]
        waiting += [(child, rest, name, depth) for child in node.children if child is not None]


def _turn_id(role: Column, text: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), F.concat(role, text))))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, turn_id, n_bytes``: the node that each turn of each conversation leads to."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"),
        _turn_id(role, text).alias("turn_id"), F.octet_length(text).cast("long").alias("n_bytes"),
    ).repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, depth, node = None, 0, ROOT
        for batch in batches:
            depths, nodes, parents = [], [], []
            for now, turn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if now != conv:
                    conv, depth, node = now, 0, ROOT
                parents.append(node)
                depth, node = depth + 1, child_name(node, turn)
                depths.append(depth)
                nodes.append(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()),
                 batch.column(1), batch.column(2)], names=["conv_id", "depth", "node", "parent", "turn_id", "n_bytes"])

    return rows.select("conv_id", "turn_id", "n_bytes").mapInArrow(
        walk, "conv_id long, depth long, node binary, parent binary, turn_id binary, n_bytes long")


def _filed(paths: DataFrame) -> DataFrame:
    """The nodes that each task finds: ``node, parent, depth, n_bytes, members, first``."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[tuple[bytes, int], RadixNode] = {}
        sizes: dict[bytes, int] = {}
        conv, start, key, filed = None, (ROOT, 0), [], 0

        def close() -> None:
            if key:
                if start not in trees:
                    trees[start] = RadixNode(b"", 0, conv)
                trees[start].add(b"".join(key), conv)

        def written() -> Iterator[pa.RecordBatch]:
            rows = [(name, parent, depth, sizes[turn], members, first) for (top, at), tree in trees.items()
                    for depth, name, parent, turn, members, first in whole_turns(tree, top, at)]
            trees.clear()
            sizes.clear()
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.binary()] * 2 + [pa.int64()] * 4)]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "parent", "depth", "n_bytes", "members", "first"])

        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if row[0] != conv or len(key) == STRETCH:
                    close()
                    if filed > TREE_TURNS:
                        yield from written()
                        filed = 0
                    conv, start, key = row[0], (row[2], row[1] - 1), []
                key.append(row[3])
                sizes[row[3]] = row[4]
                filed += 1
        close()
        yield from written()

    return paths.select("conv_id", "depth", "parent", "turn_id", "n_bytes").mapInArrow(
        file, "node binary, parent binary, depth long, n_bytes long, members long, first long")


class Trie(NamedTuple):
    """``nodes`` as described at :func:`prefix_trie`, and ``ends``: ``node, conv_id`` of where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Columns of ``nodes``: ``node`` and ``parent`` (names), ``depth`` in turns, ``conv_id`` (the smallest conversation
    that begins so), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree, itself included) and ``saved_tokens`` (bytes of text that the subtree's conversations need not repeat).
    The root stands for no turns at all.

    ``conversations`` (``conv_id``) may name some without turns; they end at the root.  Turns are ordered by
    ``turn``, missing ones first, then by role and text.  A null role or text is empty, rows with a null ``conv_id``
    are left out, a repeated row is a turn of its own, other columns are ignored.  No conversations, no nodes.
    """
    with Scratch(turns.sparkSession, "trie") as scratch:
        paths = scratch.keep(conversation_paths(turns))
        found = paths.select("conv_id").distinct()
        if conversations is not None:
            found = found.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
        root = F.lit(ROOT)
        starts = scratch.keep(found.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node")))
        top = starts.groupBy().agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
            root.alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
            F.lit(0).cast("long").alias("n_bytes"), "n_convs", "conv_id")
        below = _filed(paths).groupBy("node").agg(
            F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("n_bytes").alias("n_bytes"),
            F.sum("members").alias("n_convs"), F.min("first").alias("conv_id"))
        nodes = scratch.keep(top.unionByName(below))
        children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
        nodes = scratch.keep(nodes.join(children, "node", "left").fillna(0, ["n_children"]))

        # The nodes of which a conversation is the smallest member are the last ones of its path.  What they
        # save counts for each of them and for every node before them.
        saved = (F.col("n_convs") - 1) * F.col("n_bytes")
        own = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
        tails = nodes.groupBy("conv_id").agg(
            F.min("depth").alias("from_depth"), F.sum(saved).alias("saved"),
            F.max_by((F.col("n_children") == 0).cast("long"), "depth").alias("leaf"))
        every = paths.select("conv_id", "depth", "node").unionByName(starts)
        above = every.join(tails, "conv_id").where("depth < from_depth").groupBy("node").agg(
            F.sum("saved").alias("saved_below"), F.sum("leaf").alias("leaves_below"))
        totals = nodes.withColumns({
            "saved": F.sum(saved).over(own),
            "leaf": F.first(F.col("n_children") == 0).over(own).cast("long"),
        }).join(above, "node", "left")
        parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        result = materialize(totals.join(parents, "parent", "left").select(
            "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
            (F.col("leaf") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
            (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
        ), "trie-nodes")
        ends = materialize(every.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")), "trie-ends")
    return Trie(result, ends)


def id_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: hash of the ids that end at a node, ascending and joined by commas.

    Ids are joined in lines of neighbouring numbers first; one pass over a node's lines then hashes them.
    """
    line = F.floor(F.col("conv_id") / IDS_PER_LINE)
    lines = ends.groupBy("node", line.alias("line")).agg(
        F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")
    ).repartition("node").sortWithinPartitions("node", "line")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, text = None, hashlib.sha256()
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if now != node:
                    if node is not None:
                        done.append((node, text.hexdigest()))
                    node, text = now, hashlib.sha256(ids.encode())
                else:
                    text.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([text.hexdigest()])], names=["node", "ends_sha256"])

    return lines.select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")
