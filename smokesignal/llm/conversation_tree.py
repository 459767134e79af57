"""Prefix tree of conversations: which openings they share, and what sharing saves.

Every node stands for a distinct sequence of first turns.  The tree is found by
peeling.  Starting with the longest conversations, each step takes the nodes of
one depth, adds the conversations that end there, strips the last turn and
groups what is left.  A node is discovered and its totals are complete in the
same step.

Conversations are written as paths of turn digests and cut into sorted ranges,
so that a task peels whole subtrees.  Only the openings on the border between
two ranges reach into several tasks.  Their partial totals, a few rows per range
and turn, are peeled last.  A popular opening or many copies of one conversation
therefore load no single task.

Edge cases: turns go by number (null first), then role, then a digest of role
and text; null roles and texts are empty; repeated rows are turns of their own;
rows without a conversation are left out; an empty table gives no nodes.  Each
task holds the digests of its range, 24 bytes a turn, and never the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smokesignal.llm.borders import by_range, in_ranges, shared_prefixes
from smokesignal.session import discard, materialize

#: Bytes of a node's digest, and the most conversation ids written as one row.
STEP = 16
IDS_PER_ROW = 8192
_NODES = (
    "node binary, parent binary, depth long, size long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string, open boolean"
)
_NAMES = [field.split()[0] for field in _NODES.split(", ")]
_ROWS = 4096


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]):
    """Arrow batches of a bounded number of rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield _batch(held, names, types)
            held = []
    if held:
        yield _batch(held, names, types)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, sizes)``: the digests of a conversation's openings, in order.

    ``sizes`` packs the bytes of each turn's text.  ``conversations`` adds
    conversations that may have no turns.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    parts = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.md5(content)).alias("digest"),
        F.octet_length(text).cast("long").alias("size"),
        "turn",
        role.alias("role"),
    )
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        parts = parts.unionByName(ids, allowMissingColumns=True)

    def paths(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            node, path, sizes = b"", bytearray(), []
            for _, digest, size in own:
                if digest is not None:
                    node = md5(node + digest).digest()
                    path += node
                    sizes.append(size)
            yield conv_id, bytes(path), np.array(sizes, np.int64).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.binary(), pa.binary()]
        return _batches(paths(_rows(batches)), ["conv_id", "path", "sizes"], types)

    return (
        parts.where("conv_id is not null")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "digest")
        .select("conv_id", "digest", "size")
        .mapInArrow(run, "conv_id long, path binary, sizes binary")
    )


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """Equal conversations as few rows: ``(path, sizes, first, n_convs, ids)``.

    ``ids`` lists the conversations in ascending order, at most ``IDS_PER_ROW``.
    """

    def merge(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, same in groupby(rows, key=lambda row: row[1]):
            ids, sizes = [], b""
            for conv_id, _, sizes in same:
                ids.append(conv_id)
                if len(ids) == IDS_PER_ROW:
                    yield path, sizes, ids[0], len(ids), ",".join(map(str, ids))
                    ids = []
            if ids:
                yield path, sizes, ids[0], len(ids), ",".join(map(str, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.string()]
        return _batches(merge(_rows(batches)), ["path", "sizes", "first", "n_convs", "ids"], types)

    return (
        paths.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .mapInArrow(run, "path binary, sizes binary, first long, n_convs long, ids string")
    )


@dataclass(slots=True)
class _Node:
    """Totals of a node while its conversations and children are merged."""

    path: bytes
    sizes: bytes
    first: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None

    def add(self, first: int, convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs += convs

    def add_child(self, first: int, convs: int, leaves: int, saved: int) -> None:
        self.add(first, convs)
        self.children += 1
        self.leaves += leaves
        self.saved += saved


def _id(path: bytes, depth: int) -> bytes:
    return path[STEP * (depth - 1) : STEP * depth] if depth else b""


def _ended(rows: Iterator[tuple]) -> dict[int, list[_Node]]:
    """The distinct conversations of a range by their number of turns."""
    ended = defaultdict(list)
    for path, same in groupby(rows, key=lambda row: row[1]):
        node, digest = None, sha256()
        for _, _, sizes, first, convs, ids in same:
            digest.update((("," if node else "") + ids).encode())
            node = node or _Node(path, sizes)
            node.add(first, convs)
        node.ends = digest.hexdigest()
        ended[len(path) // STEP].append(node)
    return ended


def _peel(ended: dict[int, list[_Node]], shared: set[bytes]) -> Iterator[tuple]:
    """Node rows from the greatest depth up; ``shared`` nodes stay open."""
    level: dict[bytes, _Node] = {}
    below: dict[bytes, list[list]] = {}
    for depth in range(max(ended), -1, -1):
        for node in ended.get(depth, ()):
            held = level.setdefault(_id(node.path, depth), node)
            if held is not node:
                held.add(node.first, node.convs)
                held.ends = node.ends
        above: dict[bytes, _Node] = {}
        waiting: dict[bytes, list[list]] = defaultdict(list)
        for key, node in level.items():
            is_open = key in shared
            size = int.from_bytes(node.sizes[8 * (depth - 1) : 8 * depth], "little") if depth else 0
            parent = _id(node.path, depth - 1) if depth else None
            for row in below.get(key, ()):
                row[5] = None if is_open else node.first
                yield tuple(row)
            if depth:
                upper = above.get(parent)
                if upper is None:
                    upper = above[parent] = _Node(node.path, node.sizes)
            if not is_open:
                node.leaves = node.leaves or 1
                node.saved += (node.convs - 1) * size
                upper.add_child(node.first, node.convs, node.leaves, node.saved)
            totals = [node.convs, node.children, node.leaves, node.saved, node.ends]
            row = [key, parent, depth, size, node.first, None, *totals, is_open]
            if is_open:
                yield tuple(row)
            else:
                waiting[parent].append(row)
        level, below = above, waiting


def _close(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Complete the nodes that several ranges share from their partial totals."""
    nodes: dict[bytes, _Node] = {}
    places: dict[bytes, tuple] = {}
    for key, parent, depth, size, first, _, convs, children, leaves, saved, ends, _ in rows:
        node = nodes.setdefault(key, _Node(b"", b""))
        places[key] = (-depth, parent, size)
        if first is not None:
            node.add(first, convs)
        node.children += children
        node.leaves += leaves
        node.saved += saved
        node.ends = node.ends or ends
    order = sorted(places, key=lambda key: places[key][0])
    for key in order:
        node, (_, parent, size) = nodes[key], places[key]
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * size
        if parent is not None:
            nodes[parent].add_child(node.first, node.convs, node.leaves, node.saved)
    for key in order:
        node, (depth, parent, size) = nodes[key], places[key]
        above = None if parent is None else nodes[parent].first
        totals = (node.convs, node.children, node.leaves, node.saved, node.ends)
        yield key, parent, -depth, size, node.first, above, *totals, True


def _node_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    kinds = {"binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}
    types = [kinds.get(field.split()[1], pa.int64()) for field in _NODES.split(", ")]
    return _batches(rows, _NAMES, types)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``.

    Columns: ``node`` and ``parent`` (digests; the root is empty), ``depth`` in
    turns, ``conv_id`` (the smallest conversation that starts so; with
    ``depth`` it points at the node's last turn), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (openings in the subtree that
    nothing continues), ``saved_bytes`` (text bytes that sharing the subtree's
    turns saves) and ``ends_sha256`` (over the comma-joined ids of the
    conversations that end here; null if none do).
    """
    merged = _distinct_paths(conversation_paths(turns, conversations))
    ranges = in_ranges(merged, "path")
    shared = {
        part: {b""} | {_id(side, n) for side in sides for n in range(1, len(side) // STEP + 1)}
        for part, sides in shared_prefixes(ranges, "path").items()
    }

    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groupby(_rows(batches), key=lambda row: row[0]):
            yield from _node_batches(_peel(_ended(rows), shared[part]))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _node_batches(_close(_rows(batches)))

    peeled = materialize(
        by_range(ranges, "path", "first")
        .select("part", "path", "sizes", "first", "n_convs", "ids")
        .mapInArrow(peel, _NODES)
    )
    discard(ranges)
    closed = materialize(peeled.where("open").coalesce(1).mapInArrow(close, _NODES))
    parents = closed.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = (
        peeled.where("not open")
        .join(parents, "parent", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    )
    return inner.select(_NAMES).unionByName(closed).drop("size", "open")
