"""The prefix tree of conversations: which openings are shared, and how much text sharing them saves.

A conversation becomes a path of hashes, one for each of its prefixes.  Every
task gathers its paths in a z-fast trie (Belazzougui, Boldi and Vigna,
"Dynamic z-fast tries"), a compacted trie whose nodes are found by their hash
at one chosen depth, so that a path meets few of them.  Its edges, expanded to
single turns, are then added up over all tasks.  A common opening leaves a
task as one row, however many conversations share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.session import materialize

# Bytes of a prefix's hash.
SIZE = 16
# A task's trie is passed on and begun anew after holding so many turns.
HELD_TURNS = 1 << 20
# Rows of a record batch that leaves a task.
BATCH_ROWS = 1 << 16


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


def _prefix(path: bytes, depth: int) -> bytes:
    return path[SIZE * (depth - 1) : SIZE * depth]


class _Node:
    """The turns after depth ``start`` up to ``stop`` on ``path``, which no path leaves in between."""

    __slots__ = ("start", "stop", "path", "parent", "least", "n_convs", "n_ends")

    def __init__(self, start: int, stop: int, path: bytes, parent: _Node | None):
        self.start, self.stop, self.path, self.parent = start, stop, path, parent
        self.least, self.n_convs, self.n_ends = None, 0, 0


class PrefixTrie:
    """A z-fast trie of conversation paths, with the smallest id and the number of those that end at each node."""

    def __init__(self):
        self.root = _Node(0, 0, b"", None)
        self.nodes = [self.root]
        self.handles: dict[bytes, _Node] = {}  # by the prefix at the two-fattest depth of a node's turns
        self.branches: dict[bytes, _Node] = {}  # by the first prefix below a parent
        self.held = 0

    def _place(self, node: _Node) -> None:
        self.handles[_prefix(node.path, two_fattest(node.start, node.stop))] = node
        self.branches[_prefix(node.path, node.start + 1)] = node

    def _add(self, start: int, stop: int, path: bytes, parent: _Node) -> _Node:
        node = _Node(start, stop, path, parent)
        self.nodes.append(node)
        self._place(node)
        return node

    def last_shared(self, path: bytes) -> _Node:
        """The deepest node whose turns all lie on ``path``, by fat binary search over depths."""
        found, low, high = self.root, 0, len(path) // SIZE
        while low < high:
            depth = two_fattest(low, high)
            node = self.handles.get(_prefix(path, depth))
            if node is None:
                high = depth - 1
            elif SIZE * node.stop <= len(path) and _prefix(path, node.stop) == _prefix(node.path, node.stop):
                found, low = node, node.stop
            else:
                return node.parent  # the path leaves within this node's turns
        return found

    def _end_of(self, path: bytes) -> _Node:
        """The node at which ``path`` ends, made if need be."""
        length, node = len(path) // SIZE, self.last_shared(path)
        if node.stop == length:
            return node
        below = self.branches.get(_prefix(path, node.stop + 1))
        if below is not None:
            low, high = node.stop + 1, min(below.stop, length)
            while low < high:  # the deepest prefix that both share
                middle = (low + high + 1) // 2
                if _prefix(path, middle) == _prefix(below.path, middle):
                    low = middle
                else:
                    high = middle - 1
            del self.handles[_prefix(below.path, two_fattest(below.start, below.stop))]
            upper = self._add(below.start, low, below.path, node)
            below.start, below.parent = low, upper
            self._place(below)
            node = upper
        if node.stop == length:
            return node
        self.held += length
        return self._add(node.stop, length, path, node)

    def insert(self, ids: list[int], paths: list[bytes]) -> None:
        """Insert a batch of conversations; equal ones are located once."""
        ends: dict[bytes, list] = {}
        for conv, path in zip(ids, paths, strict=True):
            end = ends.setdefault(path[-SIZE:], [path, conv, 0])
            end[1], end[2] = min(end[1], conv), end[2] + 1
        for path, least, n in ends.values():
            node = self._end_of(path)
            node.least = least if node.least is None else min(least, node.least)
            node.n_ends += n

    def expand(self) -> Iterator[tuple]:
        """A row for each depth: ``node, parent, depth, conv_id, n_convs, n_ends``."""
        for node in self.nodes:
            node.n_convs = node.n_ends
        for node in sorted(self.nodes, key=lambda n: -n.stop):
            above = node.parent
            if above is not None:
                above.n_convs += node.n_convs
                above.least = node.least if above.least is None else min(above.least, node.least)
        yield b"", None, 0, self.root.least, self.root.n_convs, self.root.n_ends
        for node in self.nodes:
            for depth in range(node.start + 1, node.stop + 1):
                ends = node.n_ends if depth == node.stop else 0
                yield _prefix(node.path, depth), _prefix(node.path, depth - 1), depth, node.least, node.n_convs, ends


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Sorted turns to one row per conversation: its id, the hashes of its prefixes, the bytes of its turns."""
    current, path, sizes, last = None, [], [], b""
    for batch in batches:
        for conv, digest, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv != current:
                if current is not None:
                    yield current, b"".join(path), sizes
                current, path, sizes, last = conv, [], [], b""
            if digest is not None:
                last = hashlib.blake2b(last + digest, digest_size=SIZE).digest()
                path.append(last)
                sizes.append(size)
    if current is not None:
        yield current, b"".join(path), sizes


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The nodes of a task's paths, through tries of bounded size."""
    trie = PrefixTrie()
    for batch in batches:
        trie.insert(batch[0].to_pylist(), batch[1].to_pylist())
        if trie.held >= HELD_TURNS:
            yield from trie.expand()
            trie = PrefixTrie()
    if trie.root.n_ends or len(trie.nodes) > 1:
        yield from trie.expand()


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """What each conversation adds to the nodes on its path: ``node, n_children, n_leaves, saved_tokens``.

    A node belongs to the smallest conversation through it, so each
    conversation owns its path from depth ``top`` on.  Owned nodes count for
    all nodes above them, and turns above ``top`` are shared with a smaller one.
    """
    for batch in batches:
        for path, sizes, top, leaf in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            length = len(sizes)
            top = length + 1 if top is None else top
            saved = np.cumsum([0, *sizes[: max(top - 1, 0)]])
            for depth in range(length + 1):
                above = int(saved[-1] - saved[depth - 1 if depth else 0]) if depth < top else 0
                yield (_prefix(path, depth) if depth else b""), int(top <= depth + 1 <= length), int(bool(leaf)), above


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Sorted pairs of end node and conversation to one hash of the ids per node."""
    current, ids = None, None
    for batch in batches:
        for node, conv in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
            if node != current:
                if ids is not None:
                    yield current, ids.hexdigest()
                current, ids = node, hashlib.sha256(str(conv).encode())
            else:
                ids.update(f",{conv}".encode())
    if ids is not None:
        yield current, ids.hexdigest()


def _mapped(table: DataFrame, function, columns: dict[str, tuple[str, pa.DataType]]) -> DataFrame:
    schema = pa.schema([(name, kind) for name, (_, kind) in columns.items()])
    ddl = ", ".join(f"{name} {written}" for name, (written, _) in columns.items())
    return table.mapInArrow(lambda batches: _batches(function(batches), schema), ddl)


_LONG, _BYTES = ("bigint", pa.int64()), ("binary", pa.binary())


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``
    (its turns), ``parent_conv_id`` (``conv_id`` of the beginning one turn
    shorter), ``n_convs``, ``n_children`` (beginnings one turn longer),
    ``n_leaves`` (those below or here that no conversation continues),
    ``saved_tokens`` (UTF-8 bytes of text below or here that would be repeated
    without sharing) and ``ends_sha256`` (hash of the ascending, comma-joined
    ids of the conversations that end here).

    Turns are taken in order of ``turn``, null first, and turns with one number
    in an order that their content fixes; a repeated row is a turn of its own.
    Null roles and texts count as empty, and turns without ``conv_id`` are
    left out.  ``conversations`` may list ids that count even without turns.
    Other columns are ignored; empty tables give no rows.  A task holds the
    hashes of one conversation at a time, about 100 bytes a turn.
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    content = F.concat(F.octet_length(filled(role)).cast("string"), F.lit(":"), filled(role), filled(text))
    rows = turns.select(
        F.col(conv_id).cast("bigint").alias("conv_id"), F.col(turn).alias("turn"),
        F.unhex(F.md5(content.cast("binary"))).alias("digest"), F.octet_length(filled(text)).cast("bigint").alias("size"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_id).cast("bigint").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    paths = materialize(
        _mapped(ordered.select("conv_id", "digest", "size"), _paths,
                {"conv_id": _LONG, "path": _BYTES, "sizes": ("array<bigint>", pa.list_(pa.int64()))}),
        "conversation-paths",
    )

    found = _mapped(paths.select("conv_id", "path"), _nodes, {
        "node": _BYTES, "parent": _BYTES, "depth": ("int", pa.int32()), "conv_id": _LONG, "n_convs": _LONG, "n_ends": _LONG,
    })
    nodes = materialize(
        found.groupBy("node").agg(
            F.max("parent").alias("parent"), F.max("depth").cast("bigint").alias("depth"), F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"),
        ),
        "conversation-nodes",
    )
    owned = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max(F.col("n_convs") == F.col("n_ends")).alias("leaf")
    )
    shares = _mapped(
        paths.join(owned, "conv_id", "left").select("path", "sizes", "top", "leaf"), _shares,
        {"node": _BYTES, "n_children": _LONG, "n_leaves": _LONG, "saved_tokens": _LONG},
    )
    sums = shares.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])

    end = F.when(F.octet_length("path") > 0, F.expr(f"substring(path, -{SIZE}, {SIZE})")).otherwise(F.lit(b""))
    ends = _mapped(
        paths.select(end.alias("node"), "conv_id").repartition("node").sortWithinPartitions("node", "conv_id"),
        _end_hashes, {"node": _BYTES, "ends_sha256": ("string", pa.string())},
    )

    # Most nodes lie directly below the root, whose conversation is therefore looked up once.
    root = nodes.where("depth = 0").select("conv_id").first()
    parents = nodes.where("depth > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    deeper = F.when(F.col("depth") > 1, F.col("parent"))
    above = F.when(F.col("depth") == 1, F.lit(root[0] if root else None)).otherwise(F.col("above"))
    return (
        nodes.withColumn("parent", deeper)
        .join(parents, "parent", "left")
        .join(sums, "node")
        .join(ends, "node", "left")
        .select(
            "conv_id", "depth", above.cast("bigint").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
