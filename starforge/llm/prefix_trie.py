"""The trie of conversation prefixes: which beginnings conversations share, and what sharing them saves.

A conversation becomes a path: one 16-byte key for each turn, in order. Sorted by path, the
conversations below a trie node follow each other. Some paths of a sample split the sorted order into
ranges, and every worker gets the splitters. A node can only reach over the end of a range if it is the
beginning of a splitter; these nodes are the skeleton. Each worker reads its range once,
in order, and finishes every other node alone. Of a skeleton node it reports a part: counts that add up
over the ranges, because each thing to count once is counted in one agreed range.

A range ends between two conversations even if both have the same path, so many equal
conversations spread over many ranges. A worker holds the nodes of one path and those that wait for their
parent to end; a conversation takes about 300 bytes for each of its turns there.

An absent role or text is an empty one, and an absent turn number comes first. Turns of one conversation with equal
numbers are ordered by their keys. Rows without a conversation id are left out. Without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.store import materialize

KEY_BYTES = 16
# Sampled paths for each range, and the most bytes that all sampled paths are expected to take.
SAMPLES = 8
SAMPLE_BYTES = 8 << 20
# Ids that are hashed or passed on in one piece, and rows that leave a worker together.
PIECE = 50_000


def conversation_paths(turns: DataFrame, id_col: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, its ``path`` and the ``sizes`` of its texts in code points."""
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    key = F.md5(F.concat(F.length(by).cast("string"), F.lit(":"), by, said))
    ordered = F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), key.alias("key"), F.length(said).alias("size"))))
    found = turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col)).agg(ordered.alias("turns"))
    return found.select(id_col, F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.size").alias("sizes"))


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    low, high = 0, min(len(one), len(other)) // KEY_BYTES
    if one[: high * KEY_BYTES] == other[: high * KEY_BYTES]:
        return high
    while low < high - 1:
        middle = (low + high) // 2
        if one[low * KEY_BYTES : middle * KEY_BYTES] == other[low * KEY_BYTES : middle * KEY_BYTES]:
            low = middle
        else:
            high = middle
    return low


class Skeleton:
    """The trie of the splitters: the sorted paths and how many turns each shares with the one before."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.shared = [0, *(shared_turns(a[0], b[0]) for a, b in zip(splitters, splitters[1:], strict=False))]

    def range_of(self, path: bytes, conversation: int) -> int:
        """The range of a conversation. Range i + 1 begins with splitter i."""
        return bisect_right(self.splitters, (path, conversation))

    def reach(self, splitter: int, depth: int) -> tuple[int, int]:
        """The first and the last splitter below the node that has ``depth`` turns of ``splitter``."""
        first = last = splitter
        while first and self.shared[first] >= depth:
            first -= 1
        while last + 1 < len(self.splitters) and self.shared[last + 1] >= depth:
            last += 1
        return first, last


class _Node:
    """An open node. ``first`` and ``last`` are its splitters; other nodes have none."""

    __slots__ = ("children", "digest", "ends", "first", "last", "leaves", "least", "members", "saved", "size", "waiting")

    def __init__(self, size: int, reach: tuple[int | None, int | None]):
        self.size, (self.first, self.last) = size, reach
        self.members = self.children = self.leaves = self.saved = 0
        self.least = self.digest = None
        self.ends: list[str] = []
        self.waiting: list[list] = []


COLUMNS = ["id", "depth", "parent", "below", "members", "children", "leaves", "saved", "ends", "splitter", "piece"]


def _schema(kind: str) -> str:
    counts = "members long, children long, leaves long, saved long"
    return f"id {kind}, depth long, parent {kind}, below int, {counts}, ends string, splitter int, piece long"


class _Range:
    """Reads the sorted conversations of one range and makes rows of ``COLUMNS``.

    A row with ``splitter`` is a part of a skeleton node, or with ``piece`` a piece of the ids that end there. A
    finished node right below a skeleton node names that one's splitter in ``below``, as its id is not known yet.
    """

    def __init__(self, skeleton: Skeleton, number: int):
        self.skeleton, self.number = skeleton, number
        self.before = number - 1 if number else None
        self.after = number if number < len(skeleton.splitters) else None
        self.stack: list[_Node] = []
        self.path = b""
        self.pieces = 0
        self.rows: list[list] = []

    def _open(self, path: bytes, sizes: list[int], start: int) -> None:
        known = [(s, shared_turns(path, self.skeleton.splitters[s][0])) for s in (self.before, self.after) if s is not None]
        for depth in range(start, len(path) // KEY_BYTES + 1):
            on = next((s for s, shared in known if depth <= shared), None)
            reach = (None, None) if on is None else self.skeleton.reach(on, depth)
            # Every range that a skeleton node reaches opens it; the one that begins with its first splitter counts it.
            if depth and (on is None or self.number == reach[0] + 1):
                self.stack[-1].children += 1
            self.stack.append(_Node(sizes[depth - 1] if depth else 0, reach))

    def _pass_on_ends(self, node: _Node, depth: int) -> None:
        joined = ",".join(node.ends)
        if node.first is None:
            if node.digest is None:
                node.digest = hashlib.sha256()
            elif joined:
                joined = f",{joined}"
            node.digest.update(joined.encode())
        elif joined:
            self.pieces += 1
            self.rows.append([None, depth, None, None, None, None, None, None, joined, node.first, (self.number << 32) + self.pieces])
        node.ends = []

    def _close(self, had_child: bool) -> None:
        """End the deepest open node; ``had_child`` if this range holds a longer path below it."""
        node, depth = self.stack.pop(), len(self.stack)
        parent = self.stack[-1] if self.stack else None
        self._pass_on_ends(node, depth)
        split = node.first is not None
        if not had_child and (not split or self.number == node.last + 1):
            # The longest path below a node comes last.
            node.leaves += 1
        node.saved += (node.members - (not split or self.number == node.first + 1)) * node.size
        if parent:
            parent.members += node.members
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.least = node.least if parent.least is None else min(parent.least, node.least)
        counts = [node.members, node.children, node.leaves, node.saved]
        below = parent.first if parent else None
        if split:
            self.rows.append([node.least, depth, None, below, *counts, None, node.first, None])
            return
        for child in node.waiting:
            child[2] = node.least
        self.rows += node.waiting
        row = [node.least, depth, None, below, *counts, node.digest.hexdigest(), None, None]
        (self.rows if parent is None or below is not None else parent.waiting).append(row)

    def _close_to(self, depth: int) -> None:
        """End all open nodes with more than ``depth`` turns."""
        had_child = False
        while len(self.stack) > depth + 1:
            self._close(had_child)
            had_child = True

    def add(self, conversation: int, path: bytes, sizes: list[int]) -> None:
        if self.stack:
            shared = shared_turns(self.path, path)
            self._close_to(shared)
            self._open(path, sizes, shared + 1)
        else:
            self._open(path, sizes, 0)
        self.path = path
        node = self.stack[-1]
        node.members += 1
        node.least = conversation if node.least is None else min(node.least, conversation)
        node.ends.append(str(conversation))
        if len(node.ends) >= PIECE:
            self._pass_on_ends(node, len(self.stack) - 1)

    def finish(self) -> None:
        self._close_to(-1)


def _routed(skeleton: Skeleton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = [skeleton.range_of(path, i) for i, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranges, pa.int32())], ["id", "path", "sizes", "range"])

    return run


def _finished(skeleton: Skeleton, kind: pa.DataType):
    types = [kind, pa.int64(), kind, pa.int32(), *[pa.int64()] * 4, pa.string(), pa.int32(), pa.int64()]

    def batch_of(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: _Range | None = None
        for batch in batches:
            for conversation, path, sizes, number in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = at or _Range(skeleton, number)
                at.add(conversation, path, sizes)
                if len(at.rows) >= PIECE:
                    yield batch_of(at.rows)
                    at.rows = []
        if at:
            at.finish()
            yield batch_of(at.rows)

    return run


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for all pieces of a node, which follow each other in order."""
    node, digest = None, None
    out: list[tuple] = []
    for batch in batches:
        for splitter, depth, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node == (splitter, depth):
                digest.update(f",{ids}".encode())
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = (splitter, depth), hashlib.sha256(ids.encode())
    if node:
        out.append((*node, digest.hexdigest()))
        columns = zip(zip(*out, strict=True), [pa.int32(), pa.int64(), pa.string()], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["splitter", "depth", "digest"])


def _splitters(paths: DataFrame, ranges: int) -> list[tuple[bytes, int]]:
    """At most ``ranges`` - 1 conversations that cut the sorted order into like parts, from a bounded sample."""
    count, size = paths.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("path")), F.lit(0))).first()
    one_in = max(1, count // (SAMPLES * ranges), -(-size // SAMPLE_BYTES))
    sample = sorted((bytes(r.path), r.id) for r in paths.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).select("path", "id").collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def prefix_trie(paths: DataFrame, id_col: str = "conv_id", ranges: int | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths`` (see :func:`conversation_paths`).

    A node's ``conv_id`` is the smallest of its members, the conversations that begin with its ``depth`` turns;
    ``parent_conv_id`` is that of the node one turn shorter. ``n_convs``, ``n_children`` and
    ``n_leaves`` count members, nodes one turn longer and childless nodes below. ``saved_tokens`` is the text, in code points,
    that all nodes below save when each is stored once and not for every member. ``ends_sha256`` hashes the
    ids of the members that end here, ascending and joined by commas.
    """
    spark = paths.sparkSession
    rows = materialize(paths.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), "path", "sizes"), "conversation-paths")
    kind = rows.schema["id"].dataType.simpleString()
    skeleton = Skeleton(_splitters(rows, ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))))
    routed = rows.mapInArrow(_routed(skeleton), f"id {kind}, path binary, sizes array<int>, range int")
    dealt = routed.repartitionById(len(skeleton.splitters) + 1, "range").sortWithinPartitions("path", "id")
    arrow_kind = pa.int32() if kind == "int" else pa.int64()
    found = materialize(dealt.mapInArrow(_finished(skeleton, arrow_kind), _schema(kind)), "trie-nodes")

    pieces = found.where("piece is not null").select("splitter", "depth", "piece", "ends")
    digests = (
        pieces.repartition("splitter", "depth")
        .sortWithinPartitions("splitter", "depth", "piece")
        .mapInArrow(_joined_digests, "splitter int, depth long, digest string")
    )
    sums = [F.sum(c).alias(c) for c in ("members", "children", "leaves", "saved")]
    parts = found.where("splitter is not null and piece is null").groupBy("splitter", "depth")
    nodes = parts.agg(F.min("id").alias("id"), F.max("below").alias("below"), *sums).join(digests, ["splitter", "depth"], "left")
    nodes = materialize(nodes.withColumn("ends", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("digest"), "trie-skeleton")
    # At most one row for each turn of a splitter, so SAMPLE_BYTES bounds what is broadcast.
    parents = F.broadcast(nodes.select(F.col("splitter").alias("below"), (F.col("depth") + 1).alias("depth"), F.col("id").alias("above")))
    both = found.where("splitter is null").unionByName(nodes, allowMissingColumns=True).join(parents, ["below", "depth"], "left")
    return both.select(
        F.col("id").alias(id_col),
        "depth",
        F.coalesce("parent", "above").alias(f"parent_{id_col}"),
        F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"),
    )
