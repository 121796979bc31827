"""A prefix trie of conversations, built from sorted shards.

Conversations that open with the same turns share the nodes of these turns.
Written as paths and sorted, the members of a node stand next to each other, so
almost every node lies inside one shard. Only a prefix that two neighbouring
shards have in common reaches over their border. These prefixes form the
skeleton, the trie of the splitters' paths, which is broadcast: every shard
finishes all other nodes in one pass, and gives a partial aggregate for its
part of a skeleton node. Those are reduced per node and summed up the skeleton.

A turn is 20 bytes of its conversation's path: a hash of role and text, and the
text's length. Paths sort like the sequences they stand for, and can be cut and
joined between turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice, pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.operators.sequence import checkpoint_dir

TURN_BYTES = 20
# Bytes of paths in a sorted shard; a task holds at most the nodes of one, as they wait for their parents.
SHARD_BYTES = 16 << 20
# Ids of conversations that end at a skeleton node travel in pieces of so many.
_IDS_PER_ROW = 8_192


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path): one row per conversation of a table with conv_id, turn, role and text.

    Turns are ordered by turn, null first; equal ones by role, then by a hash
    of their text. A null role or text is an empty one. Rows without a conv_id
    belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The length of the role keeps role and text apart.
    key = F.concat(
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
        F.lpad(F.hex(F.octet_length(text)), 8, "0"),
    )
    steps = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", role.alias("role"), key.alias("key")).alias("step"))
    path = F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("step")), lambda s: s["key"]), ""))
    return steps.groupBy("conv_id").agg(path.alias("path"))


def first_turns(path: Column, n: Column) -> Column:
    """The path of the first ``n`` turns, or of all if there are fewer."""
    return F.substring(path, F.lit(1), n * TURN_BYTES)


def after_turns(path: Column, n: Column) -> Column:
    """The path without its first ``n`` turns."""
    return F.substring(path, n * TURN_BYTES + 1, F.octet_length(path))


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    size = min(len(a), len(b)) // TURN_BYTES
    if a[: size * TURN_BYTES] == b[: size * TURN_BYTES]:
        return size
    low, high = 0, size - 1  # they differ within the first high + 1 turns
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * TURN_BYTES] == b[: middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def _turns(path: bytes, start: int, end: int) -> list[bytes]:
    return [path[i : i + TURN_BYTES] for i in range(start * TURN_BYTES, end * TURN_BYTES, TURN_BYTES)]


# The skeleton: a number for every (number of the parent, turn); the root is 0 and parents come before children.
Skeleton = dict[tuple[int, bytes], int]


def splitter_trie(borders: list[tuple[bytes, bytes]]) -> Skeleton:
    """The prefixes that neighbouring shards share, from the first and last path of each shard in order."""
    trie: Skeleton = {}
    for (_, last), (first, _) in pairwise(borders):
        node = 0
        for turn in _turns(first, 0, common_turns(last, first)):
            node = trie.setdefault((node, turn), len(trie) + 1)
    return trie


def _saved(turn: bytes, n_convs: int) -> int:
    """Bytes that sharing a node saves: its last text, for every member but one."""
    return (n_convs - 1) * int.from_bytes(turn[-4:], "big")


@dataclass
class _Node:
    """What one shard knows of an open node; ``name`` is its number in the skeleton, if it belongs there."""

    turn: bytes
    name: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ended: int = 0
    ends: object = field(default_factory=hashlib.sha256)
    ids: list[int] = field(default_factory=list)
    waiting: list[tuple] = field(default_factory=list)

    def add(self, child: _Node) -> None:
        self.conv_id = child.conv_id if self.conv_id is None else min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_children += child.name is None
        self.n_leaves += child.n_leaves
        self.saved += child.saved


_FINISHED, _PARTIAL, _IDS = 0, 1, 2
# ``skeleton`` is the parent of a finished node (-1: not in the skeleton), or the node itself in the other parts.
_PARTS = (
    "part int, skeleton int, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends string"
)
_COLUMNS = [c.split()[0] for c in _PARTS.split(", ")]


def _shard_nodes(rows: Iterable[tuple[int, bytes]], trie: Skeleton) -> Iterator[tuple]:
    """Rows of ``_PARTS`` for one shard of (conv_id, path), sorted by path and conv_id."""
    stack, path = [_Node(b"", 0)], b""

    def close(keep: int) -> Iterator[tuple]:
        """Finish the open nodes deeper than ``keep``."""
        while len(stack) > keep + 1:
            node, depth = stack.pop(), len(stack)
            if node.name is None:
                node.n_leaves += node.n_children == 0
                node.saved += _saved(node.turn, node.n_convs)
                for child in node.waiting:
                    yield (_FINISHED, -1, *child[:2], node.conv_id, *child[3:])
                row = (node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.ends.hexdigest())
                if stack[-1].name is None:
                    stack[-1].waiting.append(row)
                else:
                    # A skeleton node can have any number of children: they don't wait for it.
                    yield (_FINISHED, stack[-1].name, *row)
            else:
                if node.ids:
                    yield _some_ids(node)
                yield (_PARTIAL, node.name, node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, None)
            if stack:
                stack[-1].add(node)

    for conv_id, new in rows:
        shared = common_turns(path, new)
        yield from close(shared)
        for turn in _turns(new, shared, len(new) // TURN_BYTES):
            parent = stack[-1].name
            stack.append(_Node(turn, None if parent is None else trie.get((parent, turn))))
        path, node = new, stack[-1]
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        node.n_convs += 1
        if node.name is None:
            node.ends.update(f"{',' if node.ended else ''}{conv_id}".encode())
            node.ended += 1
        else:
            node.ids.append(conv_id)
            if len(node.ids) == _IDS_PER_ROW:
                yield _some_ids(node)
    if stack[0].n_convs or len(stack) > 1:
        yield from close(-1)


def _some_ids(node: _Node) -> tuple:
    """The ids gathered so far of conversations that end at a skeleton node."""
    row = (_IDS, node.name, node.ids[0], 0, None, 0, 0, 0, 0, ",".join(map(str, node.ids)))
    node.ids = []
    return row


def _frames(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    while part := list(islice(rows, 10_000)):
        frame = pd.DataFrame(part, columns=_COLUMNS)
        # Kept as objects: a null must not turn its column into floats.
        yield frame.assign(parent_conv_id=pd.Series([r[4] for r in part], dtype=object))


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, from pieces that arrive in order; one piece is held at a time."""
    name, digest = None, None
    for batch in batches:
        for skeleton, ids in zip(batch["skeleton"].tolist(), batch["ends"]):
            if skeleton != name:
                if digest:
                    yield pd.DataFrame({"skeleton": [name], "ends": [digest.hexdigest()]})
                name, digest = skeleton, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
    if digest:
        yield pd.DataFrame({"skeleton": [name], "ends": [digest.hexdigest()]})


def _finish_skeleton(trie: Skeleton, partial: dict[int, Row]) -> list[tuple]:
    """Skeleton nodes with what their subtrees hold, as (number, number of the parent, row of the result)."""
    nodes = [(0, None, 0, b"")]
    for (parent, turn), name in trie.items():
        nodes.append((name, parent, nodes[parent][2] + 1, turn))
    children, leaves, saved = ([0] * len(nodes) for _ in range(3))
    out = []
    # Children have greater numbers than their parents, so they come first here.
    for name, parent, depth, turn in reversed(nodes):
        p = partial[name]
        n_children = p.n_children + children[name]
        leaves[name] += n_children == 0
        saved[name] += _saved(turn, p.n_convs)
        if parent is not None:
            children[parent] += 1
            leaves[parent] += leaves[name]
            saved[parent] += saved[name]
        above = None if parent is None else partial[parent].conv_id
        ends = p.ends or hashlib.sha256().hexdigest()
        out.append((name, p.conv_id, depth, above, p.n_convs, n_children, p.n_leaves + leaves[name], p.saved_tokens + saved[name], ends))
    return out


def prefix_trie(paths: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per distinct sequence of first turns, from (conv_id, path) with whole numbers as ids.

    Returns conv_id, the smallest member; depth; parent_conv_id, the smallest
    member of the sequence without its last turn (null for the root); n_convs,
    the members; n_children; n_leaves, the childless nodes of the subtree;
    saved_tokens, the bytes of text that its shared turns save; and ends_sha256,
    the hash of the comma-joined ids of members that end there. A conversation
    without turns ends at the root. An empty table has no nodes.

    A conversation is one row of 20 bytes a turn. The driver holds the skeleton:
    at most one path per shard.
    """
    spark = paths.sparkSession
    checkpoint_dir(spark)
    kept = stored(paths.select(F.col("conv_id").cast("long"), "path"), "paths")
    size = kept.agg(F.sum(F.octet_length("path") + 8)).first()[0]
    shards = int(size or 0) // shard_bytes + 1
    # Checkpointed, so that a shard keeps its rows and their order if an executor is lost.
    ordered = kept.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    borders = ordered.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    trie = splitter_trie([(bytes(r["first"]), bytes(r["last"])) for r in borders.orderBy("shard").collect()])
    shared = spark.sparkContext.broadcast(trie)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["conv_id"].tolist(), b["path"]))
        yield from _frames(_shard_nodes(rows, shared.value))

    parts = stored(ordered.mapInPandas(run, _PARTS), "nodes")
    # A hash has to read its input in order, so one task reads a node's ids, in pieces of many.
    ids = parts.filter(F.col("part") == _IDS).select("skeleton", "conv_id", "ends")
    ends = ids.repartition("skeleton").sortWithinPartitions("skeleton", "conv_id").mapInPandas(_hash_ids, "skeleton int, ends string")
    partial = parts.filter(F.col("part") == _PARTIAL).groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    )
    reduced = {r["skeleton"]: r for r in partial.join(ends, "skeleton", "left").collect()}
    columns = _PARTS.replace("part int, ", "")
    top = spark.createDataFrame(_finish_skeleton(trie, reduced) if reduced else [], columns)
    above = top.select("skeleton", F.col("conv_id").alias("above"))
    below = parts.filter(F.col("part") == _FINISHED).join(F.broadcast(above), "skeleton", "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    names = _COLUMNS[2:]
    return below.select(names).union(top.select(names)).withColumnRenamed("ends", "ends_sha256")
