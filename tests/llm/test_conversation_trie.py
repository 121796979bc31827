"""The sharded trie against one that is built from whole sequences."""

from __future__ import annotations

import hashlib
import random

import pytest

from vitrine.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, path string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children: dict[tuple, int] = {}
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children.get(node, 0),
            sum(n not in children for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def random_conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up turns: few different ones, so that openings repeat, and a third of the conversations are the same."""
    rng = random.Random(seed)
    words = ["", "hi", "héllo", "a longer text", "hi:"]
    common = [("user", "hi"), ("assistant", "ok")]
    return {
        c: common if rng.random() < 0.33 else [(rng.choice(["user", ""]), rng.choice(words)) for _ in range(rng.randint(1, 6))]
        for c in rng.sample(range(-50, 5000), 120)
    }


@pytest.mark.parametrize("shard_bytes", [300, 2_000, 1 << 20])
def test_equals_trie_of_whole_sequences(spark, shard_bytes):
    conversations = random_conversations(shard_bytes)
    rows = [(c, n, role or None, text or None, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    paths = conversation_trie.conversation_paths(spark.createDataFrame(rows, TURNS))
    found = conversation_trie.prefix_trie(paths, shard_bytes)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(conversations)


def test_order_nulls_and_cut_paths(spark):
    rows = [(1, None, "a", "first", ""), (1, 5, "a", "last", ""), (1, 5, "a", "last", ""), (1, 2, "a", "mid", ""), (2, 0, "a", "first", ""), (None, 0, "a", "b", "")]
    paths = conversation_trie.conversation_paths(spark.createDataFrame(rows, TURNS))
    found = {r.conv_id: bytes(r.path) for r in paths.collect()}
    size = conversation_trie.TURN_BYTES
    assert set(found) == {1, 2} and len(found[1]) == 4 * size
    assert found[1][:size] == found[2] and found[1][2 * size : 3 * size] == found[1][3 * size :]
    n = conversation_trie.F.lit(3)
    cut = paths.select("conv_id", conversation_trie.first_turns(paths["path"], n), conversation_trie.after_turns(paths["path"], n)).collect()
    assert {r[0]: (bytes(r[1]), bytes(r[2])) for r in cut} == {1: (found[1][: 3 * size], found[1][3 * size :]), 2: (found[2], b"")}


def test_conversations_without_turns_and_empty_table(spark):
    paths = spark.createDataFrame([(7, b""), (3, b"")], "conv_id long, path binary")
    (root,) = conversation_trie.prefix_trie(paths, 10).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())
    assert conversation_trie.prefix_trie(paths.limit(0)).count() == 0
