"""The trie against a plain count of every beginning, whole conversations and odd rows included."""

import hashlib
import random
from collections import defaultdict

import pytest

from starforge.llm.prefix_trie import KEY_BYTES, conversation_paths, prefix_trie, shared_turns


def _plain(conversations):
    """Nodes by their beginning, from {id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        ends[tuple(turns)].append(i)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], leaves[node], saved[node], digest(ends[node]))
        for node, ids in members.items()
    )


def _rows(found):
    return sorted(tuple(-1 if v is None else v for v in row) for row in found.collect())


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_equals_a_plain_count(spark, ranges):
    # The turns are made up for this test.
    rng = random.Random(5)
    said = [("user", "hi"), ("assistant", "hello 𝄞"), ("user", ""), ("", "wéll")]
    talks = {i: [rng.choice(said) for _ in range(rng.randrange(5))] for i in range(150) if i % 9}
    talks |= {i: [said[0], said[1]] for i in range(1000, 1200)}
    talks[-3] = [said[0]] * 300
    turns = spark.createDataFrame([(i, n, *turn, 1) for i, t in talks.items() for n, turn in enumerate(t)], "conv_id long, turn long, role string, text string, path int")
    paths = conversation_paths(turns.repartition(5))
    silent = [(i, bytearray(), []) for i, t in talks.items() if not t]
    paths = paths.unionByName(spark.createDataFrame(silent, paths.schema))
    assert _rows(prefix_trie(paths, ranges=ranges)) == _plain(talks)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    # The turns are made up for this test.
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, 0, "", ""), (None, 0, "user", "x"), (3, 0, "user", "x"), (3, 0, "user", "x")]
    found = _rows(prefix_trie(conversation_paths(spark.createDataFrame(rows, schema)), ranges=3))
    assert found == _plain({1: [("", ""), ("user", "b")], 2: [("", "")], 3: [("user", "x")] * 2})
    assert prefix_trie(conversation_paths(spark.createDataFrame([], schema))).count() == 0


def test_shared_turns():
    a, b, c = (bytes([x]) * KEY_BYTES for x in (1, 2, 3))
    assert [shared_turns(a + b + c, x) for x in (b"", b, a, a + c, a + b, a + b + b, a + b + c + a)] == [0, 0, 1, 1, 2, 2, 3]
