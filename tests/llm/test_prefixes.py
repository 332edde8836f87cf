"""The prefix trie against one that is built turn by turn in memory."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from shoppulse.llm import prefixes, queries

TURNS = "conv_id long, turn int, role string, text string, node string"


def plain_trie(turns, ids):
    """One tuple per node, in the order of the columns of the query."""
    parts = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            parts[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv in sorted({*ids, *parts} - {None}):
        path = tuple(t[2:] for t in sorted(parts[conv]))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        digest = hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()
        rows.append((members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]), len(below), leaves[path], saved[path], digest))
    return sorted(rows, key=str)


def spark_trie(spark, turns, ids):
    df = spark.createDataFrame([(*t, "clash") for t in turns], TURNS)
    got = queries.conversation_prefixes(df.repartition(3), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return sorted(map(tuple, got.collect()), key=str)


@pytest.mark.parametrize("longest", [1, 9, 40])
def test_trie_matches_the_plain_one(spark, longest):
    # Turns made up for this test: few different texts, so that many openings are shared.
    rng = np.random.default_rng(longest)
    turns = []
    for conv in range(60):
        for turn in range(int(rng.integers(0, longest + 1))):
            turns.append((conv * 7 % 61, turn, "user" if turn % 2 else "assistant", "ab é"[: int(rng.integers(0, 3) if rng.random() < 0.3 else 1)]))
    assert spark_trie(spark, turns, [3, 3, 900, 10_000]) == plain_trie(turns, [3, 900, 10_000])


def test_odd_turns(spark):
    turns = [(1, None, "user", "a"), (1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 5, "", ""), (None, 0, "user", "a"), (None, 1, "user", "a")]
    assert spark_trie(spark, turns, [None]) == plain_trie(turns, [])
    assert spark_trie(spark, [], []) == []
    assert spark_trie(spark, [], [5, 4]) == plain_trie([], [5, 4])


def test_ends_at_one_node_are_hashed_in_order(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "ID_RANGE_BITS", 2)
    turns = [(conv, 0, "user", "same") for conv in range(50)]
    assert spark_trie(spark, turns, [-3]) == plain_trie(turns, [-3])


def test_a_conversation_longer_than_a_task(spark):
    turns = [(1, turn, "user", str(turn // 2)) for turn in range(1500, -1, -1)] + [(2, turn, "user", str(turn // 2)) for turn in range(900)]
    assert spark_trie(spark, turns, []) == plain_trie(turns, [])
