"""The prefix trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tollgate.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict) -> set:
    """``conversations`` maps ids to lists of (role, text)."""
    nodes: dict = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for path, members in nodes.items():
        below = [other for other in nodes if other[:len(path)] == path]
        children = [other for other in below if len(other) == len(path) + 1]
        leaves = [a for a in below if not any(len(b) == len(a) + 1 and b[:len(a)] == a for b in below)]
        saved = sum((len(nodes[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        rows.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children), len(leaves), saved,
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def made_up_conversations(size: int) -> dict:
    """Chat turns made up for this test: few different ones, so that openings branch, and a third of all conversations equal."""
    pick = random.Random(size)
    say = lambda: (pick.choice(["user", "assistant"]), pick.choice(["yes", "no", "maybe é", ""]))
    common = [say() for _ in range(6)]
    return {i * 7 % 1009: common if i % 3 == 0 else common[:pick.randrange(6)] + [say() for _ in range(pick.randrange(4))] for i in range(size)}


@pytest.mark.parametrize(("size", "shards"), [(400, 1), (400, 7), (400, 40), (3, 5), (1, 3)])
def test_against_plain_trie(spark, size, shards):
    conversations = made_up_conversations(size)
    rows = [(c, at, role, text) for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(turns, ids, shards).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_trie(conversations)


def test_odd_rows(spark):
    # chat turns made up for this test
    long_text = "word " * 200_000
    rows = [(1, 0, "user", "hi"), (1, None, None, None), (2, None, "", ""), (2, 5, "user", "hi"), (2, 5, "user", "hi"), (3, 1, "user", long_text),
            (None, 1, "user", "nobody's")]
    turns = spark.createDataFrame(rows, TURNS).withColumns({"path": F.lit(1), "depth": F.lit("clash"), "node": F.lit(2)})
    ids = spark.createDataFrame([(c,) for c in (1, 2, 2, 3, 4, None)], "conv_id long")
    expected = {1: [("", ""), ("user", "hi")], 2: [("", ""), ("user", "hi"), ("user", "hi")], 3: [("user", long_text)], 4: []}
    assert {tuple(r) for r in prefix_trie(turns, ids).collect()} == plain_trie(expected)
    assert prefix_trie(turns.limit(0), ids.limit(0)).count() == 0
