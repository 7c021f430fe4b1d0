"""Targets, exact quotas and taken words of the source mixture."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, sentence
from tollgate.llm.mixture import mix_sources, split_quotas, target_sizes, write_order


def test_targets():
    assert target_sizes([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    # the first source stops at three times its size; the others share the rest by weight
    assert target_sizes([10, 100, 190], [5, 2, 1]) == [30.0, 180.0, 90.0]
    assert target_sizes([0, 50], [5, 2]) == [0.0, 50.0] and target_sizes([0], [5]) == [0.0]


@pytest.mark.parametrize("blocks, shards", [([5, 0, 9], 4), ([1, 1], 7), ([300, 20], 1)])
def test_quotas_are_exact(blocks, shards):
    quota = split_quotas(np.array(blocks), shards, np.random.default_rng(0))
    assert quota.shape == (shards, len(blocks)) and quota.min() >= 0
    assert quota.sum(0).tolist() == blocks and np.ptp(quota.sum(1)) <= 1


def corpus():
    sizes = {"a": 30, "b": 200, "c": 400, "d": 10, "é": 300, None: 80}
    return [(n * 1000 + i, sentence(i, 20 + 13 * (i * n % 9)), s) for n, (s, rows) in enumerate(sizes.items()) for i in range(rows)]


def test_taken_words_meet_the_targets(spark):
    texts = corpus()
    docs = documents(spark, texts, {"size": F.lit("clash"), "order": F.lit(1), "block": F.lit(1)})
    mixed = mix_sources(docs, block_words=2000, shard_words=9000)
    rows = mixed.collect()
    assert len(rows) == len(texts) and len({tuple(map(str, r)) for r in rows} ^ {tuple(map(str, r)) for r in mix_sources(
        docs, block_words=2000, shard_words=9000).collect()}) == 0
    names = sorted({r.source for r in rows if r.source}) + [None]
    total = {s: sum(r["size"] for r in rows if r.source == s) for s in names}
    targets = dict(zip(names, target_sizes(list(total.values()), [5, 2, 1, 5, 2, 1])))
    for source in names:
        own = [r for r in rows if r.source == source]
        assert {(r.source_size, r.target) for r in own} == {(total[source], targets[source])}
        assert abs(sum(r["size"] * len(r.places) for r in own) - targets[source]) <= 30
        assert max(len(r.places) for r in own) <= 3
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows)
    written = write_order(mixed).collect()
    assert len(written) == sum(len(r.places) for r in rows)
    shards = {}
    for r in written:
        shards[r.shard] = shards.get(r.shard, 0) + r["size"]
    assert len(shards) == -(-sum(total.values()) // 9000) and max(shards.values()) < 3 * min(shards.values())


def test_odd_rows(spark):
    texts = [(1, None, None), (2, "", "a"), (None, "one two", "a"), (4, "x y z", None), (4, "x y z", None)]
    got = sorted(((r.doc_id or 0, r["size"], r.source_size, len(r.places)) for r in mix_sources(documents(spark, texts)).collect()))
    assert [g[:3] for g in got] == [(0, 2, 2, ), (1, 0, 4), (2, 0, 2), (4, 2, 4), (4, 2, 4)]
    assert got[1][3] == got[2][3] == 0
    assert mix_sources(documents(spark, [])).count() == 0
    assert [len(r.places) for r in mix_sources(documents(spark, [(1, "", "a")])).collect()] == [0]


def test_clashing_columns_come_back_unchanged(spark):
    names = ["number", "name", "shards", "order", "block", "blocks", "rounds", "rest", "whole", "chosen", "_source"]
    docs = documents(spark, corpus()[:300])
    mixed = mix_sources(docs.select("*", *[F.lit(f"own {n}").alias(n) for n in names]), block_words=2000)
    rows, plain = mixed.collect(), mix_sources(docs, block_words=2000).collect()
    assert len(rows) == 300 and all(r[n] == f"own {n}" for r in rows for n in names)
    assert {r.doc_id: r.places for r in rows} == {r.doc_id: r.places for r in plain}
