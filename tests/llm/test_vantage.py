"""Vantage-point search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tollgate.llm.vantage import build_tree, distances, nearest_neighbours, search_tree


def clustered(rows, seed=0, dims=16):
    random = np.random.default_rng(seed)
    return random.normal(size=(12, dims))[random.integers(12, size=rows)] + 0.4 * random.normal(size=(rows, dims))


def brute(ids, vectors, queries, k):
    far = np.stack([distances(vectors, vectors[q]) for q in queries])
    far[ids[queries][:, None] == ids] = np.inf
    best = np.lexsort((np.broadcast_to(ids, far.shape), far))[:, :k]
    return ids[best], np.take_along_axis(far, best, 1)


@pytest.mark.parametrize("rows, ties", [(1, 0), (2, 0), (500, 0), (3000, 900)])
def test_factor_one_is_exact(rows, ties):
    vectors, ids = clustered(rows), np.random.default_rng(1).permutation(rows)
    vectors[:ties] = vectors[0]
    queries = np.arange(0, rows, 7)
    got, far = search_tree(build_tree(ids, vectors, 32), ids[queries], vectors[queries], 10, 1.0)
    want, exact = brute(ids, vectors, queries, 10)
    size = want.shape[1]
    assert np.array_equal(far[:, :size], exact) and np.array_equal(got[np.isfinite(far)], want[np.isfinite(exact)])


def test_recall_and_odd_vectors(spark):
    vectors = clustered(1200)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15), (2004, [float("inf")] * 16),
           (None, [1.0] * 16), (2100, [1.0, 2.0]), (2101, [1.0, 3.0]), (0, rows[0][1]), (2005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id % 100 = 0"), shard_rows=300, block_rows=5).collect()
    assert sorted((r.vec_id, r.score) for r in got if r.query_id == 2100) == [(2101, 1.0)]
    queries = np.arange(0, 1200, 100)
    want, _ = brute(np.arange(1200), vectors, queries, 10)
    found = {(r.query_id, r.vec_id) for r in got}
    assert np.mean([(q, v) in found for q, own in zip(queries, want) for v in own]) >= 0.9
    assert {r.query_id for r in got} == {*queries, 2100}
    for q in queries:
        own = sorted((r.rank, r.score, r.vec_id) for r in got if r.query_id == q)
        assert [r for r, *_ in own] == list(range(1, 11)) and [x[1:] for x in own] == sorted(x[1:] for x in own)
        assert all(abs(s - distances(vectors[v], vectors[q])) < 1e-12 for _, s, v in own)
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
