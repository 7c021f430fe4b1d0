"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

A node splits its vectors into the nearer and the farther half around a vantage
point and keeps the range of distances in each half.  By the triangle inequality a
half cannot hold anything nearer to a query than the gap between the query's own
distance and that range.  A half is skipped when its gap, times a tunable factor,
exceeds the worst distance found so far.  Factor 1 makes the search exact; larger
factors skip more and may miss some neighbours.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.workspace import materialize


def distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.sum((points - query) ** 2, axis=-1))


class Tree(NamedTuple):
    """A complete binary tree over vectors; node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    ``bounds[n]`` is the slice of ``ids`` and ``vectors`` below a node, ``points[n]`` its
    vantage point and ``ranges[n]`` the smallest and largest distance of its vectors
    from its parent's vantage point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    points: np.ndarray
    ranges: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> Tree:
    """Halves have equal size whatever ties there are; a vantage point is the vector farthest from its parent's."""
    depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / leaf_size))))
    order, nodes, inner = np.arange(len(ids)), 2 ** (depth + 1) - 1, 2**depth - 1
    bounds, points, ranges = np.zeros((nodes, 2), int), np.zeros((inner, vectors.shape[1])), np.zeros((nodes, 2))
    bounds[0] = 0, len(ids)
    for node in range(inner):
        start, end = bounds[node]
        points[node] = vectors[order[end - 1]]
        far = distances(vectors[order[start:end]], points[node])
        by = np.argsort(far, kind="stable")
        order[start:end], far = order[start:end][by], far[by]
        middle = (end - start) // 2
        bounds[2 * node + 1], bounds[2 * node + 2] = (start, start + middle), (start + middle, end)
        ranges[2 * node + 1], ranges[2 * node + 2] = (far[0], far[max(0, middle - 1)]), (far[middle], far[-1])
    return Tree(ids[order], vectors[order], bounds, points, ranges)


def search_tree(tree: Tree, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, distances)`` of the ``k`` nearest found for each query, itself left out; missing ones are at infinity."""
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), np.inf)
    inner = len(tree.points)

    def look(leaf: int, at: np.ndarray) -> None:
        start, end = tree.bounds[leaf]
        far = distances(tree.vectors[None, start:end], queries[at, None])
        far[query_ids[at, None] == tree.ids[None, start:end]] = np.inf
        ids = np.hstack([found[at], np.broadcast_to(tree.ids[start:end], far.shape)])
        far = np.hstack([best[at], far])
        nearest = np.lexsort((ids, far))[:, :k]
        found[at], best[at] = np.take_along_axis(ids, nearest, 1), np.take_along_axis(far, nearest, 1)

    def gaps(node: int, far: np.ndarray) -> np.ndarray:
        low, high = tree.ranges[node]
        return np.maximum(0, np.maximum(low - far, far - high))

    # each query first looks into the leaf it falls into, which bounds its worst distance
    home = np.zeros(len(queries), int)
    while home.size and home[0] < inner:
        far = distances(tree.points[home], queries)
        home = 2 * home + 1 + (far > (tree.ranges[2 * home + 1, 1] + tree.ranges[2 * home + 2, 0]) / 2)
    for leaf in np.unique(home):
        look(leaf, np.flatnonzero(home == leaf))
    todo = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
    while todo:
        node, at, gap = todo.pop()
        at = at[gap * factor <= best[at, -1]]
        if node >= inner:
            at = at[home[at] != node]
        if at.size and node >= inner:
            look(node, at)
        elif at.size:
            far = distances(queries[at], tree.points[node])
            todo += [(child, at, gaps(child, far)) for child in (2 * node + 2, 2 * node + 1)]
    return found, best


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, dims, embedding`` (doubles) of the vectors that have a direction: all components finite, not all zero.

    A repeated ``vec_id`` counts once, with the smallest of its vectors.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(embedding, x -> x != 0)")
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("dims", F.size("embedding"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 2.0, shard_rows: int = 8192,
                       block_rows: int = 512, leaf_size: int = 64) -> DataFrame:
    """For each of ``queries`` the ``k`` nearest other ``vectors`` found: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id, embedding``; ``score`` is the Euclidean distance, ties go to
    the smaller ``vec_id``.  Vectors that are null, zero or not finite take no part, and
    only vectors of equal length are compared.

    Vectors are dealt to shards of about ``shard_rows``, each indexed once by its own
    tree.  Queries travel to every shard in blocks, so a task holds one tree and one
    block; a query's candidates are cut to ``k`` per shard before they meet.
    """
    base, asked = materialize(usable(vectors), "vectors"), materialize(usable(queries), "queries")
    shards, blocks = max(1, -(-base.count() // shard_rows)), max(1, -(-asked.count() // block_rows))

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(rows["vec_id"].to_numpy(), np.stack(rows["embedding"]), leaf_size)
        return pd.DataFrame({"dims": rows["dims"][:1], "shard": rows["shard"][:1]} | {
            name: [part.tobytes()] for name, part in zip(Tree._fields, tree)})

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dims": rows["dims"][:1], "block": rows["block"][:1], "query_ids": [rows["vec_id"].to_numpy().tobytes()],
                             "queries": [np.stack(rows["embedding"]).tobytes()]})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        plain = {"ids": (np.int64, -1), "vectors": (float, row.dims), "bounds": (np.int64, 2), "points": (float, row.dims),
                 "ranges": (float, 2)}
        tree = Tree(*[np.frombuffer(row[name], kind).reshape((-1, width) if width > 0 else -1) for name, (kind, width) in plain.items()])
        asked_ids = np.frombuffer(row.query_ids, np.int64)
        ids, far = search_tree(tree, asked_ids, np.frombuffer(row.queries, float).reshape(-1, row.dims), k, factor)
        hit = np.isfinite(far)
        return pd.DataFrame({"query_id": np.repeat(asked_ids, hit.sum(1)), "vec_id": ids[hit], "score": far[hit]})

    trees = materialize(base.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("dims", "shard").applyInPandas(
        index, "dims int, shard long, ids binary, vectors binary, bounds binary, points binary, ranges binary"), "trees")
    packed = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("dims", "block").applyInPandas(
        pack, "dims int, block long, query_ids binary, queries binary")
    sent = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("shard", F.col("shard").cast("long"))
    found = sent.join(trees, ["dims", "shard"]).groupBy("dims", "shard", "block").applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
