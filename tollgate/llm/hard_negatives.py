"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

A negative is hard for an anchor and one of its positives when it has another label and
scores almost as high as the positive.  Scores are inner products of whole numbers, so
results are exact.

Candidates are dealt to shards.  A shard keeps one list per dimension, sorted by that
component.  An anchor reads the lists downwards where its own component is positive and
upwards where it is negative, so every list offers its best contributions first.  Each
row met is scored at once from its whole vector.  No unread row can score more than the
sum of the contributions last read; once that falls below the worst score still wanted,
the rest of the shard is skipped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.workspace import materialize

#: Components become whole numbers of this many parts of one.
SCALE = 256
#: Whole components stay below this, so that scores are exact in double precision up to 8,192 dimensions.
LARGEST = 1 << 20
#: Rows read from every list before the first check; each later step reads twice as many.
FIRST_STEP = 16


class Lists(NamedTuple):
    """A shard: ids, labels and whole vectors of its rows, and per dimension the rows in ascending order."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    order: np.ndarray


def sorted_lists(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Lists:
    return Lists(ids, labels, vectors, np.argsort(vectors, axis=0, kind="stable").astype(np.int32))


def threshold_search(lists: Lists, anchor: np.ndarray, wanted: np.ndarray, windows: list, k: int) -> list:
    """Per window the ``(rows, scores)`` of its best ``k`` among the rows marked in ``wanted``: highest score, then smallest id.

    A window is the lowest and the highest score that count, both in hundredths.
    """
    size, dims = len(lists.ids), np.flatnonzero(anchor)
    dims = dims if dims.size else np.array([0])
    down = anchor[dims] > 0
    met = np.zeros(size, bool)
    rows, scores = np.empty(0, int), np.empty(0)
    least = min(low for low, _ in windows)
    read, step = 0, FIRST_STEP
    while True:
        until = min(size, read + step)
        ahead = np.vstack([lists.order[size - until:size - read, dims[down]].reshape(-1, 1), lists.order[read:until, dims[~down]].reshape(-1, 1)])
        now = np.zeros(size, bool)
        now[ahead.ravel()] = True
        fresh = np.flatnonzero(now & ~met)
        met |= now
        fresh = fresh[wanted[fresh]]
        score = lists.vectors[fresh] @ anchor
        near = 100 * score >= least
        rows, scores = np.concatenate([rows, fresh[near]]), np.concatenate([scores, score[near]])
        last = np.where(down, lists.order[size - until, dims], lists.order[until - 1, dims])
        threshold = lists.vectors[last, dims] @ anchor[dims]
        read, step = until, 2 * step

        inside = [np.flatnonzero((100 * scores >= low) & (100 * scores <= high)) for low, high in windows]
        if read == size or all(100 * threshold < low or (len(at) >= k and threshold < np.partition(scores[at], -k)[-k])
                               for at, (low, _) in zip(inside, windows)):
            best = [at[np.lexsort((lists.ids[rows[at]], -scores[at]))[:k]] for at in inside]
            return [(rows[at], scores[at]) for at in best]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, dims, vector`` of the rows that take part, with components in whole 256ths, rounded down.

    Left out are rows with a null id, label or vector, a null or non-finite component, or
    one of 4096 or more in size.  A repeated ``vec_id`` counts once, with the smallest of
    its labels and vectors.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * SCALE).cast("double"))
    rows = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"), "embedding").where(
        f"forall(embedding, x -> x is not null and not isnan(x) and abs(x) < {LARGEST // SCALE})")
    best = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return best.select("vec_id", "row.*").withColumn("dims", F.size("vector"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, nearness: int = 80,
                   shard_rows: int = 8192, block_rows: int = 512) -> DataFrame:
    """Mine hard negatives among ``vectors(vec_id, embedding, label)`` for every anchor, named by ``anchors(vec_id)``.

    An anchor's positives are its ``positives`` best other rows of its label.  The result
    has for each anchor and positive the best ``negatives`` rows of other labels that score
    from ``nearness`` % of the positive's score up to that score: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.  Higher scores come
    first, ties go to the smaller id.  An anchor without positives or without such
    negatives has no rows.  Only vectors of equal length are compared.

    Shards hold about ``shard_rows`` rows and anchors travel to every shard in blocks of
    about ``block_rows``, so a task holds one shard and one block, whatever the table's size.
    """
    base = materialize(whole_vectors(vectors), "whole_vectors")
    asked = base.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    shards, blocks = max(1, -(-base.count() // shard_rows)), max(1, -(-asked.count() // block_rows))

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        lists = sorted_lists(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"]))
        return pd.DataFrame({"dims": rows["dims"][:1], "shard": rows["shard"][:1], "ids": [lists.ids.tobytes()], "labels": [
            lists.labels.tobytes()], "vectors": [lists.vectors.astype(np.int32).tobytes()], "lists": [lists.order.tobytes()]})

    lists = materialize(base.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("dims", "shard").applyInPandas(
        index, "dims int, shard long, ids binary, labels binary, vectors binary, lists binary"), "sorted_lists")

    def opened(rows: pd.DataFrame) -> Lists:
        row = rows.iloc[0]
        return Lists(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64), np.frombuffer(
            row["vectors"], np.int32).reshape(-1, row["dims"]).astype(float), np.frombuffer(row["lists"], np.int32).reshape(-1, row["dims"]))

    def search(asked: DataFrame, find, schema: str) -> DataFrame:
        """Send every anchor to every shard of its length."""
        sent = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
        # the lists of a shard meet each block once
        places = lists.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        keys = ["dims", "shard", "block"]

        def meet(anchors: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
            if anchors.empty or shard.empty:
                return pd.DataFrame({name.split()[0]: [] for name in schema.split(", ")})
            ready = opened(shard)
            return pd.DataFrame([row for anchor in anchors.itertuples() for row in find(ready, anchor)], columns=[
                name.split()[0] for name in schema.split(", ")])

        return sent.groupBy(*keys).cogroup(places.groupBy(*keys)).applyInPandas(meet, schema)

    def same_label(ready: Lists, anchor) -> list:
        wanted = (ready.labels == anchor.label) & (ready.ids != anchor.vec_id)
        (rows, scores), = threshold_search(ready, anchor.vector, wanted, [(-np.inf, np.inf)], positives)
        return [(anchor.vec_id, int(ready.ids[row]), int(score)) for row, score in zip(rows, scores)]

    def other_labels(ready: Lists, anchor) -> list:
        windows = [(nearness * score, 100 * score) for score in anchor.scores]
        found = threshold_search(ready, anchor.vector, ready.labels != anchor.label, windows, negatives)
        return [(anchor.vec_id, positive, int(ready.ids[row]), int(positive_score), int(score)) for positive, positive_score, (rows, scores)
                in zip(anchor.positives, anchor.scores, found) for row, score in zip(rows, scores)]

    near = search(asked, same_label, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives).groupBy(
        F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("found"))
    chosen = chosen.select("vec_id", F.col("found.positive_id").alias("positives"), F.col("found.positive_score").alias("scores"))
    hard = search(materialize(asked.join(chosen, "vec_id"), "anchors"), other_labels,
                  "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
