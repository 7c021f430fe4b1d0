"""Mix the sources of a corpus to target weights and deal the mixture out to shards.

The documents of each source are put in a random order and cut into blocks.  How
many blocks of each source every output shard gets is drawn from the top down: a
shard range is halved again and again, and each half's share of the blocks follows
the multivariate hypergeometric distribution, as if all blocks had been shuffled
and dealt.  The quotas are exact at every level, so the shards can draw their
blocks independently: each takes its own run of every source's block order, then
shuffles its documents locally.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.workspace import materialize

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Split the total size over the sources by weight; what a source can't take is split again over the others.

    No target exceeds ``max_repeats`` times the source's size.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        open_ -= full
        left -= sum(targets[i] for i in full)
    return targets


def split_quotas(blocks: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """``quota[shard, source]``: a random exact split of ``blocks[source]`` over shards of equal block counts (within one)."""
    if shards == 1:
        return blocks[None, :]
    half = shards // 2
    size = int(blocks.sum()) * half // shards
    # numpy's generator is limited to populations below 1e9
    left = random.multivariate_hypergeometric(blocks, size, method="marginals") if size else np.zeros_like(blocks)
    return np.vstack([split_quotas(left, half, random), split_quotas(blocks - left, shards - half, random)])


def _shard_runs(draws: list[int], shards: int, seed: int) -> list[tuple[int, int, int, int]]:
    """``(source, shard, first draw, last draw)`` for every shard that gets blocks of a source."""
    quotas = split_quotas(np.array(draws, dtype=np.int64), shards, np.random.default_rng(seed))
    ends = np.cumsum(quotas, axis=0)
    return [(int(s), int(n), int(ends[n, s] - quotas[n, s]), int(ends[n, s] - 1)) for n, s in np.argwhere(quotas)]


def mix_sources(docs: DataFrame, block_words: int = 1_000_000, shard_words: int = 20_000_000, seed: int = 11,
                weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Say for every row of ``docs`` how often and where the mixture takes it.

    Adds, or replaces if they exist, ``size`` (words), ``source_size``, ``target`` (words the mixture should take
    from the source) and ``places``: an array of ``shard, position``, one for each time
    the document is taken, where sorting a shard by ``position`` shuffles it.  Sources
    weigh ``weights``, repeated, in code point order with null last.  A source below
    its target is repeated whole, up to three times; the last, partial round takes
    whole blocks and, from one more, the documents that come nearest to the target.

    Texts stay where they are: only sizes are summed, per block of about
    ``block_words``, so a hot source is spread over its blocks.  The driver holds a row
    per source and its share of every shard.  Rows with the same ``doc_id``, source and
    size are taken alike.  Documents without words are never taken.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "places")
    # the given columns travel in a struct of their own, so that none clashes with a column used here
    order = F.xxhash64("_doc.doc_id", "_source", "size", F.lit(seed))
    keyed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col("source").alias("_source"), word_count(F.col("text")).alias("size"))
    sizes = materialize(keyed.select("_source", "size", order.alias("order")), "sizes")
    sources = sizes.groupBy("_source").agg(F.sum("size").alias("words")).orderBy(F.col("_source").asc_nulls_last()).collect()
    if not sources:
        return docs.withColumns({"size": F.lit(0).cast("long"), "source_size": F.lit(0).cast("long"), "target": F.lit(0.0),
                                 "places": F.array().cast("array<struct<shard:int,position:bigint>>")})
    words = [r.words for r in sources]
    targets = target_sizes(words, [weights[i % len(weights)] for i in range(len(words))])
    rounds = [min(MAX_REPEATS, int(t // w)) if w else 0 for t, w in zip(targets, words)]
    blocks = [max(1, -(-w // block_words)) for w in words]
    plan = spark.createDataFrame(
        [(i, r["_source"], w, t, n, round(t - n * w), b) for i, (r, w, t, n, b) in enumerate(zip(sources, words, targets, rounds, blocks))],
        "number int, name string, source_size long, target double, rounds int, rest long, blocks long")
    plan = F.broadcast(plan)  # one row per source, which the driver holds anyway

    def in_blocks(rows: DataFrame) -> DataFrame:
        return rows.join(plan, F.col("_source").eqNullSafe(F.col("name"))).withColumn("block", F.pmod("order", "blocks"))

    # the last, partial round: whole blocks up to the target, then documents of the block that crosses it
    rows = in_blocks(sizes).where("size > 0")
    along = Window.partitionBy("number").orderBy("block")
    summed = rows.groupBy("number", "block", "rounds", "rest", "blocks").agg(F.sum("size").alias("own")).withColumn(
        "left", F.col("rest") - F.coalesce(F.sum("own").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    summed = materialize(summed.withColumn("whole", F.col("own") <= F.col("left")), "blocks")
    crossing = rows.join(F.broadcast(summed.where("left > 0 and not whole").select("number", "block", "left")), ["number", "block"])
    inside = Window.partitionBy("number", "block")
    sofar = F.sum("size").over(inside.orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0))
    crossing = crossing.withColumn("fits", sofar <= F.col("left")).withColumn(
        "gap", F.col("left") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))).over(inside), F.lit(0)))
    off = F.when(~F.col("fits"), F.abs(F.col("size") - F.col("gap")))
    crossing = crossing.withColumn("filler", (off < F.col("gap")) & (F.row_number().over(
        inside.orderBy(off.asc_nulls_last(), "order")) == 1))
    chosen = crossing.where("fits or filler").groupBy("number", "block").agg(F.collect_set("order").alias("chosen"))

    # deal the drawn blocks to shards
    draws = {r.number: r.n for r in summed.where("whole or left > 0").groupBy("number").agg((F.max("block") + 1).alias("n")).collect()}
    total = [n * b + draws.get(i, 0) for i, (n, b) in enumerate(zip(rounds, blocks))]
    runs = spark.createDataFrame(_shard_runs(total, max(1, -(-sum(words) // shard_words)), seed),
                                 "number int, shard int, first long, last long")
    dealt = runs.select("number", "shard", F.explode(F.sequence("first", "last")).alias("draw")).join(
        plan.select("number", "blocks"), "number").groupBy("number", F.pmod("draw", "blocks").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct(F.expr("draw div blocks").alias("round"), "shard"))).alias("shards"))
    table = materialize(dealt.join(summed.select("number", "block", "whole"), ["number", "block"], "left").join(
        chosen, ["number", "block"], "left"), "dealt_blocks")

    places = F.transform(F.filter("shards", lambda turn: (F.col("size") > 0) & (
        (turn["round"] < F.col("rounds")) | F.coalesce("whole", F.lit(False)) | F.coalesce(
            F.array_contains("chosen", F.col("order")), F.lit(False)))),
        lambda turn: F.struct(turn["shard"].alias("shard"), F.xxhash64("order", turn["round"]).alias("position")))
    return in_blocks(keyed.withColumn("order", order)).join(table, ["number", "block"], "left").withColumn(
        "places", F.coalesce(places, F.array().cast("array<struct<shard:int,position:bigint>>"))).select(
        "_doc.*", "size", "source_size", "target", "places")


def write_order(mixed: DataFrame) -> DataFrame:
    """The mixture itself: each document once per place, all of a shard together and in shuffled order."""
    return mixed.withColumn("place", F.explode("places")).select(
        *[c for c in mixed.columns if c != "places"], "place.shard", "place.position").repartition("shard").sortWithinPartitions(
        "shard", "position")
