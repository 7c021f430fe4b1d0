"""Pick the texts that look most like a target set, by importance resampling.

Two generative models over hashed words and word pairs are estimated: one of the
target texts, one of all raw texts.  The log ratio of their likelihoods weighs a
text, and Gumbel noise turns the ``k`` largest weights into a sample without
replacement in proportion to the ratios.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.licenses import words_of
from tollgate.workspace import materialize

BUCKETS = 10_000
#: Rank error of the approximate quantiles that bound the k-th largest weight.
ACCURACY = 10_000


def ngram_buckets(text: bytes | None, buckets: int = BUCKETS) -> np.ndarray:
    """The hash bucket of every word and of every pair of adjacent words, repeats included."""
    codes = np.fromiter(map(zlib.crc32, words_of(text)), np.uint64)
    pairs = (codes[:-1] * np.uint64(0x9E3779B1) + codes[1:]) >> np.uint64(7)
    return (np.concatenate([codes, pairs]) % np.uint64(buckets)).astype(np.int64)


def log_ratios(docs: DataFrame, targets: DataFrame, target_rows: int = 20_000, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, the log of target over raw probability, with one count added to every bucket.

    The raw model counts every text of ``docs``.  The target model counts those whose
    ``doc_id`` is in ``targets``, ``target_rows`` of them at most, chosen by hash.
    """
    chosen = F.broadcast(targets.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        target_rows).withColumn("target", F.lit(True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), dtype=np.int64)
        for batch in batches:
            for text, target in zip(batch.column(0), batch.column(1)):
                own = np.bincount(ngram_buckets(text.as_py(), buckets), minlength=buckets)
                counts[0] += own
                if target.as_py():
                    counts[1] += own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts[0]), pa.array(counts[1])],
                                         ["bucket", "raw", "target"])

    sums = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id", "left").select(
        "text", "target").mapInArrow(run, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    raw, target = np.ones(buckets), np.ones(buckets)
    raw[sums["bucket"]] += sums["raw"].to_numpy()
    target[sums["bucket"]] += sums["target"].to_numpy()
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def importance_weights(docs: DataFrame, ratios: np.ndarray, seed: int = 7) -> DataFrame:
    """Return ``doc_id, log_ratio, weight``: the text's log likelihood ratio, without and with Gumbel noise.

    The noise depends on ``doc_id`` and ``seed`` alone, so that reruns agree.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(ratios[ngram_buckets(text.as_py(), len(ratios))].sum()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "log_ratio"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, log_ratio double")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / F.lit(float(1 << 52))
    return scored.withColumn("weight", F.col("log_ratio") - F.log(-F.log(uniform)))


def resample(docs: DataFrame, targets: DataFrame, keep_share: float) -> DataFrame:
    """Sample ``keep_share`` of the rows of ``docs(doc_id, text)``: ``doc_id, log_ratio, weight`` of each chosen row.

    Exactly ``round(keep_share * rows)`` rows are chosen, those of the largest
    weights; ties go to the smaller ``doc_id``.  A null text counts as empty and has
    ratio 0.  An empty table gives no rows.
    """
    weights = materialize(importance_weights(docs, log_ratios(docs, targets)), "importance")
    at = 1 - keep_share
    bounds = [max(0.0, at - 2 / ACCURACY), min(1.0, at + 2 / ACCURACY)]
    n, cuts = weights.agg(F.count("*"), F.percentile_approx("weight", bounds, ACCURACY)).first()
    if not n:
        return weights
    sure, near = weights.where(F.col("weight") > cuts[1]), weights.where(F.col("weight").between(*cuts))
    rest = round(keep_share * n) - sure.count()
    return sure.union(near.orderBy(F.desc("weight"), "doc_id").limit(max(0, rest)))
