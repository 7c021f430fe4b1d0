"""SimHash near-duplicate groups, with pigeonring candidate filtering.

A text's 64-bit fingerprint holds the majority bit of its shingle hashes.
Two texts are linked when their fingerprints differ in few bits, and linked
texts form groups.

Candidates follow the pigeonring principle: cut the fingerprint into ``m``
segments on a ring.  If two fingerprints differ in at most ``d`` bits, then from
some segment on, every run of ``l`` consecutive segments differs in at most
``l * d / m`` bits.  The runs whose budget is below one bit must be equal, which
gives the join key; longer runs are checked before the full Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components
from tollgate.workspace import materialize, with_row_keys

BITS = 64


def fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of one UTF-8 text, as a signed 64-bit integer; 0 if it has no words.

    ASCII letters are lower-cased and words are split at ASCII blanks.  Shingles
    are runs of ``shingle_words`` words, repeats included; a shorter text is one
    shingle.  A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([digest(join(run), seed) for run in runs], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for block in np.array_split(hashes, len(hashes) // 8192 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fp`` for every row of ``docs(doc_id, text)``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


def _segments(parts: int) -> list[tuple[int, int]]:
    """``(start, length)`` of each segment of the ring, as even as possible."""
    cuts = [BITS * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _run_mask(segments: list[tuple[int, int]], start: int, length: int) -> int:
    """Signed 64-bit mask of ``length`` consecutive segments from segment ``start`` on, around the ring."""
    mask = 0
    for k in range(start, start + length):
        at, bits = segments[k % len(segments)]
        mask |= ((1 << bits) - 1) << at
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _within_budgets(difference: Column, segments: list[tuple[int, int]], start: int, max_bits: int) -> Column:
    """Whether every run from ``start`` on stays within its share of ``max_bits``; the last run is the whole ring."""
    return F.forall(
        F.array(*[F.bit_count(difference.bitwiseAND(F.lit(_run_mask(segments, start, n)))) <= n * max_bits // len(segments)
                  for n in range(1, len(segments) + 1)]), lambda ok: ok)


def similar_fingerprints(prints: DataFrame, max_bits: int, parts: int | None = None, bucket_rows: int = 64) -> DataFrame:
    """Edges ``a, b`` that connect exactly the fingerprints ``fp`` within ``max_bits`` differing bits.

    ``prints`` holds distinct fingerprints.  Fingerprints that agree on a ring run
    share a bucket.  In buckets of up to ``bucket_rows`` each pair is filtered and
    verified.  A larger bucket is a dense cluster, where pairs would grow with the
    square of its size: its members are linked through midpoints instead, i.e.
    through every value that half of the allowed bits away from them, so that two
    members meet at a value if and only if they are within ``max_bits``.  Both ways
    find the same links; the midpoint way needs an even ``max_bits``.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    parts = parts or 2 * max_bits + 3
    segments = _segments(parts)
    equal = (parts - 1) // max_bits if max_bits else parts  # longest run whose budget is below one bit
    keyed = prints.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(_run_mask(segments, k, equal))) for k in range(parts)])).alias("ring", "key"))
    sizes = keyed.groupBy("ring", "key").count().where("count > 1")
    shared = materialize(keyed.join(sizes, ["ring", "key"]), "buckets")
    small, large = shared.where(F.col("count") <= bucket_rows), shared.where(F.col("count") > bucket_rows)

    left, right = small.select("ring", "key", F.col("fp").alias("a")), small.select("ring", "key", F.col("fp").alias("b"))
    difference = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(False)
    for k in range(parts):
        chain = F.when(F.col("ring") == k, _within_budgets(difference, segments, k, max_bits)).otherwise(chain)
    pairs = left.join(right, ["ring", "key"]).where((F.col("a") < F.col("b")) & chain).where(
        F.bit_count(difference) <= max_bits).select("a", "b")

    flips = [0]
    for _ in range(max_bits // 2):
        flips = sorted({f ^ (1 << i) for f in flips for i in range(BITS)} | set(flips))
    near = large.select("fp").distinct().select("fp", F.explode(F.transform(
        F.array(*[F.lit(f - (1 << BITS) if f >> (BITS - 1) else f) for f in flips]),
        lambda flip: flip.bitwiseXOR(F.col("fp")))).alias("middle"))
    centre = near.groupBy("middle").agg(F.min("fp").alias("a"), F.max("fp").alias("z")).where("a < z")
    stars = near.join(centre, "middle").where("fp != a").select("a", F.col("fp").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Return ``doc_id, fp, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable through links.  Texts
    without words share the fingerprint 0.  A null ``doc_id`` keeps its row and
    never names a group unless the whole group has none.  Repeated rows repeat.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(similar_fingerprints(distinct.select("fp"), max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(ids, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The first row of every group of near copies in ``docs``: the one with the smallest ``doc_id``, null last.

    Rows are told apart by keys of their own, so missing and repeated ids neither lose nor keep others.
    """
    rows = with_row_keys(docs)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
    members = materialize(groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first")).select("first._row")
    later = materialize(members.select("_row").join(first, "_row", "left_anti"), "near_copies")
    return rows.join(later, "_row", "left_anti").select(*docs.columns)
