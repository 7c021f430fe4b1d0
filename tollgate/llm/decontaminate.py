"""Find benchmark passages in training texts, even with some words replaced.

Spaced seeds: a mask over consecutive words says which of them are hashed.  A
replaced word under a gap of the mask leaves the hash as it was.  Texts and
benchmark items that share a seed hash are laid over each other at the hit, and
the stretch around it is scored word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.workspace import materialize, with_row_keys

#: Each mask hashes the words under 1 and ignores those under 0.
MASKS = ("11011011", "1110000111", "101101011")
#: Items of fewer words say too little to be called a leak.
LEAST_WORDS = 4
#: Benchmark seeds that one pass over the texts looks up; they are broadcast, each as three numbers.
SEEDS_PER_PASS = 1_000_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = "\t\n\r\x0b\x0c!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def words(text: Column) -> Column:
    """The words of a text: A-Z lower-cased, split at ASCII blanks and punctuation."""
    plain = F.translate(text, UPPER + BLANKS, UPPER.lower() + " " * len(BLANKS))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def seeds(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Explode ``rows`` with a ``words`` array into a row per place ``at`` (from 0) and mask, with its hash ``seed``."""
    at = F.col("at")
    hashes = [F.when(at + len(mask) <= F.size("words"), F.xxhash64(F.lit(int(mask, 2)), *[
        F.get("words", at + i) for i, on in enumerate(mask) if on == "1"])) for mask in masks]
    last = F.size("words") - min(map(len, masks))
    return rows.withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))).withColumn(
        "seed", F.explode(F.array(*hashes))).where("seed is not null")


def overlap(text: Column, item: Column, shift: Column, mismatch: int) -> Column:
    """Best score of a stretch of ``item`` laid over ``text`` from word ``shift`` on: 1 a match, ``-mismatch`` a difference."""
    zero = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(score: Column, place: Column) -> Column:
        here = F.when((shift + place >= 0) & (F.get(text, F.greatest(shift + place, F.lit(0))) == F.get(item, place)), 1).otherwise(-mismatch)
        now = F.greatest(score["now"] + here, F.lit(0))
        return F.struct(now.alias("now"), F.greatest(score["best"], now).alias("best"))

    return F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), zero, step, lambda score: score["best"])


def leaks(docs: DataFrame, benchmark: DataFrame, least_score: int = 12, mismatch: int = 2,
          masks: tuple[str, ...] = MASKS, seeds_per_pass: int = SEEDS_PER_PASS) -> DataFrame:
    """Return ``doc_id, item_id, score`` for every text that holds a passage of a benchmark item.

    ``score`` is the number of matching words of the best common stretch, less
    ``mismatch`` for each replaced word in it.  It must reach ``least_score``, or 0.8
    of the item's words if that is less.  Items with fewer words than the shortest
    mask are found where they stand whole, and not at all if they have fewer than
    ``LEAST_WORDS``.  Null texts hold nothing.  A repeated ``doc_id`` or ``item_id`` is reported once, with its best score.

    The texts are streamed past the benchmark's seeds and never shuffled.  A hit keeps only
    the words of its text that lie under the item, and equal ones are kept once, so a long text with
    many hits takes no more memory than its passages.  A benchmark of more than
    ``seeds_per_pass`` seeds is looked up in several passes, one after the other.
    """
    items = with_row_keys(benchmark.select("item_id", words(F.col("text")).alias("item")), "items")
    shortest = min(map(len, masks))
    sizes = items.where((F.size("item") >= LEAST_WORDS) & (F.size("item") < shortest)).select(F.size("item").alias("n")).distinct().collect()
    whole = tuple("1" * r.n for r in sizes)  # at most one length for each below the shortest mask's
    own = items.select("_row", F.col("item").alias("words"))
    known = seeds(own, masks)
    for mask in whole:
        known = known.union(seeds(own.where(F.size("words") == len(mask)), (mask,)))
    known = materialize(known.select("seed", "_row", F.col("at").alias("item_at"), F.size("words").alias("item_size")), "seeds")
    passes = max(1, -(-known.count() // seeds_per_pass))
    texts = seeds(docs.select("doc_id", words(F.col("text")).alias("words")), masks + whole)
    enough = F.least(F.lit(least_score), F.ceil(F.size("item") * 0.8))
    shift = F.col("at") - F.col("item_at")
    before = F.least(shift, F.lit(0))  # negative if the item begins before the text does
    under = F.slice("words", F.greatest(shift, F.lit(0)) + 1, F.col("item_size") + before)
    hits = None
    for number in range(passes):
        part = known.where(F.pmod(F.xxhash64("_row", "item_at"), F.lit(passes)) == number)
        more = texts.join(F.broadcast(part), "seed").select("doc_id", "_row", before.alias("shift"), under.alias("passage")).distinct()
        if passes > 1:
            more = materialize(more, "hits")  # so that only one pass's seeds are in memory
        hits = more if hits is None else hits.union(more)
    found = hits.join(items, "_row").select("doc_id", "item_id", enough.alias("enough"), overlap(
        F.col("passage"), F.col("item"), F.col("shift"), mismatch).alias("score"))
    # filtered only here: inside the join, the scoring would keep it out of generated code
    return found.groupBy("doc_id", "item_id").agg(F.max(F.expr("if(score >= enough, score, null)")).alias("score")).where("score is not null")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all columns; each row is judged by its own text."""
    rows = with_row_keys(docs)
    found = leaks(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    leaked = materialize(found.select(F.col("doc_id").alias("_row")).distinct(), "leaked")
    return rows.join(leaked, "_row", "left_anti").select(*docs.columns)
