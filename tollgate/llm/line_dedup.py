"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

Near repeats are found by a set-similarity join.  A line is the set of its runs of
five words.  All runs are put in one global order, rarest first; two sets that are
similar enough must then share a run within their first few, their prefix.  Lines
meet on prefix runs, are filtered by length and by where in the order they met, and
the rest is verified exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.workspace import discard, materialize, with_row_keys

RUN_WORDS = 5
#: Hash buckets in which runs are counted to order them by rarity.
BUCKETS = 1 << 16
#: A run's rank: the binary logarithm of its bucket's count above its own hash.
RANK_BITS = 56
#: Longs that make up a line's sketch.
SKETCH_PARTS = 4


def distinct_lines(rows: DataFrame) -> DataFrame:
    """``line, place, content``: the first of every set of equal lines with words in ``rows(_row, doc_id, text)``.

    ``line`` is a hash of the content.  ``place`` orders lines by ``doc_id`` (null first), row and position.
    """
    lines = rows.select(F.col("doc_id").isNotNull().alias("named"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"), "_row",
                        F.posexplode(F.split("text", "\n")).alias("pos", "content")).where(F.trim("content") != "")
    place = F.struct("named", "doc", "_row", "pos")
    first = lines.groupBy(F.xxhash64("content").alias("line")).agg(F.min(F.struct(place.alias("place"), "content")).alias("first"))
    return first.select("line", "first.place", "first.content")


def with_words(lines: DataFrame) -> DataFrame:
    return lines.withColumn("words", F.array_remove(F.split("content", " "), "")).drop("content")


def with_runs(lines: DataFrame) -> DataFrame:
    """Replace ``words`` by ``runs``, the hashes of a line's distinct runs; a line of fewer than five words is one run.

    Hashes of one word make those of two, these make those of four, and these and one
    more word make runs of five.  Each step is a column of its own, so that it is computed once.
    """
    joined = lambda first, second, later: F.zip_with(
        first, F.slice(second, later + 1, F.greatest(F.size(second), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    return lines.withColumn("one", F.transform("words", lambda word: F.xxhash64(word))).withColumn("two", joined("one", "one", 1)).withColumn(
        "four", joined("two", "two", 2)).withColumn("five", joined("four", "one", 4)).withColumn("runs", F.array_distinct(
            F.slice("five", 1, F.greatest(F.size("one") - (RUN_WORDS - 1), F.lit(1))))).drop("words", "one", "two", "four", "five")


def _prefix_size(size: str, similarity: float) -> Column:
    return F.col(size) - F.ceil(F.col(size) * similarity - 1e-9).cast("int") + 1


def prefix_runs(lines: DataFrame, similarity: float) -> DataFrame:
    """``run, spread, line, size, at``: each line's rarest runs, enough for similar lines to share one.

    ``run`` is a run's rank in the global order and ``at`` its position in the line's
    order.  The lines of a very frequent run are dealt to ``spread`` groups, so that none
    outgrows a common bucket by much.
    """
    # runs are counted row by row, which is much faster than building arrays of them
    places = F.explode_outer(F.sequence(F.lit(0), F.greatest(F.size("words") - RUN_WORDS, F.lit(0)))).alias("at")
    run = F.xxhash64(*[F.xxhash64(F.get("words", F.col("at") + i)) for i in range(RUN_WORDS)])
    counts = with_words(lines).select("words", places).groupBy(F.pmod(run, F.lit(BUCKETS)).alias("bucket")).count().collect()
    levels = bytearray(BUCKETS)
    for row in counts:
        levels[row["bucket"]] = row["count"].bit_length()
    common = sorted(levels)[BUCKETS // 2] + 3
    # a text that Spark turns into an array of longs once, when it plans the query
    by_bucket = F.split(F.lit(",".join(str(level << RANK_BITS) for level in levels)), ",").cast("array<long>")
    rank = lambda run: F.get(by_bucket, run.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")).bitwiseOR(F.shiftrightunsigned(run, 64 - RANK_BITS))
    ranked = with_runs(with_words(lines)).withColumn("ranks", F.sort_array(F.transform("runs", rank))).select(
        "line", "ranks", F.size("ranks").alias("size"))
    # cut before the runs become rows, which would each carry the whole array otherwise; the plain form of
    # posexplode would first filter out empty arrays, for which Spark computes them twice
    first = ranked.select("line", "size", F.slice("ranks", 1, _prefix_size("size", similarity)).alias("ranks"))
    prefix = first.select("line", "size", F.posexplode_outer("ranks").alias("at", "run"))
    above = F.greatest(F.shiftright("run", RANK_BITS).cast("int") - common, F.lit(0))
    return prefix.withColumn("spread", F.pow(F.lit(2), above).cast("long"))


def shared_runs(lines: DataFrame, similarity: float) -> DataFrame:
    """The prefix runs that several lines hold, with the lines' ``place``.  Most runs stand in one line only and match nothing."""
    group = Window.partitionBy("run", F.pmod("line", "spread"))
    several = prefix_runs(lines, similarity).withColumn("lines", F.count("*").over(group)).where("lines > 1 or spread > 1").drop("lines")
    several = materialize(several, "shared_runs")
    placed = materialize(several.join(lines.select("line", "place"), "line"), "placed_runs")
    discard(several)
    return placed


def _needed_overlap(similarity: float) -> Column:
    """The runs that lines of ``size`` and ``other_size`` runs must share."""
    return F.ceil((F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-9)


def _could_match(similarity: float) -> Column:
    """Length and positional filter for lines whose first shared run is this one: ``size, at`` and ``other_size, other_at``."""
    reach = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    return (F.least("size", "other_size") >= F.greatest("size", "other_size") * similarity - 1e-9) & (reach >= _needed_overlap(similarity))


def _early(similarity: float) -> Column:
    """Whether few enough rarer runs come before this one.  Of two similar lines' places of their first shared run, one at least is early."""
    return F.col("at") <= F.col("size") * ((1 - similarity) / (1 + similarity)) + 1e-9


def sketches(lines: DataFrame) -> DataFrame:
    """``line, sketch`` for ``lines(line, content)``: 256 bits, each telling whether an odd number of the line's runs fall on it.

    Two lines' sketches differ in no more bits than the lines have runs that the other lacks.
    """
    runs = with_runs(with_words(lines.select("line", "content"))).select("line", F.explode_outer("runs").alias("run"))
    odd = lambda part: F.bit_xor(F.expr(f"if((run >> 6 & {SKETCH_PARTS - 1}) = {part}, shiftleft(1L, cast(run & 63 as int)), 0L)"))
    return runs.groupBy("line").agg(*[odd(part).alias(f"part{part}") for part in range(SKETCH_PARTS)]).select(
        "line", F.struct(*[f"part{part}" for part in range(SKETCH_PARTS)]).alias("sketch"))


def _few_differences(similarity: float) -> Column:
    """Whether ``sketch`` and ``other_sketch`` allow the lines to share enough runs."""
    bits = reduce(Column.__add__, [F.bit_count(F.col(f"sketch.part{part}").bitwiseXOR(F.col(f"other_sketch.part{part}")))
                                   for part in range(SKETCH_PARTS)])
    return bits <= F.col("size") + F.col("other_size") - 2 * _needed_overlap(similarity)


def _verified(lines: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Of ``pairs(line, other)``, the distinct ``line`` whose Jaccard similarity with ``other`` is high enough.

    The paired lines are written first: Spark then knows their size, and sends them to the texts if they are few.
    """
    pairs = materialize(pairs.distinct(), "line_pairs")
    paired = materialize(pairs.select("line").union(pairs.select("other")).distinct(), "paired_lines")
    sets = materialize(with_runs(with_words(lines.select("line", "content").join(paired, "line", "left_semi"))), "run_sets")
    both = pairs.join(sets, "line").join(sets.select(F.col("line").alias("other"), F.col("runs").alias("others")), "other")
    shared = F.size(F.array_intersect("runs", "others"))
    similar = both.where(shared >= (F.size("runs") + F.size("others") - shared) * similarity - 1e-9)
    similar = materialize(similar.select("line").distinct(), "near_repeats")
    discard(pairs, paired, sets)
    return similar


def near_repeats(lines: DataFrame, similarity: float = 0.8, pairs_per_row: int = 8) -> DataFrame:
    """Those of the distinct ``lines`` that are similar to an earlier one.

    Each one has an earlier line it matches, and no two of the other lines match.

    In each round all lines that meet on a run are compared with the first of them
    only.  Those that match are done, so a large group of variants costs one
    comparison each instead of one per pair.  Once few enough pairs are left, or a
    round settles under a twentieth of the lines, all remaining pairs that pass the
    length and position filters are compared.
    """
    undecided, found = shared_runs(lines, similarity), []
    while True:
        group = Window.partitionBy("run", F.pmod("line", "spread")).orderBy("place")
        head = F.first(F.struct("line", "size", "at")).over(group.rowsBetween(Window.unboundedPreceding, 0))
        met = undecided.withColumn("head", head).select("*", F.col("head.line").alias("other"), F.col("head.size").alias("other_size"),
                                                        F.col("head.at").alias("other_at")).drop("head")
        met = materialize(met.where("line != other or spread > 1"), "met_lines")
        discard(undecided)
        found.append(_verified(lines, met.where("line != other").where(_could_match(similarity)).select("line", "other"), similarity))

        rest = met.select("run", "line", "place", "size", "at").join(found[-1], "line", "left_anti")
        rest = materialize(rest.withColumn("spread", F.lit(1).cast("long")), "undecided_lines")
        discard(met)
        rows, left = rest.groupBy("run").count().agg(F.sum("count"), F.sum(F.expr("count * (count - 1) div 2"))).first()
        if left and left > pairs_per_row * rows and found[-1].count() >= 0.05 * rest.select("line").distinct().count():
            undecided = rest
            continue
        if left:
            # lines that share a common passage meet here in numbers: their sketches tell within the join which pairs can't match
            sketched = sketches(lines.join(rest.select("line").distinct(), "line", "left_semi"))
            marked = materialize(rest.drop("spread").join(sketched, "line").withColumn("early", _early(similarity)), "sketched_lines")
            others = marked.where("early").select("run", *[F.col(c).alias(f"other_{c}") for c in ("line", "place", "size", "at", "sketch")])
            pairs = marked.join(others, "run").where(_could_match(similarity) & _few_differences(similarity)).where(
                "line != other_line and (not early or place > other_place)")
            later = F.col("place") > F.col("other_place")
            found.append(_verified(lines, pairs.select(F.when(later, F.col("line")).otherwise(F.col("other_line")).alias("line"),
                                                       F.when(later, F.col("other_line")).otherwise(F.col("line")).alias("other")), similarity))
            discard(marked)
        discard(rest)
        return reduce(DataFrame.union, found).distinct()


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and their number in ``removed_lines``.

    Of equal lines the first in the order of ``doc_id`` (null first) and position stays.
    A line similar to an earlier one goes too: ``similarity`` or more of their runs of
    five words are shared.  Words are split at spaces.  Blank lines stay.  A null text
    stays null, and a text that loses every line becomes empty.  Every row is a document
    of its own, also if its ``doc_id`` is missing or repeated.

    Lines are told apart by 64-bit hashes.
    """
    rows = with_row_keys(docs)
    # the texts are joined with few lines again and again, and stay where they are
    lines = materialize(distinct_lines(rows), "distinct_lines", by="line")
    kept = lines.join(near_repeats(lines, similarity), "line", "left_anti").groupBy(F.col("place._row").alias("_row")).agg(
        F.collect_list("place.pos").alias("_kept"))
    kept = materialize(kept, "kept_lines")
    discard(lines)
    names = [c for c in docs.columns if c != "removed_lines"]
    # split below the join: a column above it would be split again for every line it is asked for
    split = rows.select(*[c for c in names if c != "text"], "_row", F.split("text", "\n").alias("_lines"))
    blank = F.filter(F.transform("_lines", lambda line, at: F.when(F.trim(line) == "", at)), lambda at: at.isNotNull())
    stay = F.array_sort(F.array_union(blank, F.coalesce("_kept", F.array().cast("array<int>"))))
    return split.join(kept, "_row", "left").withColumn("_stay", stay).select(
        *[F.array_join(F.transform("_stay", lambda at: F.get("_lines", at)), "\n").alias("text") if c == "text" else c for c in names],
        F.coalesce(F.size("_lines") - F.size("_stay"), F.lit(0)).alias("removed_lines"))
