"""Benchmark passages in texts, whole, in part and with replaced words."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.rows import documents, sentence
from tollgate.llm.decontaminate import drop_leaks, leaks


def test_passages(spark):
    item = sentence(1, 40).split()
    replaced = [f"new{i}" if i in (7, 19, 30) else w for i, w in enumerate(item)]
    around = (sentence(2, 30), sentence(3, 30))
    texts = [(1, " ".join([around[0], *item, around[1]])), (2, " ".join([around[0], *replaced])), (3, " ".join(item[12:30]).upper() + "."),
             (4, " ".join(item[:8]) + " " + around[0]), (5, around[0]), (6, None), (7, ""), (None, ", ".join(item)), (8, " ".join(item)),
             (8, " ".join(item)), (9, sentence(9, 20_000) + " " + " ".join(item))]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(item)), (12, None), (13, "too short"), (14, sentence(8, 9))],
                                      "item_id long, text string")
    docs = documents(spark, texts, {"words": F.lit(0), "seed": F.lit(0), "at": F.lit(0)})
    for passes in (1_000_000, 50):
        got = {(r.doc_id, r.item_id): r.score for r in leaks(docs, benchmark, seeds_per_pass=passes).collect()}
        assert got == {(d, i): score for i in (10, 11) for d, score in ((1, 40), (2, 31), (3, 18), (None, 40), (8, 40), (9, 40))}
    kept = drop_leaks(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 7] and kept.columns == docs.columns
    assert leaks(docs, benchmark.limit(0)).count() == 0 == leaks(docs.limit(0), benchmark).count()


def test_a_leak_drops_only_its_own_row(spark):
    item, clean = sentence(1, 40), [sentence(i, 40) for i in (2, 3)]
    docs = documents(spark, [(None, item), (None, clean[0]), (5, item), (5, clean[1])])
    kept = drop_leaks(docs, spark.createDataFrame([(10, item)], "item_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted(clean)


def test_short_items_are_found_whole(spark):
    items = {n: sentence(50 + n, n).split() for n in range(1, 9)}
    texts = [(n, f"{sentence(90, 20)} {' '.join(item)}, {sentence(91, 20)}") for n, item in items.items()]
    texts += [(10 + n, f"{sentence(90, 20)} {' '.join(item[:-1])} other {sentence(91, 20)}") for n, item in items.items() if n < 8]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.score) for r in leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(n, n, n) for n in range(4, 9)}


def test_a_long_text_full_of_passages(spark):
    """Were the text's words kept with every hit, this one text would take several gigabytes."""
    item = sentence(1, 40)
    docs = documents(spark, [(1, " ".join([item] * 500)), (2, sentence(2, 20_000))])
    benchmark = spark.createDataFrame([(10, item)], "item_id long, text string")
    assert [tuple(r) for r in leaks(docs, benchmark).collect()] == [(1, 10, 40)]
    assert [r.doc_id for r in drop_leaks(docs, benchmark).collect()] == [2]
