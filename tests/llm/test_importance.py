"""Importance resampling: exact size, agreement of reruns, and what it prefers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.rows import documents, sentence
from tollgate.llm.importance import resample


def test_target_like_texts_are_chosen(spark):
    """Made-up junk: the same words in a vocabulary of its own."""
    texts = [(i, sentence(i, 50, 300).replace("w", "junk") if i % 5 == 0 else sentence(i, 50, 300)) for i in range(500)]
    docs = documents(spark, texts, {"weight": F.lit(1), "target": F.lit(1)})
    targets = spark.createDataFrame([(i,) for i in range(250) if i % 5] + [(None,), (1,)], "doc_id long")
    chosen = [r.doc_id for r in resample(docs, targets, 0.8).collect()]
    assert len(chosen) == len(set(chosen)) == 400
    assert sum(i % 5 == 0 for i in chosen) <= 4
    assert sorted(chosen) == sorted(r.doc_id for r in resample(docs.repartition(5), targets, 0.8).collect())


def test_odd_rows(spark):
    docs = documents(spark, [(1, None), (2, ""), (None, "a b"), (3, "a"), (3, "a"), (4, sentence(1, 20_000))])
    none = spark.createDataFrame([], "doc_id long")
    assert resample(docs, none, 1.0).count() == 6
    assert resample(docs, none, 0.5).count() == 3
    assert resample(docs, none, 0.0).count() == 0
    assert resample(docs.limit(0), none, 0.5).count() == 0
