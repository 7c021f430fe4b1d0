"""The ordinal model: gradient, order of thresholds and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import documents, sentence
from tollgate.llm.toxicity import drop_toxic, fit_ordinal, score_severity, train_severity

#: Made-up insults.
INSULTS = ["blorp", "snarkle", "grumblet"]


def text_of(i, bad):
    pick, words = random.Random(i), sentence(i, 60, 400).split()
    for _ in range(bad):
        words[pick.randrange(60)] = pick.choice(INSULTS) + pick.choice(["", "s", "ing"])
    return " ".join(words)


def test_three_grades_are_told_apart():
    random_ = np.random.default_rng(0)
    grades = random_.integers(0, 3, 900)
    rows, columns = np.arange(900).repeat(2), np.stack([grades * 2 + random_.integers(0, 2, 900), 6 + random_.integers(0, 5, 900)], 1).ravel()
    weights, thresholds = fit_ordinal(rows, columns, grades, 11)
    assert thresholds[0] < thresholds[1]
    score = np.bincount(rows, weights[columns])
    assert np.mean((score[:, None] > thresholds).sum(1) == grades) > 0.97


def test_held_out_accuracy_and_odd_rows(spark):
    bad = {i: (i % 4 == 0) * (1 + i % 9) for i in range(600)}
    texts = [(i, text_of(i, n)) for i, n in bad.items()]
    odd = [(900, None), (901, ""), (None, text_of(1, 9)), (902, text_of(2, 0) * 300), (5, text_of(5, 0))]
    docs = documents(spark, texts + odd, {"toxic": F.lit("clash"), "terms": F.lit(1)})
    labels = spark.createDataFrame([(i, int(bad[i] > 0)) for i in range(400)] + [(None, 1), (3, None), (7, 0), (7, 0)], "doc_id long, toxic int")
    model = train_severity(docs, labels)
    got = score_severity(docs, model).collect()
    assert len(got) == len(texts + odd)
    held = [r for r in got if r.doc_id and 400 <= r.doc_id < 600]
    assert np.mean([r.toxic == (bad[r.doc_id] > 0) for r in held]) > 0.95
    mean = lambda low, high: np.mean([r.severity for r in held if low <= bad[r.doc_id] <= high])
    assert mean(0, 0) < mean(1, 3) < mean(7, 9)
    assert not any(r.toxic for r in got if r.doc_id in (900, 901, 902))
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in got if not r.toxic)


def test_without_both_labels_nothing_is_toxic(spark):
    docs = documents(spark, [(1, text_of(1, 9)), (2, "")])
    for labels in ([], [(1, 1)], [(1, 0)]):
        model = train_severity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert not any(r.toxic for r in score_severity(docs, model).collect())
