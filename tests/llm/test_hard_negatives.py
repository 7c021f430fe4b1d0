"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tollgate.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int"


def plain_negatives(rows, anchors):
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for anchor in anchors:
        if anchor not in usable:
            continue
        vector, label = usable[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (other, _) in usable.items() if i != anchor and len(other) == len(vector))
        for positive_score, positive in [s for s in scores if usable[s[1]][1] == label][:5]:
            hard = [(i, -s) for s, i in scores if usable[i][1] != label and 80 * -positive_score <= 100 * -s <= 100 * -positive_score]
            yield from ((anchor, positive, rank + 1, i, -positive_score, s) for rank, (i, s) in enumerate(hard[:5]))


def test_against_all_pairs(spark):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + pick.normal(size=6) / 2).round(1).tolist(), int(pick.integers(3))) for i in range(600)]
    # a large group of equal vectors, ties, and vectors that point nowhere
    rows += [(i, rows[0][1], i % 2) for i in range(600, 900)] + [(i, [0.0] * 6, 1) for i in range(900, 910)]
    vectors = spark.createDataFrame(rows, VECTORS).withColumns({"dims": F.lit("clash"), "rank": F.lit(1), "vector": F.lit(2)})
    anchors = list(range(0, 910, 13)) + [905]
    got = hard_negatives(vectors, vectors.where(F.col("vec_id").isin(anchors)), shard_rows=200, block_rows=20).collect()
    assert len(got) > 500
    assert sorted(map(tuple, got)) == sorted(plain_negatives(rows, anchors))


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [1.0, 0.5], 0), (2, [1.0, 0.4], 0), (3, [0.9, 0.5], 1), (4, [1.0, None], 1), (5, [inf, 1.0], 1), (6, [nan, 1.0], 1), (7, None, 1),
            (8, [1.0, 0.5], None), (9, [], 1), (10, [1.0], 1), (None, [1.0, 0.5], 1)]
    vectors = spark.createDataFrame(rows + rows[:3], VECTORS)
    got = hard_negatives(vectors, vectors).collect()
    assert sorted(map(tuple, got)) == sorted(plain_negatives(rows[:-1], [r[0] for r in rows[:-1]]))
    assert hard_negatives(vectors.limit(0), vectors).count() == 0
