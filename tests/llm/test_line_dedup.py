"""Line removal against a comparison of all pairs of lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.rows import documents, sentence
from tollgate.llm.line_dedup import dedup_lines


def runs(line):
    words = [w for w in line.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def matches(a, b):
    return len(runs(a) & runs(b)) >= 0.8 * len(runs(a) | runs(b))


def corpus():
    """Made-up documents: shared boilerplate, a large group of variants, and lines of their own."""
    pick, base = random.Random(1), sentence(0, 60).split()
    texts = []
    for i in range(60):
        variant = list(base)
        for _ in range(pick.randrange(3)):
            variant[pick.randrange(60)] = f"changed{pick.randrange(30)}"
        texts.append((i, "\n".join([sentence(1000 + i, 12), "", " ".join(variant), sentence(i % 7, 30), "short line"])))
    return texts


def test_against_all_pairs(spark):
    texts = corpus()
    kept = {r.doc_id: r for r in dedup_lines(documents(spark, texts)).collect()}
    lines = [(i, at, line) for i, text in texts for at, line in enumerate(text.split("\n")) if line.strip()]
    stays = []
    for i, at, line in lines:
        left = kept[i].text.split("\n")
        if line in left:
            assert not any(line == other for _, other in stays), "an exact repeat stayed"
            stays.append((i, line))
        else:
            earlier = [other for j, k, other in lines if (j, k) < (i, at)]
            assert any(matches(line, other) for other in earlier), "a line without an earlier match went"
    for n, (_, line) in enumerate(stays):
        assert not any(matches(line, other) for _, other in stays[:n]), "a near repeat stayed"
    for i, text in texts:
        assert len(text.split("\n")) - len(kept[i].text.split("\n")) == kept[i].removed_lines
        assert "" in kept[i].text.split("\n")
    assert sum(r.removed_lines for r in kept.values()) > 150


def test_odd_rows(spark):
    same = "these five words stand here twice"
    texts = [(2, same), (1, f"{same}\n\n  \nown line"), (None, "first of all"), (3, "first of all"), (4, None), (5, ""), (6, same), (6, same),
             (7, sentence(5, 20_000))]
    docs = documents(spark, texts, {"removed_lines": F.lit("clash"), "line": F.lit(1), "place": F.lit(2)})
    got = dedup_lines(docs)
    assert sorted(got.columns) == sorted(docs.columns)
    assert {r.doc_id: (r.text, r.removed_lines) for r in got.collect()} == {
        2: ("", 1), 1: (f"{same}\n\n  \nown line", 0), None: ("first of all", 0), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: ("", 1),
        7: (texts[-1][1], 0)}
    assert got.count() == len(texts)
    assert dedup_lines(documents(spark, [])).count() == 0


def test_rows_without_an_id_of_their_own_keep_their_own_lines(spark):
    lines = [sentence(i, 30) for i in range(8)]
    near = lines[0] + " changed"
    low, high = -(1 << 63), (1 << 63) - 1
    texts = [(None, lines[0]), (5, near), (5, lines[1]), (5, f"{lines[2]}\n{near}"), (6, lines[2]), (7, lines[3]), (7, f"{lines[3]}\n{lines[4]}"),
             (low, lines[5]), (high, f"{lines[5]}\n{lines[6]}"), (high, lines[7])]
    for ids in (lambda i: i, lambda i: None):
        got = dedup_lines(documents(spark, [(ids(i), text) for i, text in texts]))
        left = sorted(line for r in got.collect() for line in r.text.split("\n") if line)
        assert len(left) == 8 and all(sum(matches(line, other) for other in left) == 1 for line in left)
        assert set(left) - {near} >= set(lines[1:])
        assert got.count() == len(texts)


def test_lines_at_the_edge_of_similarity(spark):
    """Lines that differ by just enough words at either end, among many that share a few runs with them."""
    words = [f"w{i}" for i in range(84)]
    texts, shared = [], words[20:29]
    for cut in range(0, 24, 2):
        texts.append(" ".join(words[cut:]))
        texts.append(" ".join(words[:84 - cut] + [f"end{cut}"]))
    texts += [f"{sentence(i, 12)} {' '.join(shared)} {sentence(100 + i, 12)}" for i in range(80)]
    left = [line for r in dedup_lines(documents(spark, list(enumerate(texts)))).collect() for line in r.text.split("\n") if line]
    for line in texts:
        assert line in left or any(matches(line, other) for other in texts[:texts.index(line)])
    assert not any(matches(a, b) for n, a in enumerate(left) for b in left[:n])
    assert len(left) < len(texts)
