"""Licence templates and phrases against plain search."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.rows import documents
from tollgate.llm.licenses import PHRASES, TEMPLATES, Automaton, license_summary, words_of


def accepts(template, text):
    words = words_of(text.encode())
    return Automaton.compile(template).longest(words, 0) == len(words)


@pytest.mark.parametrize("text, ok", [
    ("licensed under terms a b of use", True), ("Licensed under the terms, x: of use!", True), ("licensed under terms of use", True),
    ("licensed terms of use", False), ("licensed under terms a b c of use", False), ("licensed under the of use", False)])
def test_markup(text, ok):
    assert accepts('Licensed under <<beginOptional>>the <<endOptional>>terms <<var;match="[a-z]";words=2>> of use', text) is ok


@pytest.mark.parametrize("template", ["<<beginOptional>>all of it<<endOptional>>", "open <<beginOptional>>end", "x <<what>>"])
def test_unusable_templates(template):
    with pytest.raises((ValueError, IndexError)):
        Automaton.compile(template)


def test_every_template_accepts_its_own_wording():
    for label, template in TEMPLATES.items():
        shortest = re.sub(r"<<beginOptional>>.*?<<endOptional>>", "", template, flags=re.S)
        assert accepts(template, shortest), label


def test_the_third_clause_tells_the_bsd_licenses_apart():
    two, three = (re.sub(r"<<(begin|end)Optional>>", "", TEMPLATES[f"BSD-{n}-Clause"]).replace("<<var>>", "the holder") for n in (2, 3))
    found = lambda text: [n for n in (2, 3) if Automaton.compile(TEMPLATES[f"BSD-{n}-Clause"]).longest(words_of(text.encode()), 0)]
    assert found(two) == [2] and found(three + " THIS SOFTWARE IS PROVIDED BY the holder AS IS") == [3]


def test_phrase_places_against_plain_search(spark):
    """Made-up texts of licence words in random order."""
    pick = random.Random(4)
    parts = ["GNU general public license", "Apache-License", "cc", "by", "MIT license", "mit", "license", "é", "the", "\n", "version 3"]
    texts = [(i, " ".join(pick.choice(parts) for _ in range(30))) for i in range(60)] + [
        (100, None), (101, ""), (102, "released under the MIT License"), (102, "released under the MIT License"), (None, "x")]
    got = license_summary(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    by_id = {r.doc_id: r for r in got}
    for i, text in texts:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        r, starts = by_id[i], [at for at, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and 0 <= r.score <= 1
        assert set(r.base_labels.split(",")) <= set(r.labels.split(","))
    assert by_id[102].labels == "MIT-notice,mit" and by_id[102].score == 1.0
    assert license_summary(documents(spark, [])).count() == 0
