"""Find licence wording in texts with templates that carry matching markup.

A template is the wording of a licence or notice with two kinds of markup:

- ``<<beginOptional>> ... <<endOptional>>``: wording that may be missing;
- ``<<var;match="[0-9]+";words=1>>``: a place where up to ``words`` words stand
  (12 unless given), each matching ``match`` (any word unless given).

Everything else is mandatory and must stand word for word.  Each template is
compiled into a small automaton that reads words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A word: digits, ASCII letters and everything beyond ASCII (as UTF-8 bytes), after lower-casing A-Z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r"<<(.*?)>>", re.S)

MATCH = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first", pa.int64()), ("last", pa.int64())])

#: Short phrases that name a licence, each with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices and licence texts, each under its SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": "licensed under the GNU Affero General Public License<<beginOptional>> as published by the Free Software "
                "Foundation<<endOptional>>, <<beginOptional>>either <<endOptional>>version 3",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0<<beginOptional>> (the "License")<<endOptional>>',
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                    "following conditions are met: <<beginOptional>>1. <<endOptional>>Redistributions of source code must retain the "
                    "above copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2. <<endOptional>>"
                    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                    "following disclaimer in the documentation and/or other materials provided with the distribution. "
                    "THIS SOFTWARE IS PROVIDED BY <<var>> AS IS",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                    "following conditions are met: <<beginOptional>>1. <<endOptional>>Redistributions of source code must retain the "
                    "above copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2. <<endOptional>>"
                    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                    "following disclaimer in the documentation and/or other materials provided with the distribution. "
                    "<<beginOptional>>3. <<endOptional>>Neither the name of <<var>> nor the names of its contributors may be used to "
                    "endorse or promote products derived from this software without specific prior written permission.",
    "CC-BY-4.0": "Licensed under <<beginOptional>>a Creative Commons Attribution<<endOptional>> CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under <<beginOptional>>a Creative Commons Attribution NonCommercial<<endOptional>> CC BY-NC 4.0",
    "GPL-2.0": "licensed under the GNU General Public License<<beginOptional>> as published by the Free Software "
               "Foundation<<endOptional>>, <<beginOptional>>either <<endOptional>>version 2",
    "GPL-3.0": "licensed under the GNU General Public License<<beginOptional>> as published by the Free Software "
               "Foundation<<endOptional>>, <<beginOptional>>either <<endOptional>>version 3",
    "ISC": "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose "
           "with or without fee is hereby granted, provided that the above copyright notice and this permission notice "
           "appear in all copies.",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License<<beginOptional>> as published by the Free Software "
                "Foundation<<endOptional>>, <<beginOptional>>either <<endOptional>>version 2.1",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License<<beginOptional>> as published by the Free Software "
                "Foundation<<endOptional>>, <<beginOptional>>either <<endOptional>>version 3",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
           "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
           "conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next "
           "paragraph) <<endOptional>>shall be included in all copies or substantial portions of the Software.",
    "MIT-notice": "<<beginOptional>>This <<var;words=2>> is <<endOptional>>released under the <<beginOptional>>terms of "
                  "the <<endOptional>>MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def words_of(text: bytes | None) -> list[bytes]:
    return WORD.findall((text or b"").lower())


@dataclass(frozen=True)
class Automaton:
    """``steps[s]`` lists ``(word or pattern or None, next state)``; a ``None`` step reads nothing.  The last state accepts."""

    steps: tuple[tuple[tuple[bytes | re.Pattern | None, int], ...], ...]
    required: frozenset[bytes]

    @classmethod
    def compile(cls, template: str) -> Automaton:
        steps: list[list] = [[]]
        opened: list[int] = []
        required: set[bytes] = set()

        def step(on) -> None:
            steps[-1].append((on, len(steps)))
            steps.append([])

        for k, part in enumerate(MARKUP.split(template)):
            if k % 2 == 0:
                for word in words_of(part.encode()):
                    step(word)
                    if not opened:
                        required.add(word)
            elif part == "beginOptional":
                opened.append(len(steps) - 1)
            elif part == "endOptional":
                steps[opened.pop()].append((None, len(steps) - 1))
            elif part.startswith("var"):
                most = re.search(r";words=(\d+)", part)
                match = re.search(r';match="(.*?)"', part)
                starts = []
                for _ in range(int(most[1]) if most else 12):
                    starts.append(len(steps) - 1)
                    step(re.compile((match[1] if match else ".*").encode(), re.S))
                for start in starts:
                    steps[start].append((None, len(steps) - 1))
            else:
                raise ValueError(f"unknown markup: {part}")
        if opened or not required:
            raise ValueError("a template needs mandatory wording and closed optional regions")
        return cls(tuple(map(tuple, steps)), frozenset(required))

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for on, to in self.steps[todo.pop()]:
                if on is None and to not in states:
                    states.add(to)
                    todo.append(to)
        return states

    def first_words(self) -> frozenset[bytes] | None:
        """The words a match can begin with; ``None`` if any word can."""
        on = {on for s in self._reach({0}) for on, _ in self.steps[s] if on is not None}
        return frozenset(on) if all(isinstance(x, bytes) for x in on) else None

    def longest(self, words: list[bytes], at: int) -> int | None:
        """End (exclusive) of the longest match that starts at word ``at``."""
        end, states = None, self._reach({0})
        while states:
            if len(self.steps) - 1 in states:
                end = at
            if at == len(words):
                break
            word, at = words[at], at + 1
            states = self._reach({to for s in states for on, to in self.steps[s] if on is not None and (
                on == word if isinstance(on, bytes) else on.fullmatch(word))})
        return end


def find_licenses(words: list[bytes], phrases: Mapping[str, tuple], automata: Mapping[str, tuple]) -> list[dict]:
    """Every place where a phrase stands, and every template match that no earlier match of it overlaps."""
    found, known = [], set(words)
    for label, phrase in phrases.items():
        if known.issuperset(phrase[1]):
            own, size = phrase[1], len(phrase[1])
            found += [{"label": phrase[0], "phrase": True, "first": i, "last": i + size - 1}
                      for i, word in enumerate(words) if word == own[0] and words[i:i + size] == own]
    for label, (automaton, starts) in automata.items():
        if known.issuperset(automaton.required):
            free = 0
            for i, word in enumerate(words):
                if i >= free and (starts is None or word in starts) and (end := automaton.longest(words, i)):
                    found.append({"label": label, "phrase": False, "first": i, "last": end - 1})
                    free = end
    return found


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Return ``doc_id, n_words, matches`` for every row of ``docs(doc_id, text)``.

    ``matches`` is an array of ``label, phrase, first, last``: the label, whether a
    short phrase gave it, and its first and last word, counted from 0.  A null or
    empty text has no words and no matches.  Repeated rows repeat.
    """
    literal = {phrase: (label, words_of(phrase.encode())) for phrase, label in phrases.items()}
    automata = {label: (a := Automaton.compile(template), a.first_words()) for label, template in templates.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, matches = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                sizes.append(len(words))
                matches.append(find_licenses(words, literal, automata))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(matches, pa.list_(MATCH))], ["doc_id", "n_words", "matches"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_words long, matches array<struct<label:string,phrase:boolean,first:long,last:long>>")


def license_summary(docs: DataFrame) -> DataFrame:
    """One row per document: phrase places, labels, and the share of its words that licence wording covers.

    ``n_base, first_word, last_word, base_labels`` count phrases only; ``labels``
    and ``score`` take templates in too.  ``score`` is 0 for a text without words.
    """
    base = F.filter("matches", lambda m: m.phrase)
    covered = F.size(F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["first"], m["last"])))))
    join = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m.label))), ",")
    starts = F.transform(base, lambda m: m["first"])
    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), join(base).alias("base_labels"), join(F.col("matches")).alias("labels"),
        F.when(F.col("n_words") > 0, covered / F.col("n_words")).otherwise(F.lit(0.0)).alias("score"))
