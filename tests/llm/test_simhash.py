"""SimHash groups against all-pairs comparison."""

from __future__ import annotations

import random

import pytest
import xxhash

from tests.llm.rows import documents, sentence
from tollgate.llm.components import connected_components
from tollgate.llm.simhash import drop_near_copies, fingerprint, near_duplicate_groups, similar_fingerprints


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        {i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "A b C", "É x\u00a0y z\x0bq", sentence(1, 40), sentence(2, 20_000)])
def test_fingerprint(text):
    assert fingerprint(None if text is None else text.encode(), 3) == plain_fingerprint(text)


def test_components_of_random_graphs(spark):
    pick = random.Random(3)
    edges = [(pick.randrange(200), pick.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 340)] + [(500, 500)]
    got = connected_components(spark.createDataFrame([*edges, (None, 4)], "x long, y long")).collect()
    assert {r.node: r.component for r in got} == components({n for e in edges for n in e}, edges)
    assert len(got) == len({r.node for r in got})


@pytest.mark.parametrize("bucket_rows", [2, 1000])
def test_links_join_exactly_the_near_fingerprints(spark, bucket_rows):
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:25]:  # clusters around common centres
        prints |= {p ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for _ in range(6)}
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    got = similar_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), 2, bucket_rows=bucket_rows).collect()
    got = {(min(r.a, r.b), max(r.a, r.b)) for r in got}
    assert got <= set(near)
    assert components(signed, got) == components(signed, near)


def test_groups_of_odd_rows(spark):
    texts = [(7, sentence(1, 300)), (3, sentence(1, 300)), (9, sentence(2, 50)), (4, None), (5, ""), (5, ""), (None, "  ")]
    got = {(r.doc_id, r.component_id) for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == {(7, 3), (3, 3), (9, 9), (4, 4), (5, 4), (None, 4)}
    kept = drop_near_copies(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 9]
    assert kept.columns == documents(spark, texts).columns
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_missing_and_repeated_ids_lose_and_keep_no_other_row(spark):
    copied, pair, again = sentence(11, 200), sentence(12, 200), sentence(13, 200)
    texts = [(1, copied), (None, copied), (None, sentence(14, 200)), (None, pair), (None, pair), (2, again), (2, again), (2, sentence(15, 200))]
    kept = sorted((r.text, r.doc_id) for r in drop_near_copies(documents(spark, texts)).collect())
    assert kept == sorted([(copied, 1), (sentence(14, 200), None), (pair, None), (again, 2), (sentence(15, 200), 2)])
