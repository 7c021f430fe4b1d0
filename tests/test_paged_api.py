"""The parallel paged reader: page ranges, retries, skipped pages, no server involved.

The endpoint is a function made up for the test: it serves pages of invented
records, fails some pages every time and rate-limits others twice.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tollgate.sources.paged_api import PagedApiReader, RetryPolicy, fetch_page, paged_scan

TOTAL_PAGES = 23


def make_fetch(total_pages=TOTAL_PAGES):
    calls = {}

    def fetch(url, params, headers, timeout):
        page = params["page"]
        calls[page] = calls.get(page, 0) + 1
        if headers.get("X-API-Key") == "wrong":
            return 401, '{"error": "unauthorized"}'
        if page % 9 == 0:
            return 500, '{"error": "Internal server error"}'
        if page % 10 == 3 and calls[page] <= 2:
            return 429, '{"error": "Rate limit exceeded"}'
        data = [{"transaction_id": f"TX-{page:06d}{i:06d}", "amount": i} for i in range(params["limit"])]
        return 200, json.dumps({"data": data, "meta": {"page": page, "total_pages": total_pages}})

    return fetch


def test_fetch_page_retries_then_skips():
    policy = RetryPolicy(max_attempts=5, base_delay=0)
    fetch = make_fetch()
    assert fetch_page(fetch, "u", 3, 5, {}, policy)[:4] == (3, True, 3, 200)
    assert fetch_page(fetch, "u", 13, 5, {}, policy)[:4] == (13, True, 3, 200)
    assert fetch_page(fetch, "u", 9, 5, {}, policy)[:4] == (9, False, 5, 500)
    assert fetch_page(fetch, "u", 1, 5, {}, policy)[:4] == (1, True, 1, 200)


def test_unauthorized_fails_at_once():
    policy = RetryPolicy(max_attempts=5, base_delay=0)
    assert fetch_page(make_fetch(), "u", 1, 5, {"X-API-Key": "wrong"}, policy)[:4] == (1, False, 1, 401)


def test_scan_reads_every_page_in_parallel(spark, monkeypatch):
    pages = paged_scan(spark, "http://api.invalid/transactions", fetch=make_fetch(), page_size=4,
                       base_delay=0, pages_per_partition=5, max_partitions=4)
    assert pages.rdd.getNumPartitions() == 4  # capped by max_partitions
    rows = {r["page"]: r for r in pages.collect()}
    assert sorted(rows) == list(range(1, TOTAL_PAGES + 1))
    failed = sorted(p for p, r in rows.items() if not r["ok"])
    assert failed == [9, 18]
    assert rows[13]["attempts"] == 3 and rows[13]["ok"]
    assert {r["url"] for r in rows.values()} == {"http://api.invalid/transactions"}
    records = pages.filter("ok").select(F.explode(F.from_json("body", "struct<data: array<map<string,string>>>").data))
    assert records.count() == (TOTAL_PAGES - 2) * 4


def test_scan_reads_several_endpoints(spark):
    pages = paged_scan(spark, ["http://api.invalid/a", "http://api.invalid/b"], fetch=make_fetch(5),
                       base_delay=0, max_partitions=3)
    counts = {r["url"]: r["count"] for r in pages.groupBy("url").count().collect()}
    assert counts == {"http://api.invalid/a": 5, "http://api.invalid/b": 5}


def test_api_key_comes_from_the_named_environment_variable(monkeypatch):
    # The key below is made up for the test.
    monkeypatch.setenv("TEST_ONLY_API_KEY", "made-up-key")
    reader = PagedApiReader({"urls": '["http://api.invalid/t"]', "api_key_env": "TEST_ONLY_API_KEY"}, make_fetch(3))
    assert reader._headers()["X-API-Key"] == "made-up-key"
    assert "made-up-key" not in repr(reader.__dict__.get("urls"))
    policy = RetryPolicy(max_attempts=5, base_delay=0)
    monkeypatch.setenv("TEST_ONLY_API_KEY", "wrong")
    assert fetch_page(make_fetch(3), "u", 1, 5, reader._headers(), policy)[:4] == (1, False, 1, 401)
