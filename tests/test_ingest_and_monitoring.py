"""Retry policy, record conformance, freshness boundaries and lineage.

Request attempts, bodies and records below are made up for the tests,
including deliberately malformed ones.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tollgate.operators import monitoring as mon
from tollgate.plans import ingest, monitoring
from tollgate.schemas import API_PAGES_SCHEMA
from tollgate.sources import api_log as api

D = dt.date(2026, 1, 1)
T = dt.datetime(2026, 1, 1, 0, 2)


def body(records, total_pages=3, total_records=10):
    return json.dumps({"data": records, "meta": {"page": 1, "limit": 100, "total_pages": total_pages,
                                                 "total_records": total_records}})


GOOD = {"transaction_id": "TX-000000000001", "user_id": 7, "product_category": "Home", "amount": 12.5,
        "currency": "USD", "transaction_date": "2026-01-01T10:00:00Z", "status": "COMPLETED"}


def attempts_df(spark, rows):
    full = [(i, D, 0, page, 100, attempt, T + dt.timedelta(seconds=i), status, 10, text)
            for i, (page, attempt, status, text) in enumerate(rows)]
    return spark.createDataFrame(full, API_PAGES_SCHEMA)


@pytest.fixture(scope="module")
def log(spark):
    return attempts_df(spark, [
        (1, 1, 200, body([GOOD, None, "x", 3])),                 # ok at once; three non-objects
        (2, 1, 429, '{"error": "Rate limit exceeded"}'),
        (2, 2, 200, body([GOOD])),                              # ok on the second attempt
        (2, 3, 200, body([GOOD, GOOD])),                        # ignored: after the used attempt
        (3, 1, 401, '{"error": "unauthorized"}'),               # ends the page
        (3, 2, 200, body([GOOD])),                              # never counts
        (4, 1, 200, '{"data": [1, 2'),                          # truncated body
        (4, 2, None, None),                                     # timeout
        (4, 3, 200, '{"meta": {"total_pages": 3}}'),            # usable, but no data
        (5, 1, 500, "<html>oops</html>"), (5, 2, 500, None), (5, 3, 503, None), (5, 4, 500, None),
        (5, 5, 500, None), (5, 6, 200, body([GOOD])),           # a sixth attempt is not taken
    ])


def outcomes(log):
    return {r["page"]: r for r in api.page_outcomes(api.resolve_attempts(log)).collect()}


def test_page_outcomes_follow_the_retry_policy(log):
    o = outcomes(log)
    assert (o[1]["ok"], o[1]["attempts"], o[1]["final_status"], o[1]["total_pages"]) == (True, 1, 200, 3)
    assert (o[2]["ok"], o[2]["attempts"], o[2]["used_request_id"]) == (True, 2, 2)
    assert (o[3]["ok"], o[3]["attempts"], o[3]["final_status"], o[3]["used_request_id"]) == (False, 1, 401, None)
    assert (o[4]["ok"], o[4]["attempts"], o[4]["final_status"]) == (True, 3, 200)
    assert (o[5]["ok"], o[5]["attempts"], o[5]["final_status"]) == (False, 5, 500)


def test_explode_keeps_repeats_and_flags_non_objects(log):
    rows = api.explode_pages(api.used_pages(api.resolve_attempts(log))).orderBy("page", "element_index").collect()
    assert [(r["page"], r["element_index"], r["is_object"]) for r in rows] == [
        (1, 0, True), (1, 1, False), (1, 2, False), (1, 3, False), (2, 0, True)]
    assert rows[0]["transaction_id"] == "TX-000000000001" and rows[1]["transaction_id"] is None


def conform(spark, records):
    log = attempts_df(spark, [(1, 1, 200, body(records))])
    out = api.conform_elements(api.explode_used_pages(api.used_pages(api.resolve_attempts(log))))
    return out.orderBy("element_index").collect()


def test_conform_rejects_alone_with_first_reason(spark):
    missing_two = {k: v for k, v in GOOD.items() if k not in ("currency", "user_id")}
    rows = conform(spark, [
        GOOD,
        dict(GOOD, currency=None, product_category=None),                  # explicit nulls pass
        missing_two,                                                       # first missing in record order
        dict(GOOD, user_id="42", amount="7.125"),                          # strings of numbers
        dict(GOOD, user_id="4x2"),
        dict(GOOD, user_id=9223372036854775808),                           # beyond 64 bits
        dict(GOOD, amount="1e3", transaction_date="2026-01-01 10:00:00.5+02:00"),
        dict(GOOD, amount=-0.005),
        dict(GOOD, amount=1e16),
        dict(GOOD, transaction_date="01/01/2026 10:00"),
        dict(GOOD, transaction_date="2026-02-30T10:00:00"),
        dict(GOOD, status=1),
        dict(GOOD, merchant_ref="M-1", notes="x" * 3000),                  # extra keys are ignored
        [GOOD],
    ])
    reasons = [r["reason"] for r in rows]
    assert reasons == [None, None, "missing:user_id", None, "bad:user_id", "bad:user_id", None, None,
                       "bad:amount", "bad:transaction_date", "bad:transaction_date", "bad:status", None,
                       "not_object"]
    assert rows[0]["transaction_date"] == dt.datetime(2026, 1, 1, 10) and rows[0]["amount"] == Decimal("12.50")
    assert rows[1]["currency"] is None and rows[1]["accepted"]
    assert (rows[3]["user_id"], rows[3]["amount"]) == (42, Decimal("7.13"))
    assert rows[6]["amount"] == Decimal("1000.00")
    assert rows[6]["transaction_date"] == dt.datetime(2026, 1, 1, 8, 0, 0, 500000)
    assert rows[7]["amount"] == Decimal("-0.01")


def test_ingest_totals_equal_session_sums(spark, sf001):
    totals = ingest.ingest_totals(spark, sf001).first()
    sessions = ingest.ingest_api_pages(spark, sf001).agg(
        F.sum("pages_processed"), F.sum("records_inserted"), F.sum("errors")).first()
    assert (totals["pages_processed"], totals["records_inserted"], totals["errors"]) == tuple(sessions)
    assert totals["errors"] == totals["failed_pages"] + totals["rejected_records"]


def test_failure_summary_counts(spark, log):
    r = api.resolve_attempts(log)
    row = api.failure_summary(r, api.page_outcomes(r)).first()
    assert (row["pages"], row["failed_pages"], row["attempts"]) == (5, 2, 15)
    assert (row["rate_limited"], row["server_errors"], row["timeouts"], row["auth_errors"]) == (1, 5, 1, 1)
    assert row["bad_bodies"] == 1 and row["total_elapsed_ms"] == 150


def test_freshness_boundaries(spark, sf001):
    got = {r["offset_seconds"]: (r["lag_hours"], r["status"]) for r in monitoring.freshness_status(spark, sf001).collect()}
    assert got == {-3600: (-1.0, "FRESH"), 0: (0.0, "FRESH"), 5400: (1.5, "FRESH"), 7200: (2.0, "STALE"),
                   21600: (6.0, "MISSING"), 86400: (24.0, "MISSING"), 86401: (None, "MISSING")}


def test_lineage_graph_resolves_and_is_complete(spark, sf001):
    log = monitoring.record_lineage(spark, sf001)
    runs = spark.read.parquet(f"{sf001}/dag_runs.parquet").count()
    assert log.count() == 13 * runs
    one = log.filter(F.col("dag_execution_id") == log.first()["dag_execution_id"])
    nodes = {r["node_id"] for r in one.filter("lineage_type = 'node'").collect()}
    edges = [(r["source_id"], r["target_id"]) for r in one.filter("lineage_type = 'edge'").collect()]
    assert len(nodes) == 7 and len(edges) == 6
    assert all(a in nodes and b in nodes for a, b in edges)
    assert ("intermediate.int_transactions_enriched", "analytics.dim_users") in edges
    assert "API Transacciones" in nodes


def test_freshness_log_uses_each_runs_own_check_time(spark, sf001):
    rows = monitoring.monitor_freshness_runs(spark, sf001).collect()
    assert rows and all(r["threshold_minutes"] == 120 for r in rows)
    for r in rows:
        if r["actual_arrival_time"] is None:
            assert r["status"] == "MISSING" and r["freshness_lag"] is None


def test_status_column_edges(spark):
    df = spark.createDataFrame([(x,) for x in (None, -5.0, 0.0, 1.999, 2.0, 5.999, 6.0)], "lag double")
    got = [r[0] for r in df.select(mon.freshness_status_column(F.col("lag"))).collect()]
    assert got == ["MISSING", "FRESH", "FRESH", "FRESH", "STALE", "STALE", "MISSING"]


def test_quarantine_report_counts_every_rejected_element(spark, sf001):
    report = ingest.quarantine_report(spark, sf001)
    conformed = ingest.conform_records(spark, sf001)
    rejected = conformed.filter(~F.col("accepted"))
    assert report.agg(F.sum("rejected")).first()[0] == rejected.count()
    by_reason = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    got = {r["reason"]: r["n"] for r in report.groupBy("reason").agg(F.sum("rejected").alias("n")).collect()}
    assert got == by_reason
    assert report.filter(F.col("example").isNull()).count() == 0


def test_validation_trend_summarises_per_batch_outcomes(spark, sf001):
    from tollgate.plans import quality as qjobs

    trend = {(r["suite_name"], r["check_no"]): r for r in qjobs.validation_trend(spark, sf001).collect()}
    per_batch = qjobs.evaluate_suite(spark, sf001, qjobs.WARNING_SUITE).collect()
    batches = {r["batch_date"] for r in per_batch}
    for check_no in {r["check_no"] for r in per_batch}:
        failed = sorted(r["batch_date"] for r in per_batch if r["check_no"] == check_no and not r["success"])
        row = trend[(qjobs.WARNING_SUITE, check_no)]
        assert row["batches"] == len(batches) and row["failed_batches"] == len(failed)
        assert row["first_failed"] == (failed[0] if failed else None)
