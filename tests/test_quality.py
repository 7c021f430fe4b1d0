"""Check kinds, suites and the audit gate on small batches built in the tests.

All transactions below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tollgate.operators import quality as q
from tollgate.plans import quality as jobs
from tollgate.schemas import STAGED_SCHEMA

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
T0 = dt.datetime(2026, 1, 1, 0, 5)


def row(tid, user, amount, status="COMPLETED", currency="USD", category="Home", batch=D1, seq=0, tdate=None):
    return (tid, user, category, None if amount is None else Decimal(str(amount)), currency,
            tdate or dt.datetime(2025, 12, 31, 12), status, T0, seq, batch)


@pytest.fixture(scope="module")
def batches(spark):
    rows = [
        # D1: clean except a repeated id and a lower-case currency
        row("TX-000000000001", 1, 10.5, seq=1), row("TX-000000000001", 1, 10.5, seq=1),
        row("TX-000000000002", 2, 0.01, currency="usd", seq=2), row("TX-000000000003", 3, 1000000, seq=3),
        # D2: a null user blocks
        row("TX-000000000004", None, 5, batch=D2, seq=4), row("TX-000000000005", 5, 5, batch=D2, seq=5),
        # D3: malformed id fails the critical pattern; a null amount for the warning suite
        row("tx-000000000006", 6, None, batch=D3, seq=6), row("TX-000000000007", 7, 7, batch=D3, seq=7),
    ]
    return spark.createDataFrame(rows, STAGED_SCHEMA)


CRITICAL = q.Suite("critical", (
    q.Expectation(1, "row_count_between", {"min": 1}, "Batch is not empty", "critical"),
    q.Expectation(2, "not_null", {"column": "transaction_id"}),
    q.Expectation(3, "not_null", {"column": "user_id"}),
    q.Expectation(4, "matches", {"column": "transaction_id", "regex": "^TX-[0-9]{12}$"}),
))
WARNING = q.Suite("warning", (
    q.Expectation(1, "not_null", {"column": "amount"}, None, "warning"),
    q.Expectation(2, "in_set", {"column": "currency", "values": ["USD", "EUR"], "ignored": 1}),
    q.Expectation(3, "unique", {"columns": ["transaction_id"]}),
    q.Expectation(4, "expect_something_unknown", {"column": "amount"}),
    q.Expectation(5, "not_null", {"column": "merchant_id"}),
    q.Expectation(6, "between", {"column": "amount", "min": Decimal("0.01"), "max": 1000000}),
))


def by_date(df):
    return {r["batch_date"]: r for r in df.collect()}


def test_gate_order_and_reasons(batches):
    audit = by_date(q.audit_table(batches, CRITICAL, WARNING))
    assert audit[D1]["passed"] and audit[D1]["reason"] is None
    assert audit[D2]["reason"] == "null_user_id" and audit[D2]["crit_success"] is None
    assert audit[D3]["reason"] == "critical_suite" and audit[D3]["crit_failed_count"] == 1
    assert audit[D2]["warn_success"] is None and audit[D3]["warn_success"] is None


def test_warning_suite_failures_stay_alone(batches):
    audit = by_date(q.audit_table(batches, CRITICAL, WARNING))[D1]
    assert audit["warn_total_expectations"] == 6
    # in_set (usd), unique (repeated id), unknown kind, missing column fail; not_null and between pass
    assert audit["warn_failed_count"] == 4
    messages = audit["warn_failed_expectations"]
    assert len(messages) == 4
    assert messages[2] == "expect_something_unknown (error)"
    assert audit["combined_total"] == 10 and audit["combined_failed"] == 4
    assert audit["combined_rate"] == pytest.approx(60.0)


def test_evaluate_reports_unexpected_counts_and_null_for_broken_checks(batches):
    rows = {(r["batch_date"], r["check_no"]): r for r in q.evaluate_suite(batches, WARNING).collect()}
    assert rows[(D1, 2)]["unexpected_count"] == 1
    assert rows[(D1, 3)]["unexpected_count"] == 2
    assert rows[(D1, 4)]["unexpected_count"] is None and not rows[(D1, 4)]["success"]
    assert rows[(D1, 5)]["unexpected_count"] is None and not rows[(D1, 5)]["success"]
    assert rows[(D3, 1)]["unexpected_count"] == 1


def test_mostly_lets_a_share_of_rows_fail(batches):
    lenient = q.Suite("s", (q.Expectation(1, "in_set", {"column": "currency", "values": ["USD"], "mostly": 0.75}),))
    strict = q.Suite("s", (q.Expectation(1, "in_set", {"column": "currency", "values": ["USD"], "mostly": 0.8}),))
    assert by_date(q.evaluate_suite(batches, lenient))[D1]["success"]
    assert not by_date(q.evaluate_suite(batches, strict))[D1]["success"]


def test_missing_and_empty_suites(batches):
    missing = q.Suite("nowhere", (), found=False)
    audit = by_date(q.audit_table(batches, missing, WARNING))
    assert audit[D1]["reason"] == "critical_suite" and audit[D1]["crit_total_expectations"] == 0
    passing = by_date(q.audit_table(batches, CRITICAL, missing))[D1]
    assert passing["passed"] and passing["warn_success"] is False
    assert passing["combined_total"] == 4 and passing["combined_rate"] == pytest.approx(100.0)
    empty = by_date(q.summarize_suite(batches, q.Suite("empty", ())))[D1]
    assert empty["success"] and empty["success_rate"] == 0.0 and empty["failed_expectations"] == []


def test_empty_batch_fails_every_suite_with_one_message(batches):
    none = batches.filter(F.lit(False))
    summary = q.summarize_suite(none, CRITICAL, by=()).first()
    assert not summary["success"]
    assert (summary["total_expectations"], summary["failed_count"], summary["passed_count"]) == (4, 4, 0)
    assert summary["failed_expectations"] == ["no data"]
    verdict = q.audit_table(none, CRITICAL, WARNING, by=()).first()
    assert verdict["reason"] == "critical_suite"


def test_strict_suite_blocks_repeated_ids(batches):
    strict = q.Suite("strict", CRITICAL.expectations + (q.Expectation(5, "unique", {"columns": ["transaction_id"]}),))
    audit = by_date(q.audit_table(batches, strict, WARNING))
    assert audit[D1]["reason"] == "critical_suite"
    assert audit[D1]["crit_total_expectations"] == 5 and audit[D1]["crit_failed_count"] == 1
    assert audit[D1]["crit_success_rate"] == pytest.approx(80.0)


def test_validation_log_rows_for_each_outcome(batches):
    log = by_date(q.validation_log_rows(q.audit_table(batches, CRITICAL, WARNING), "critical"))
    assert log[D1]["expectation_suite_name"] == "COMBINED_SUITES" and not log[D1]["blocking_triggered"]
    assert log[D2]["expectation_suite_name"] == "null_keys"
    assert (log[D2]["total_records"], log[D2]["failed_records"], log[D2]["success_rate"]) == (2, 1, 50.0)
    assert len(log[D2]["critical_failures"]) == 1 and log[D2]["blocking_triggered"]
    assert log[D3]["expectation_suite_name"] == "critical" and log[D3]["failed_records"] == 1


def test_stat_and_row_count_checks(batches):
    suite = q.Suite("s", (
        q.Expectation(1, "stat_between", {"column": "amount", "stat": "count_distinct", "min": 3}),
        q.Expectation(2, "stat_between", {"column": "amount", "stat": "max", "max": 999999}),
        q.Expectation(3, "row_count_between", {"min": 1, "max": 3}),
        q.Expectation(4, "stat_between", {"column": "amount", "stat": "median", "min": 0}),
        q.Expectation(5, "has_column", {"column": "amount", "type": "decimal(18,2)"}),
        q.Expectation(6, "has_column", {"column": "amount", "type": "double"}),
    ))
    rows = {(r["batch_date"], r["check_no"]): r for r in q.evaluate_suite(batches, suite).collect()}
    assert rows[(D1, 1)]["success"] and rows[(D1, 1)]["stat_value"] == 3.0
    assert not rows[(D1, 2)]["success"]
    assert not rows[(D1, 3)]["success"] and rows[(D2, 3)]["success"]
    assert not rows[(D1, 4)]["success"] and rows[(D1, 4)]["unexpected_count"] is None
    assert rows[(D1, 5)]["success"] and not rows[(D1, 6)]["success"]


def test_suite_config_validation_reads_the_table(spark, sf001):
    rows = {(r["suite_name"], r["check_no"]): r for r in jobs.suite_config_validation(spark, sf001).collect()}
    assert rows[("transactions_warning_suite", 6)]["ignored_args"] == ["result_format"]
    assert not rows[("transactions_warning_suite", 13)]["known"]
    assert rows[("transactions_warning_suite", 12)]["unknown_columns"] == ["merchant_id"]
    assert rows[("transactions_critical_suite", 1)]["missing_args"] == []
    assert all(r["suite_name"] != "transactions_empty_suite" for r in rows.values())


def test_audit_does_not_depend_on_partitioning(spark, sf001):
    a = jobs.audit_gate(spark, sf001).orderBy("batch_date").collect()
    loaded = jobs.suites(spark, sf001)
    shuffled = jobs.staged(spark, sf001).repartition(13, "ingest_seq")
    b = q.audit_table(shuffled, q.get_suite(loaded, jobs.CRITICAL_SUITE), q.get_suite(loaded, jobs.WARNING_SUITE))
    b = b.select("batch_date", "passed", "reason", F.col("crit_success").alias("critical_success"),
                 F.col("warn_success").alias("warning_success")).orderBy("batch_date").collect()
    assert a == b


def test_checks_on_unsuitable_columns_fail_alone(batches):
    suite = q.Suite("s", (
        q.Expectation(1, "between", {"column": "currency", "min": 1}),
        q.Expectation(2, "in_set", {"column": "amount", "values": ["10"]}),
        q.Expectation(3, "matches", {"column": "amount", "regex": "^1"}),
        q.Expectation(4, "stat_between", {"column": "status", "stat": "avg", "min": 1}),
        q.Expectation(5, "pair_compare", {"left": "status", "op": "<", "right": "amount"}),
        q.Expectation(6, "not_null", {"column": "amount"}),
    ))
    rows = {r["check_no"]: r for r in q.evaluate_suite(batches, suite).filter(F.col("batch_date") == D1).collect()}
    assert [rows[i]["success"] for i in range(1, 6)] == [False] * 5
    assert all(rows[i]["unexpected_count"] is None for i in range(1, 6))
    assert rows[6]["success"] and rows[6]["unexpected_count"] == 0


def test_summaries_and_log_rows_agree_with_per_check_results(spark, sf001):
    per_check = jobs.evaluate_suite(spark, sf001).collect()
    summaries = {r["batch_date"]: r for r in jobs.summarize_suite(spark, sf001).collect()}
    for day, summary in summaries.items():
        checks = [r for r in per_check if r["batch_date"] == day]
        failed = sum(not r["success"] for r in checks)
        assert (summary["total_expectations"], summary["failed_count"]) == (len(checks), failed)
        assert summary["passed_count"] == len(checks) - failed
        assert len(summary["failed_expectations"]) == failed
        assert summary["success_rate"] == pytest.approx((len(checks) - failed) * 100 / len(checks))
    audits = {r["batch_date"]: r for r in jobs.audit_batches(spark, sf001).collect()}
    for r in jobs.validation_log(spark, sf001).collect():
        a = audits[r["batch_date"]]
        assert r["blocking_triggered"] == (not a["audit_passed"])
        if a["audit_passed"]:
            assert r["expectation_suite_name"] == "COMBINED_SUITES"
            assert r["failed_records"] == a["warning_failed"] == len(r["critical_failures"])
            assert r["success_rate"] == pytest.approx(a["success_rate"])
        elif a["blocked_reason"] == "critical_suite":
            assert r["expectation_suite_name"] == jobs.CRITICAL_SUITE
            assert r["failed_records"] == a["critical_failed"] == len(r["critical_failures"])
        else:
            assert r["expectation_suite_name"] == "null_keys" and r["total_records"] == 2
