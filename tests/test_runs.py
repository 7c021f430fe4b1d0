"""Invariants of the replay-based reports and the incremental models on the given tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from tollgate.plans import quality, runs


def test_reconciliation_balances(spark, sf001):
    rec = runs.batch_reconciliation(spark, sf001).collect()
    gate = {r["batch_date"]: r["passed"] for r in quality.audit_gate(spark, sf001).collect()}
    assert len(rec) == len(gate)
    for r in rec:
        assert r["blocked"] == (not gate[r["batch_date"]])
        assert r["eligible_ids"] <= r["eligible_rows"] <= r["staged_rows"]
        if r["blocked"]:
            assert r["published_rows"] == 0
        else:
            assert r["published_rows"] == r["eligible_ids"] - r["already_published"]
    replayed = runs.replay_daily_batches(spark, sf001).count()
    seed = spark.read.parquet(f"{sf001}/published_transactions.parquet").count()
    assert sum(r["published_rows"] for r in rec) == replayed - seed


def test_replay_writes_its_rows_once(spark, sf0001):
    table, replay = runs.replay(spark, sf0001)
    stored = table.read(spark)
    assert replay.assigned.inputFiles() and set(replay.assigned.inputFiles()) <= set(stored.inputFiles())
    before = spark.read.parquet(f"{sf0001}/published_transactions.parquet").count()
    assert replay.assigned.count() == stored.count() - before > 0
    assert replay.assigned.filter("batch_date is null or processed_at <> batch_date + interval 1 hour").count() == 0


def test_blocked_batches_publish_nothing(spark, sf001):
    rows = runs.blocked_batch_isolation(spark, sf001).collect()
    reasons = {r["batch_date"]: r["reason"] for r in quality.audit_gate(spark, sf001).filter(~F.col("passed")).collect()}
    assert {r["batch_date"]: r["reason"] for r in rows} == reasons
    assert all(r["published_from_batch"] == 0 for r in rows)
    assert runs.raw_id_leak_check(spark, sf001).count() == 0
    assert runs.published_keys_unique(spark, sf001).count() == 0
