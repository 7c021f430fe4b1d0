"""Laws of later changes to the published table: done twice they change nothing, and nothing erased returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import MASKING
from tollgate.operators import quality as q
from tollgate.plans import corrections, runs
from tollgate.plans import pipeline as pl
from tollgate.plans.config import configured_suites, masking_ruleset
from tollgate.schemas import PUBLISHED_SCHEMA, STAGED_SCHEMA
from tollgate.sources.tables import AppendOnlyTable, BucketedTable, JdbcTable, append_rows, scan_table, stage_batch, staged


def contents(spark, table):
    return sorted(map(str, table.read(spark).collect()))


def staged_rows(spark, rows):
    """Made-up staged rows from ``(day, sequence, id, user, amount, status)``."""
    days = [dt.datetime(2026, 1, day) for day, *_ in rows]
    return spark.createDataFrame([(i, user, "home", amount, "USD", day, status, day, seq, day.date()) for day, (_, seq, i, user, amount, status)
                                  in zip(days, rows)], STAGED_SCHEMA.fieldNames()).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGED_SCHEMA.fields])


def test_second_recovery_publishes_nothing(spark, sf0001, tmp_path):
    tables = pl.WapTables.under(spark, str(tmp_path))
    first = corrections.recover_blocked_batches(spark, sf0001, tables).collect()
    before = contents(spark, tables.published)
    config = (*configured_suites(spark, sf0001), masking_ruleset(spark, sf0001))
    verdicts = q.audit_table(staged(spark, sf0001), *config[:2])
    again = corrections.recover_blocked(spark, staged(spark, sf0001), verdicts, tables, *config).collect()
    assert sum(r.records_published for r in first) > 0 == sum(r.records_published for r in again)
    assert contents(spark, tables.published) == before
    set_aside = spark.read.parquet(tables.set_aside)
    assert set_aside.filter("reason is null").count() == 0 and set_aside.count() == 2 * sum(r.removed_rows for r in first)


def test_rows_named_by_every_check_kind(spark):
    rows = staged_rows(spark, [(1, 1, "a", 1, 5, "COMPLETED"), (1, 2, "a", 1, 50, "COMPLETED"), (1, 3, "b", 1, -1, "ODD"), (2, 4, "a", 1, 7, "COMPLETED")])
    check = lambda number, kind, **kwargs: q.Expectation(number, kind, kwargs)
    suite = q.Suite("made up", (
        check(1, "has_column", column="missing"), check(2, "between", column="amount", min=0), check(3, "unique", columns=["transaction_id"]),
        check(4, "in_set", column="status", values=["COMPLETED"], mostly=0.5), check(5, "no such check")))
    got = {r.ingest_seq: r.broken_check for r in q.name_broken_checks(rows, suite).collect()}
    assert got == {1: "3: unique", 2: "3: unique", 3: "2: between", 4: None}


def test_erasing_twice_and_one_by_one(spark, sf0001, tmp_path):
    together, single = (AppendOnlyTable.create(spark, f"{tmp_path}/{name}", PUBLISHED_SCHEMA, (runs._seed_path(sf0001),)) for name in "ab")
    users = [1000, 1003, -5]
    once = corrections.erase(spark, together, users)
    expected = contents(spark, once)
    assert 0 < len(expected) == once.read(spark).filter(~F.col("user_id").isin(users)).count()
    assert contents(spark, corrections.erase(spark, once, users)) == expected
    for user in users:
        single = corrections.erase(spark, single, [user])
    assert contents(spark, single) == expected
    # a later run opens the table where the erasure left it, whatever files it started from
    reopened = AppendOnlyTable.open(spark, f"{tmp_path}/b", PUBLISHED_SCHEMA, (runs._seed_path(sf0001),))
    assert contents(spark, reopened) == expected
    assert reopened.keys(spark).count() == len(spark.read.parquet(runs._seed_path(sf0001)).select("transaction_id").collect())
    assert spark.read.parquet(f"{tmp_path}/b").count() == 0


def test_erased_ids_stay_out_even_under_another_user(spark, tmp_path):
    critical, warning = q.Suite("critical"), q.Suite("warning")
    batches = staged_rows(spark, [(1, 1, "a", 1, 5, "COMPLETED"), (1, 2, "b", 2, 5, "COMPLETED"), (2, 3, "a", 2, 9, "COMPLETED")])
    for number, table in enumerate((AppendOnlyTable.create(spark, f"{tmp_path}/plain", PUBLISHED_SCHEMA),
                                    BucketedTable.create(spark, "erasure_test", PUBLISHED_SCHEMA, buckets=4))):
        pl.replay_batches(spark, batches, table, critical, warning, MASKING)
        assert table.read(spark).count() == 2
        table = corrections.erase(spark, table, [1])
        pl.replay_batches(spark, batches, table, critical, warning, MASKING)
        assert [r.user_id for r in table.read(spark).collect()] == [2], number


def test_correcting_again_after_a_replay(spark, tmp_path):
    critical, warning = q.Suite("critical"), q.Suite("warning")
    batches = staged_rows(spark, [
        (1, 1, "a", 1, 5, "COMPLETED"), (1, 2, "b", 2, 5, "COMPLETED"), (1, 3, "c", 3, 5, "COMPLETED"), (2, 4, "a", 1, 9, "COMPLETED"),
        (2, 5, "b", 2, 5, "REFUNDED"), (2, 6, "a", 1, 8, "COMPLETED"), (3, 7, "b", 2, 6, "PENDING")])
    table = AppendOnlyTable.create(spark, f"{tmp_path}/table", PUBLISHED_SCHEMA)
    seen = []
    for _ in range(2):
        verdicts = pl.replay_batches(spark, batches, table, critical, warning, MASKING).verdicts
        table = table.replace(spark, corrections.corrected_rows(table.read(spark), batches, verdicts, MASKING))
        seen.append(contents(spark, table))
    assert sorted((r.user_id, int(r.amount), r.ingest_seq) for r in table.read(spark).collect()) == [(1, 8, 6), (3, 5, 3)]
    assert seen[0] == seen[1]


def test_catalog_and_database_targets(spark):
    rows = spark.range(3)
    stage_batch(rows, "named_target")
    stage_batch(rows.limit(1), "named_target")
    assert append_rows(rows, "named_target") == 3 and scan_table(spark, "named_target").count() == 4
    table = JdbcTable("jdbc:postgresql://host/db", "audit.raw_transactions", {"numPartitions": "8"})
    assert table.spark_options() == {"url": "jdbc:postgresql://host/db", "dbtable": "audit.raw_transactions", "numPartitions": "8"}
