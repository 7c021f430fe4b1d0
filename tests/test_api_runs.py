"""API days run in one go against the same days run one by one."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tollgate.plans import ingest
from tollgate.plans import pipeline as pl
from tollgate.plans.api_runs import run_api_days
from tollgate.plans.config import configured_suites, masking_ruleset
from tollgate.schemas import API_PAGES_SCHEMA, RECORD_FIELDS, STAGED_COLUMNS
from tollgate.sources.api_log import number_records

DAYS = [dt.date(2026, 1, day) for day in (3, 1, 2, 5)]


def record(number, **changes):
    """A made-up API record."""
    values = (f"TX-{number:012}", 7 + number % 3, "home", "12.50", "USD", "2026-01-01T10:00:00Z", "COMPLETED")
    return dict(zip(RECORD_FIELDS, values)) | changes


def attempt(request_id, day, shard, page, records, status=200):
    body = json.dumps({"data": records, "meta": {"total_pages": 2**40, "total_records": 10}}) if status == 200 else None
    return (request_id, day, shard, page, 100, 1, dt.datetime.combine(day, dt.time(1)), status, 5, body)


def request_log(spark):
    """Made-up days: one good, one that repeats and corrects records, one blocked by a bad id, one without any record."""
    third, first, second, fifth = DAYS
    rows = [
        attempt(1, first, 1, 2, [record(9), record(3), "no record"]), attempt(2, first, 1, 1, [record(5), record(1, status="PENDING")]),
        attempt(3, first, 0, 1, [record(5, amount="99.00"), record(6, user_id="x"), record(7)]),
        attempt(4, second, 0, 1, [record(1), record(3, amount="1.00"), record(20), record(20)]),
        attempt(5, third, 0, 1, [record(30), record(31, transaction_id="bad")]), attempt(6, fifth, 0, 1, None, status=401),
    ]
    return spark.createDataFrame(rows, API_PAGES_SCHEMA)


def deployment(spark, folder):
    return pl.WapTables.under(spark, str(folder))


def test_all_days_at_once_equal_day_by_day(spark, sf0001, tmp_path):
    config = (*configured_suites(spark, sf0001), masking_ruleset(spark, sf0001))
    log, tables, daily = request_log(spark), deployment(spark, tmp_path / "all"), deployment(spark, tmp_path / "daily")
    got = {r.batch_date: r for r in run_api_days(spark, log, tables, *config).collect()}
    assert [(got[d].pages_processed, got[d].records_inserted, got[d].errors) for d in sorted(DAYS)] == [(3, 6, 2), (1, 4, 0), (1, 2, 0), (1, 0, 1)]

    conformed = ingest.loaded_rows(spark, tables.fetched)
    staged = number_records(conformed).select(*STAGED_COLUMNS)
    for day in sorted(DAYS):
        one = pl.run_daily(spark, staged.filter(F.col("batch_date") == F.lit(day)), day, daily, *config, dt.datetime.combine(day, dt.time(1))).first()
        for name in ("audit_passed", "blocked_reason", "records_published", "records_filtered", "duplicate_records", "approval_rate"):
            assert got[day][name] == one[name], (day, name)
    rows = lambda t: sorted(map(tuple, t.published.read(spark).collect()))
    assert rows(tables) == rows(daily) and len(rows(tables)) == 6
    log_rows = lambda t: sorted(map(str, spark.read.parquet(t.validation_log).collect()))
    assert log_rows(tables) == log_rows(daily)
    for name in tables.models:
        assert sorted(map(str, spark.read.parquet(tables.models[name]).collect())) == sorted(map(str, spark.read.parquet(daily.models[name]).collect()))

    again = run_api_days(spark, log, tables, *config).collect()
    assert sum(r.records_published for r in again) == 0 and rows(tables) == rows(daily)


def test_records_are_numbered_without_gaps(spark, sf0001, tmp_path):
    ingest.load_sessions(ingest.attempts(spark, sf0001), f"{tmp_path}/fetched", f"{tmp_path}/refused")
    records = number_records(ingest.loaded_rows(spark, f"{tmp_path}/fetched")).collect()
    order = sorted(records, key=lambda r: (r.batch_date, r.shard, r.page, r.element_index))
    assert [r.ingest_seq for r in order] == list(range(1, len(records) + 1)) and records


def test_a_reload_replaces_its_sessions(spark, tmp_path):
    log, staging, refused = request_log(spark), f"{tmp_path}/fetched", f"{tmp_path}/refused"
    ingest.load_sessions(log, staging, refused)
    counts = lambda: {(r.batch_date.day, r.shard): r["count"] for r in ingest.loaded_rows(spark, staging).groupBy("batch_date", "shard").count().collect()}
    assert counts() == {(1, 0): 2, (1, 1): 4, (2, 0): 4, (3, 0): 2} and ingest.loaded_rows(spark, refused).count() == 2
    # the same session again, now refused at the login
    failed = log.filter("request_id = 3").withColumns({"http_status": F.lit(401), "body": F.lit(None).cast("string")})
    ingest.load_sessions(failed, staging, refused)
    assert counts() == {(1, 1): 4, (2, 0): 4, (3, 0): 2} and ingest.loaded_rows(spark, refused).count() == 1


def test_many_sessions_of_a_day_share_its_files(spark, tmp_path):
    log = spark.createDataFrame([attempt(i, DAYS[i % 2], i, 1, [{}, {}]) for i in range(200)], API_PAGES_SCHEMA)
    staging, refused = tmp_path / "fetched", tmp_path / "refused"
    for loaded in (log, log.filter("shard < 10")):
        ingest.load_sessions(loaded, str(staging), str(refused))
        assert ingest.loaded_rows(spark, str(refused)).groupBy("batch_date", "shard").count().filter("count = 2").count() == 200
        assert len(list(staging.rglob("*.parquet"))) == 2 == len(list(refused.rglob("*.parquet")))


def test_page_counts_beyond_an_integer(spark, tmp_path):
    request_log(spark).write.parquet(f"{tmp_path}/api_pages.parquet")
    rows = ingest.ingest_completeness(spark, str(tmp_path)).collect()
    assert {r.declared_pages for r in rows} == {None} and {r.declared_records for r in rows} == {10, None}


def test_field_types(spark, tmp_path):
    values = {"text": "12.50", "Text": 12.5, "whole": 3, "big": 1e300, "yes": True, "none": None, "list": [{"inner": 1}], "object": {"inner": 1}, "amount": 2}
    day = DAYS[0]
    spark.createDataFrame([attempt(1, day, 0, 1, [values, {"whole": "3"}, {"whole": 4}, ["whole"], None])], API_PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/api_pages.parquet")
    got = {(r.field, r.json_type): (r.mapped, r.records) for r in ingest.source_schema_drift(spark, str(tmp_path)).collect()}
    assert got == {("text", "string"): (False, 1), ("Text", "number"): (False, 1), ("whole", "number"): (False, 2), ("whole", "string"): (False, 1),
                   ("big", "number"): (False, 1), ("yes", "boolean"): (False, 1), ("none", "null"): (False, 1), ("list", "array"): (False, 1),
                   ("object", "object"): (False, 1), ("amount", "number"): (True, 1)}
