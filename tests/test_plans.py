"""Physical plans: filters reach the Parquet scan, scans read only needed columns, no Python in batch jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.compare import MASKING
from tollgate.plans import ingest, models, monitoring, publishing, quality, runs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_eligibility_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(publishing.filter_publishable(spark, sf001))
    pushed = text.split("PushedFilters: ")[1].split("\n")[0]
    for f in ("IsNotNull(user_id)", "EqualTo(status,COMPLETED)", "GreaterThan(amount,0"):
        assert f in pushed


def test_published_table_is_read_by_key_only(spark, sf001):
    text = plan_text(publishing.new_rows(spark, sf001))
    assert "ReadSchema: struct<transaction_id:string>" in text


def test_single_batch_publish_prunes_other_days(spark, sf001):
    text = plan_text(publishing.publish_batch(spark, sf001))
    assert "EqualTo(batch_date," in text


def test_audit_scans_only_checked_columns(spark, sf001):
    text = plan_text(quality.audit_gate(spark, sf001))
    assert "ingest_seq" not in text.split("ReadSchema:")[1].split("\n")[0]


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [
    quality.audit_gate, quality.evaluate_suite, publishing.publish_metrics, publishing.new_rows,
    models.enrich_history, models.user_dimension, monitoring.late_arrival_report, ingest.conform_records,
    ingest.page_outcomes, runs.replay_daily_batches,
])
def test_batch_jobs_stay_in_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_bucketed_published_table_is_not_shuffled_by_the_diff(spark, sf001):
    import datetime as dt
    import uuid

    from pyspark.sql import functions as F

    from tollgate.operators import publish as pub
    from tollgate.schemas import PUBLISHED_SCHEMA
    from tollgate.sources.tables import BucketedTable, read_table
    from tollgate.workspace import materialize

    name = f"published_{uuid.uuid4().hex[:8]}"
    table = BucketedTable.create(spark, name, PUBLISHED_SCHEMA, buckets=8,
                                 initial=read_table(spark, sf001, "published_transactions"))
    batch = read_table(spark, sf001, "staged_transactions").filter(F.col("batch_date") == dt.date(2026, 1, 2))
    candidates = materialize(pub.publish_candidates(batch, F.lit(dt.datetime(2026, 1, 2, 1)), MASKING, by=()))
    diff = pub.new_rows(candidates, table.keys(spark), keys_partitioned=table.keys_partitioned)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(diff)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans = [block for block in text.split("\n\n") if "Scan parquet spark_catalog.default." + name in block]
    assert any("Bucketed: true" in block for block in scans)
    appended = table.append(diff.select(*PUBLISHED_SCHEMA.fieldNames()))
    assert table.read(spark).count() == 7000 + appended
    assert pub.new_rows(candidates, table.keys(spark), keys_partitioned=True).count() == 0


def test_replay_reads_a_bucketed_published_table_without_shuffling_it(spark, sf001):
    import uuid

    from tollgate.operators.quality import get_suite
    from tollgate.plans import pipeline as pl
    from tollgate.plans.config import suites
    from tollgate.schemas import PUBLISHED_SCHEMA
    from tollgate.sources.tables import BucketedTable, read_table, staged

    name = f"published_{uuid.uuid4().hex[:8]}"
    table = BucketedTable.create(spark, name, PUBLISHED_SCHEMA, buckets=8,
                                 initial=read_table(spark, sf001, "published_transactions"))
    loaded = suites(spark, sf001)
    plan = pl.plan_replay(staged(spark, sf001), table.keys(spark), get_suite(loaded, "transactions_critical_suite"),
                          get_suite(loaded, "transactions_warning_suite"), MASKING, key_buckets=8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(plan.assigned)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans = [block for block in text.split("\n\n") if "Scan parquet spark_catalog.default." + name in block]
    assert any("Bucketed: true" in block for block in scans)
    replayed = runs.replay_daily_batches(spark, sf001).count()
    assert plan.assigned.count() == replayed - 7000


def test_replay_shuffles_its_rows_once_by_key(spark, sf001):
    from tollgate.plans import pipeline as pl
    from tollgate.plans.config import configured_suites
    from tollgate.sources.tables import published, staged

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pl.plan_replay(staged(spark, sf001), published(spark, sf001).select("transaction_id"), *configured_suites(spark, sf001), MASKING)
        text = plan_text(plan.assigned)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [block for block in text.split("\n\n") if ") Exchange" in block and "product_category" in block]
    again = [block for block in shuffles if "REPARTITION_BY_COL" not in block]
    # only rows without a key, looked up on their own, are shuffled a second time
    assert len(shuffles) > len(again) == 1 and "isnull(transaction_id" in again[0]


def test_corrections_shuffle_each_side_once(spark, sf001):
    from tollgate.plans.corrections import corrected_rows
    from tollgate.sources.tables import published, staged

    batches = staged(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(corrected_rows(published(spark, sf001), batches, batches.selectExpr("batch_date", "true as passed").distinct(), MASKING))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len([block for block in text.split("\n\n") if ") Exchange" in block and "product_category" in block]) == 2


def test_replay_shuffles_raw_ids_and_not_their_hashes(spark, sf001):
    from tollgate.operators import publish as pub
    from tollgate.sources.tables import staged

    masked = pub.mask_by_key(staged(spark, sf001), MASKING)
    text = plan_text(masked.groupBy("transaction_id").count())
    shuffles = [block for block in text.split("\n\n") if ") Exchange" in block]
    assert len(shuffles) == 1 and "hashpartitioning(sha2(" in shuffles[0]
    assert not masked.exceptAll(pub.mask_columns(staged(spark, sf001), MASKING)).count()


def test_keys_of_all_batches_are_shuffled_once_as_raw_ids(spark, sf001):
    from tollgate.plans import pipeline as pl
    from tollgate.plans.config import configured_suites
    from tollgate.sources.tables import published, staged

    known = published(spark, sf001).select("transaction_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pl.plan_replay(staged(spark, sf001), known, *configured_suites(spark, sf001), MASKING)
        text = plan_text(plan.candidates.select("batch_date", "transaction_id").join(known, "transaction_id", "left"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [block for block in text.split("\n\n") if ") Exchange" in block]
    # the other one is that of the published keys
    assert len(shuffles) == 2 and sum("hashpartitioning(sha2(" in block for block in shuffles) == 1


def test_a_table_kept_by_key_is_joined_where_it_lies(spark):
    from tollgate.workspace import discard, materialize

    texts = materialize(spark.range(100).selectExpr("id as line", "repeat('word ', 5) as content"), "texts", by="line")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = texts.join(spark.range(0, 200, 10).withColumnRenamed("id", "line"), "line", "left_semi")
        text = plan_text(found)
        assert not any(") Exchange" in block and "content" in block for block in text.split("\n\n"))
        assert found.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    discard(texts)
    assert not spark.catalog.tableExists(texts.listed_as)
