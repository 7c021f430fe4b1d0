"""Streaming jobs give the batch answer whatever the split into micro-batches, across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tollgate.plans.config import masking_ruleset
from tollgate.plans import ingest, monitoring, publishing, quality
from tollgate.schemas import API_PAGES_SCHEMA, PUBLISHED_COLUMNS
from tollgate.sources.api_log import PAGE_KEY
from tollgate.sources.tables import published_key_scan, read_table, table_path
from tollgate.streaming import jobs


def _split(df, folder: str, parts: int, part_col):
    """Write ``df`` as one file per part, in part order, so a stream reads the parts one by one."""
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = df.filter(part_col == i)
        chunk.coalesce(1).write.mode("append").parquet(folder)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_null_key_monitor_equals_batch_counts_across_a_restart(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-")
    staged = read_table(spark, odd, "staged_transactions")
    src = os.path.join(scratch, "src")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _split(staged, src, 2, F.pmod(F.col("ingest_seq"), F.lit(3)))
    jobs.run_null_key_monitor(spark, src, out, ckpt, max_files_per_trigger=1)
    _split(staged, src, 3, F.pmod(F.col("ingest_seq"), F.lit(3)) - 2)
    got = jobs.run_null_key_monitor(spark, src, out, ckpt, max_files_per_trigger=1)
    batch = quality.null_key_counts(spark, odd)
    assert _rows(got.select("batch_date", "null_users", "null_ids")) == _rows(batch)
    expected_rows = staged.groupBy("batch_date").count()
    assert _rows(got.select("batch_date", "row_count")) == _rows(expected_rows)
    first = staged.filter(F.col("user_id").isNull() | F.col("transaction_id").isNull()).groupBy("batch_date").agg(
        F.min("ingest_seq").alias("s"))
    assert _rows(got.filter(F.col("first_null_seq").isNotNull()).select("batch_date", "first_null_seq")) == _rows(first)


def test_hourly_arrivals_are_exact_for_any_split(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    staged = read_table(spark, sf001, "staged_transactions")
    # Arrivals come in load-time order (never more than a day late), so split by load time.
    lo, hi = staged.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    width = (hi - lo).total_seconds() / 4 + 1
    part = F.floor(F.timestamp_diff("SECOND", F.lit(lo), F.col("ingested_at")) / F.lit(width))
    src = _split(staged, os.path.join(scratch, "src"), 4, part)
    got = jobs.run_hourly_arrivals(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"),
                                   max_files_per_trigger=1)
    hour = F.date_trunc("hour", F.col("ingested_at")).cast("timestamp_ntz")
    expected = staged.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("transaction_id").alias("distinct_ids"),
        F.max("ingested_at").alias("last_arrival"))
    assert _rows(got) == _rows(expected)


def test_publish_new_keys_emits_each_key_once_in_sequence_order(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-")
    staged = read_table(spark, odd, "staged_transactions")
    bounds = staged.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    width = (bounds[1] - bounds[0]) // 3 + 1
    part = F.floor((F.col("ingest_seq") - F.lit(bounds[0])) / F.lit(width))
    src = os.path.join(scratch, "src")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    keys = published_key_scan(spark, table_path(odd, "published_transactions"))
    _split(staged, src, 2, part)
    rules = masking_ruleset(spark, odd)
    jobs.run_publish_new_keys(spark, src, keys, out, ckpt, rules, max_files_per_trigger=1)
    _split(staged, src, 3, part - 2)
    got = jobs.run_publish_new_keys(spark, src, keys, out, ckpt, rules, max_files_per_trigger=1)
    assert got.groupBy("transaction_id").count().filter("count > 1").count() == 0
    expected = (
        publishing.masked_candidates(staged, rules)
        .join(keys, "transaction_id", "left_anti")
        .groupBy("transaction_id").agg(F.min("ingest_seq").alias("ingest_seq"))
    )
    assert _rows(got.select("transaction_id", "ingest_seq")) == _rows(expected)
    assert set(got.columns) == set(PUBLISHED_COLUMNS)


def test_ingest_pages_stream_matches_batch_for_out_of_order_attempts(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    attempts = spark.read.schema(API_PAGES_SCHEMA).parquet(table_path(sf001, "api_pages"))
    # Attempt numbers may start late, skip and go beyond five: only their order counts.
    attempts = attempts.withColumn("attempt", F.col("attempt") * 2 + F.col("page") % 2)
    whole = os.path.join(scratch, "whole", "api_pages.parquet")
    attempts.write.parquet(whole)
    # Later attempts first: part 0 holds attempts 2..5, part 1 holds first attempts.
    src = _split(attempts, os.path.join(scratch, "src"), 2, F.when(F.col("attempt") > 3, 0).otherwise(1))
    got = jobs.run_ingest_pages(spark, src, os.path.join(scratch, "staging"), os.path.join(scratch, "ckpt"), max_files_per_trigger=1)
    batch = ingest.conform_records(spark, os.path.dirname(whole)).filter("accepted").drop("accepted", "reason")
    assert got.count() == batch.count()
    assert got.select(*PAGE_KEY, "element_index").distinct().count() == got.count()
    assert _rows(got) == _rows(batch)


def test_registered_streaming_queries_run_over_whole_tables(spark, sf0001):
    from tollgate.plans import streams

    monitor = streams.streaming_null_key_monitor(spark, sf0001)
    assert monitor.count() == read_table(spark, sf0001, "staged_transactions").select("batch_date").distinct().count()
    late = monitoring.late_arrival_report(spark, sf0001)
    assert late.count() == monitor.count()


def test_batch_oracle_still_holds_for_streamed_publish(spark, sf0001):
    assert_same_rows(quality.null_key_counts(spark, sf0001), sf0001, quality.NULL_KEY_COUNTS_SQL)


def test_ingest_pages_stream_restarts_without_losing_or_repeating(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    attempts = spark.read.schema(API_PAGES_SCHEMA).parquet(table_path(sf001, "api_pages"))
    src = os.path.join(scratch, "src")
    staging, ckpt = os.path.join(scratch, "staging"), os.path.join(scratch, "ckpt")
    later_first = F.when(F.col("attempt") > 1, 0).otherwise(1)
    _split(attempts, src, 1, later_first)
    jobs.run_ingest_pages(spark, src, staging, ckpt, max_files_per_trigger=1)
    _split(attempts, src, 2, later_first - 1)
    got = jobs.run_ingest_pages(spark, src, staging, ckpt, max_files_per_trigger=1)
    batch = ingest.conform_records(spark, sf001).filter("accepted").drop("accepted", "reason")
    assert _rows(got) == _rows(batch)
    rejected = jobs.ingested_elements(spark, staging).filter("not accepted").count()
    assert rejected == ingest.conform_records(spark, sf001).filter("not accepted").count()


def test_monitor_keeps_running_with_a_trigger(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    query = jobs.run_null_key_monitor(spark, table_path(sf0001, "staged_transactions"), out, ckpt,
                                      trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    counts = jobs.latest_per_key(jobs.read_epochs(spark, out), ["batch_date"])
    assert counts.count() == read_table(spark, sf0001, "staged_transactions").select("batch_date").distinct().count()
