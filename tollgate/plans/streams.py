"""Streaming jobs run over the given tables until everything available is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.plans.config import masking_ruleset
from tollgate.sources.tables import published_key_scan, table_path
from tollgate.streaming import jobs
from tollgate.workspace import scratch_path


def streaming_null_key_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch day from the staging stream: rows, null users, null ids, first null row."""
    return jobs.run_null_key_monitor(spark, table_path(base_dir, "staged_transactions"),
                                     scratch_path(spark, "null_monitor"), scratch_path(spark, "null_monitor_ckpt"))


def streaming_hourly_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged arrivals per hour of load time: rows, distinct ids, last arrival."""
    return jobs.run_hourly_arrivals(spark, table_path(base_dir, "staged_transactions"),
                                    scratch_path(spark, "hourly_pairs"), scratch_path(spark, "hourly_ckpt"))


def streaming_publish_new_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible staged rows published continuously, each masked key once."""
    keys = published_key_scan(spark, table_path(base_dir, "published_transactions"))
    return jobs.run_publish_new_keys(spark, table_path(base_dir, "staged_transactions"), keys,
                                     scratch_path(spark, "stream_published"), scratch_path(spark, "stream_publish_ckpt"),
                                     masking_ruleset(spark, base_dir))


def streaming_ingest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """API request attempts streamed into conformed staged records, each page used once."""
    return jobs.run_ingest_pages(spark, table_path(base_dir, "api_pages"), scratch_path(spark, "stream_staging"),
                                 scratch_path(spark, "stream_ingest_ckpt"))
