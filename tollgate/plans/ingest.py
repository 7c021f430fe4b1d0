"""Ingest jobs over the log of API request attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.schemas import API_PAGES_SCHEMA, RECORD_FIELDS
from tollgate.sources import api_log as api
from tollgate.sources.tables import table_path
from tollgate.workspace import materialize, path_exists, scratch_path


def attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request log read with its declared schema."""
    return spark.read.schema(API_PAGES_SCHEMA).parquet(table_path(base_dir, "api_pages"))


def resolved(spark: SparkSession, base_dir: str) -> DataFrame:
    return api.resolve_attempts(attempts(spark, base_dir))


def page_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every requested page resolved to its final outcome under the retry policy."""
    return api.page_outcomes(resolved(spark, base_dir))


def explode_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of each used page body's data array."""
    return api.explode_pages(api.used_pages(resolved(spark, base_dir)))


QUARANTINE_COLUMNS = (*api.PAGE_KEY, "element_index", "reason", "raw_text", "fetched_at")


def conform_records(spark: SparkSession, base_dir: str, quarantine_target: str | None = None) -> DataFrame:
    """Every page element accepted or rejected alone against the record schema; rejected ones are quarantined with their text."""
    elements = api.explode_used_pages(api.used_pages(resolved(spark, base_dir)))
    conformed = materialize(api.conform_elements(elements), "conformed")
    conformed.filter(~F.col("accepted")).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
        quarantine_target or scratch_path(spark, "quarantine"))
    return conformed.select(
        *api.PAGE_KEY, "element_index", "accepted", "reason", *RECORD_FIELDS
    )


def api_failure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch day: failed pages, rate limiting, server errors, timeouts and time spent."""
    r = materialize(resolved(spark, base_dir).drop("body", "_doc"))
    return api.failure_summary(r, api.page_outcomes(r))


def ingest_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetch session: declared pages and records against what was received."""
    r = materialize(resolved(spark, base_dir).drop("body"))
    used = api.used_pages(r)
    return api.completeness(api.page_outcomes(r), used, api.explode_used_pages(used))


def replace_sessions(rows: DataFrame, sessions: DataFrame, target: str) -> None:
    """Replace what ``target`` holds of the loaded ``sessions`` by ``rows``, and leave other sessions alone.

    The table has a folder per day, not per session: a day may have thousands of
    sessions.  A day that is loaded again is rewritten with the rows of its other sessions.
    Every session also leaves one row without an element, so that its earlier rows go
    even when it has none now.  ``loaded_rows`` leaves those out.
    """
    spark = rows.sparkSession
    content = rows.unionByName(sessions, allowMissingColumns=True)
    if path_exists(spark, target):
        days = F.broadcast(sessions.select("batch_date").distinct())
        others = spark.read.schema(content.schema).parquet(target).join(days, "batch_date", "left_semi").join(
            sessions, list(api.SESSION_KEY), "left_anti")
        content = materialize(content.unionByName(others), "loaded_days")
    # a day's rows come together, so that each task writes few files; Spark splits large days
    (content.hint("rebalance", "batch_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_date").parquet(target))


def loaded_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rows that ``replace_sessions`` keeps in ``target``."""
    return spark.read.parquet(target).filter("element_index is not null")


def load_sessions(attempts: DataFrame, staging_target: str, quarantine_target: str) -> DataFrame:
    """Load every fetch session of the request log into staging; quarantine rejected records; return session metrics.

    The resolved pages are saved once, so the staging write, the quarantine write and
    the metrics all reuse the same fetched pages.  Reloading a session replaces its rows
    in both tables.
    """
    r = materialize(api.resolve_attempts(attempts).drop("body"))
    sessions = materialize(r.select(*api.SESSION_KEY).distinct(), "sessions")
    outcomes = api.page_outcomes(r)
    conformed = materialize(api.conform_elements(api.explode_used_pages(api.used_pages(r))))
    accepted = conformed.filter("accepted").select(
        *RECORD_FIELDS, F.col("fetched_at").alias("ingested_at"), *api.PAGE_KEY, "element_index"
    )
    replace_sessions(accepted, sessions, staging_target)
    replace_sessions(conformed.filter(~F.col("accepted")).select(*QUARANTINE_COLUMNS), sessions, quarantine_target)
    return api.session_metrics(outcomes, conformed)


def ingest_api_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the API responses into staging per fetch session, with per-session metrics."""
    metrics = load_sessions(attempts(spark, base_dir), scratch_path(spark, "staging_api"), scratch_path(spark, "quarantine"))
    return metrics.select(*api.SESSION_KEY, "pages_processed", "records_inserted", "errors")


def ingest_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest metrics over the whole request log, in one row."""
    r = materialize(resolved(spark, base_dir).drop("body"))
    conformed = api.conform_elements(api.explode_used_pages(api.used_pages(r)))
    return api.session_metrics(api.page_outcomes(r), conformed, by=()).select(
        "pages_processed", "failed_pages", "records_inserted", "rejected_records", "errors"
    )


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the loader refused: per fetch session and reason, how many elements and a first example.

    The example is the rejected element with the lowest (page, index), so the
    report is repeatable.
    """
    r = resolved(spark, base_dir).drop("body")
    conformed = api.conform_elements(api.explode_used_pages(api.used_pages(r)))
    rejected = conformed.filter(~F.col("accepted"))
    first = F.min(F.struct("page", "element_index", "raw_text"))
    return rejected.groupBy(*api.SESSION_KEY, "reason").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.count_distinct("page").alias("pages"),
        first.alias("_first"),
    ).select(
        *api.SESSION_KEY, "reason", "rejected", "pages",
        F.col("_first.page").alias("first_page"), F.col("_first.element_index").alias("first_element"),
        F.col("_first.raw_text").alias("example"),
    )


def source_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields and JSON types the API sends, in how many records, and on which first and last day."""
    return api.field_types(api.explode_used_pages(api.used_pages(resolved(spark, base_dir))))
