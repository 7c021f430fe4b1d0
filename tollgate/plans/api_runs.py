"""The daily job from API response to models: load, audit and publish every fetched day.

The reports name what went wrong at the source (failed pages, refused records) beside
the audit's verdict.  Load errors alone never block a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.numeric import percent_half_up
from tollgate.operators import quality as q
from tollgate.plans import pipeline as pl
from tollgate.plans.config import configured_suites, masking_ruleset
from tollgate.plans.ingest import attempts, load_sessions, loaded_rows
from tollgate.plans.models import build_models
from tollgate.schemas import STAGED_COLUMNS
from tollgate.sources.api_log import number_records
from tollgate.sources.tables import append_rows, table_path
from tollgate.workspace import materialize


def with_empty_days(verdicts: DataFrame, days: DataFrame, nothing: DataFrame, critical: q.Suite, warning: q.Suite) -> DataFrame:
    """``verdicts`` and, for the ``days`` that have none, the verdict on a batch without rows."""
    empty = q.audit_table(nothing.limit(0), critical, warning, by=()).withColumn("_all", F.lit(1))
    missing = days.select("batch_date").join(verdicts.select("batch_date"), "batch_date", "left_anti").withColumn("_all", F.lit(1))
    return verdicts.unionByName(missing.join(empty, "_all").drop("_all"))


def publishing_outcome(days: DataFrame, verdicts: DataFrame, replay: pl.Replay) -> DataFrame:
    """``days(batch_date, records_inserted, ...)`` with each day's verdict and what it published."""
    published = replay.assigned.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("_new"), F.count("transaction_id").alias("_new_keys"))
    keys = replay.candidates.filter("transaction_id is not null").groupBy("batch_date").agg(F.count(F.lit(1)).alias("_keys"))
    rows = days.join(verdicts.select("batch_date", "passed", "reason"), "batch_date").join(published, "batch_date", "left").join(
        keys, "batch_date", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    new, total = count("_new"), F.col("records_inserted")
    on_pass = lambda value: F.when(F.col("passed"), value)
    return rows.select(
        *days.columns, F.col("passed").alias("audit_passed"), F.col("reason").alias("blocked_reason"),
        on_pass(new).otherwise(0).cast("long").alias("records_published"), on_pass(total - new).alias("records_filtered"),
        on_pass(count("_keys") - count("_new_keys")).alias("duplicate_records"),
        on_pass(F.when(new > 0, percent_half_up(new, total)).otherwise(0.0)).alias("approval_rate"))


def run_api_days(spark: SparkSession, attempts: DataFrame, tables: pl.WapTables, critical: q.Suite, warning: q.Suite, rules: list) -> DataFrame:
    """Run every day of the request log against the deployment's ``tables``; one row per day.

    A day's accepted records replace its rows in staging, its refused ones those in
    quarantine.  Each day leaves a validation log row; passing days append their new rows
    to the published table, from which the four models are then rebuilt.  The days' results
    are those of running them in order, one by one (see ``plans.pipeline``).  Running
    them again publishes nothing.
    """
    sessions = materialize(load_sessions(attempts, tables.fetched, tables.refused), "load_metrics")
    days = sessions.groupBy("batch_date").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("pages_processed", "records_inserted", "errors")])
    records = loaded_rows(spark, tables.fetched).join(F.broadcast(days.select("batch_date")), "batch_date", "left_semi")
    staged = materialize(number_records(records).select(*STAGED_COLUMNS), "staged_days")
    verdicts = materialize(with_empty_days(q.audit_table(staged, critical, warning), days, staged, critical, warning), "verdicts")
    append_rows(q.validation_log_rows(verdicts, critical.name), tables.validation_log)
    replay = pl.replay_batches(spark, staged, tables.published, critical, warning, rules, verdicts)
    build_models(tables.published.read(spark), tables.models)
    return materialize(publishing_outcome(days, verdicts, replay), "api_runs")


def api_daily_runs(spark: SparkSession, base_dir: str, tables: pl.WapTables | None = None) -> DataFrame:
    """Every day's API responses loaded, audited and published, with load errors beside the verdict."""
    if tables is None:
        tables = pl.workspace_tables(spark, published_base=(table_path(base_dir, "published_transactions"),))
    return run_api_days(spark, attempts(spark, base_dir), tables, *configured_suites(spark, base_dir), masking_ruleset(spark, base_dir))
