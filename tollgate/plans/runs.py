"""Jobs that run the write-audit-publish cycle against writable copies of the tables.

The given published table is read-only input, so each job first copies it
into a fresh table under the session's checkpoint folder and then writes
there, exactly as a deployment would write to its own published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.timestamps import ntz_literal
from tollgate.operators import models as mdl
from tollgate.operators import publish as pub
from tollgate.plans import incremental as inc
from tollgate.plans import pipeline as pl
from tollgate.plans.config import (CRITICAL_SUITE, WARNING_SUITE, as_date, as_datetime, first_batch_date,
                                   masking_ruleset, run_time, second_batch_date, suites)
from tollgate.operators.quality import get_suite
from tollgate.plans.models import _dimension_sql
from tollgate.plans.publishing import ELIGIBLE_SQL, PUBLISH_BATCH_SQL
from tollgate.plans.quality import AUDIT_GATE_SQL
from tollgate.schemas import PUBLISHED_COLUMNS, PUBLISHED_SCHEMA, STAGED_COLUMNS
from tollgate.sources.tables import (AppendOnlyTable, published, published_key_scan, stage_batch, staged,
                                    table_path)
from tollgate.workspace import materialize, scratch_path


def writable_published(spark: SparkSession, base_dir: str, name: str = "published") -> AppendOnlyTable:
    """The published table as a read-only base plus a fresh folder this run appends to."""
    return AppendOnlyTable.create(spark, scratch_path(spark, name), PUBLISHED_SCHEMA, (_seed_path(base_dir),))


def _suites(spark, base_dir, critical=CRITICAL_SUITE, warning=WARNING_SUITE):
    loaded = suites(spark, base_dir)
    return get_suite(loaded, critical), get_suite(loaded, warning)


def daily_wap_run(spark: SparkSession, base_dir: str, batch_date=None, as_of=None, ruleset: str = "default",
                  tables: pl.WapTables | None = None) -> DataFrame:
    """One day's cycle for one batch: stage, audit, publish on a pass, models, logs, lineage.

    ``tables`` is the deployment's layout (``WapTables.under(spark, root, ...)``),
    reused run after run; without it the run writes to a fresh folder under
    the checkpoint folder, starting from the given published table.
    """
    stg = staged(spark, base_dir)
    d = as_date(batch_date) if batch_date is not None else first_batch_date(stg)
    t = as_datetime(as_of) if as_of is not None else run_time(d)
    if tables is None:
        tables = pl.workspace_tables(spark, published_base=(_seed_path(base_dir),))
    critical, warning = _suites(spark, base_dir)
    rules = masking_ruleset(spark, base_dir, ruleset)
    batch = stg.filter(F.col("batch_date") == F.lit(d))
    return pl.run_daily(spark, batch, d, tables, critical, warning, rules, t)


def replay(spark: SparkSession, base_dir: str, ruleset: str = "default"):
    """Run the replay of every batch, appending to the published table."""
    path = writable_published(spark, base_dir)
    critical, warning = _suites(spark, base_dir)
    rules = masking_ruleset(spark, base_dir, ruleset)
    result = pl.replay_batches(spark, staged(spark, base_dir), path, critical, warning, rules)
    return path, result


def replay_daily_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published table after replaying every daily batch in date order."""
    table, _ = replay(spark, base_dir)
    return table.read(spark, PUBLISHED_COLUMNS)


def batch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: staged, eligible, published and blocked, reconciled with the replay."""
    _, result = replay(spark, base_dir)
    seed_keys = published_key_scan(spark, _seed_path(base_dir))
    return pl.reconcile(staged(spark, base_dir), result, seed_keys)


def _seed_path(base_dir: str) -> str:
    return table_path(base_dir, "published_transactions")


def published_keys_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked keys stored more than once after the replay (correctly: none)."""
    table, _ = replay(spark, base_dir)
    return pl.duplicate_keys(table.keys(spark))


def raw_id_leak_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the replay added that carry a raw id, a non-hash key or an exact time (correctly: none)."""
    _, result = replay(spark, base_dir)
    return pl.raw_id_leaks(result.assigned, staged(spark, base_dir))


def blocked_batch_isolation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per blocked batch: published rows only it could have produced (correctly: 0)."""
    table, result = replay(spark, base_dir)
    return pl.blocked_isolation(table.read(spark, ["ingest_seq"]), staged(spark, base_dir), result.verdicts)


def stage_batch_job(spark: SparkSession, base_dir: str, first=None, second=None) -> DataFrame:
    """Stage batch D, then batch E, into one staging table; it then holds exactly E."""
    stg = staged(spark, base_dir)
    d = as_date(first) if first is not None else first_batch_date(stg)
    e = as_date(second) if second is not None else second_batch_date(stg, d)
    target = scratch_path(spark, "staging")
    stage_batch(stg.filter(F.col("batch_date") == F.lit(d)), target)
    stage_batch(stg.filter(F.col("batch_date") == F.lit(e)), target)
    return spark.read.parquet(target).select(*STAGED_COLUMNS)


def publish_once(spark: SparkSession, staged_batch: DataFrame, table: AppendOnlyTable, as_of, rules) -> int:
    """Append the batch's new rows to the published ``table``; returns how many were appended.

    The new rows are checkpointed and counted before the append (the diff
    reads the table being appended to); nothing is written when none is new.
    """
    candidates = materialize(pub.publish_candidates(staged_batch, ntz_literal(as_of), rules, by=()), "publish_candidates")
    new = pub.new_rows(candidates, table.keys(spark), keys_partitioned=table.keys_partitioned)
    new = materialize(new.select(*PUBLISHED_COLUMNS), "publish_new_rows")
    return table.append(new)


def append_published_rows(spark: SparkSession, base_dir: str, batch_date=None, as_of=None,
                          ruleset: str = "default") -> DataFrame:
    """Append one batch's new rows to a copy of the published table, twice; the second adds nothing."""
    stg = staged(spark, base_dir)
    d = as_date(batch_date) if batch_date is not None else first_batch_date(stg)
    t = as_datetime(as_of) if as_of is not None else run_time(d)
    rules = masking_ruleset(spark, base_dir, ruleset)
    table = writable_published(spark, base_dir)
    batch = stg.filter(F.col("batch_date") == F.lit(d))
    publish_once(spark, batch, table, t, rules)
    publish_once(spark, batch, table, t, rules)
    return table.read(spark, PUBLISHED_COLUMNS)


def resume_publish(spark: SparkSession, staged_batch: DataFrame, table: AppendOnlyTable, as_of, rules) -> int:
    """Restart a batch's publish on a table that may already hold part of its append.

    Rows the stopped run already wrote are recognised by their masked key and
    skipped by the insert-only diff, so each new row ends up stored once.
    """
    return publish_once(spark, staged_batch, table, as_of, rules)


def incremental_user_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user dimension kept current by upserting only the users the replayed batches touched."""
    seed = published(spark, base_dir)
    target = scratch_path(spark, "dim_users")
    inc.write_bucketed(mdl.user_dimension(mdl.standardize_transactions(seed)), target)
    table, result = replay(spark, base_dir)
    inc.upsert_user_dimension(spark, target, result.assigned.select(*PUBLISHED_COLUMNS), table.read(spark))
    return inc.read_bucketed(spark, target).select(*mdl.DIMENSION_COLUMNS)


def incremental_enrich_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched history extended with the replayed rows, recomputing only touched users."""
    seed = published(spark, base_dir)
    target = scratch_path(spark, "int_transactions_enriched")
    inc.write_bucketed(mdl.enrich_history(mdl.standardize_transactions(seed)), target, spread_col="transaction_id")
    _, result = replay(spark, base_dir)
    inc.upsert_enriched(spark, target, result.assigned.select(*PUBLISHED_COLUMNS), seed)
    return inc.read_bucketed(spark, target).select(*mdl.ENRICHED_COLUMNS)


__all__ = [
    "daily_wap_run", "replay_daily_batches", "batch_reconciliation", "published_keys_unique", "raw_id_leak_check",
    "blocked_batch_isolation", "stage_batch_job", "append_published_rows", "resume_publish",
    "incremental_user_dimension", "incremental_enrich_history",
]


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the replay produces, used by tests.  It
# writes out the configured critical suite (a non-empty batch, no null user,
# no null id, every id matching the pattern) as the gate.
# --------------------------------------------------------------------------


PASSING_BATCHES_SQL = """
SELECT batch_date FROM staged_transactions GROUP BY batch_date
HAVING count(*) >= 1 AND count(*) FILTER (WHERE user_id IS NULL) = 0
   AND count(*) FILTER (WHERE transaction_id IS NULL) = 0
   AND count(*) FILTER (WHERE NOT regexp_matches(transaction_id, '^TX-[0-9]{12}$')) = 0"""
REPLAY_APPENDED_SQL = f"""
WITH e AS (
  SELECT sha256('fixture-salt' || transaction_id) AS transaction_id, user_id, product_category, amount, currency,
         date_trunc('day', transaction_date)::TIMESTAMP AS transaction_date, status, ingested_at, ingest_seq,
         1.0::DOUBLE AS data_quality_score, (batch_date + INTERVAL 1 HOUR)::TIMESTAMP AS processed_at, batch_date
  FROM staged_transactions
  WHERE {ELIGIBLE_SQL} AND batch_date IN ({PASSING_BATCHES_SQL})),
f AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date, ingest_seq) AS rn FROM e)
      WHERE rn = 1)
SELECT * EXCLUDE (batch_date) FROM f
WHERE NOT EXISTS (SELECT 1 FROM published_transactions p WHERE p.transaction_id = f.transaction_id)"""
REPLAY_DAILY_BATCHES_SQL = f"SELECT * FROM published_transactions UNION ALL SELECT * FROM ({REPLAY_APPENDED_SQL})"
PUBLISHED_KEYS_UNIQUE_SQL = f"""
SELECT transaction_id, count(*)::BIGINT AS copies FROM ({REPLAY_DAILY_BATCHES_SQL})
GROUP BY transaction_id HAVING count(*) > 1"""
INCREMENTAL_USER_DIMENSION_SQL = _dimension_sql(REPLAY_DAILY_BATCHES_SQL)
STAGE_BATCH_SQL = """
SELECT * FROM staged_transactions
WHERE batch_date = (SELECT min(batch_date) FROM staged_transactions
                    WHERE batch_date > (SELECT min(batch_date) FROM staged_transactions))"""
APPEND_PUBLISHED_ROWS_SQL = f"SELECT * FROM published_transactions UNION ALL SELECT * FROM ({PUBLISH_BATCH_SQL})"
BLOCKED_BATCH_ISOLATION_SQL = f"""
WITH g AS ({AUDIT_GATE_SQL}),
     f AS ({REPLAY_DAILY_BATCHES_SQL}),
     s AS (SELECT DISTINCT ingest_seq, batch_date FROM staged_transactions),
     p AS (SELECT s.ingest_seq FROM s JOIN g USING (batch_date) WHERE g.passed)
SELECT g.batch_date, g.reason,
       (SELECT count(*) FROM f JOIN s ON f.ingest_seq = s.ingest_seq
        WHERE s.batch_date = g.batch_date AND f.ingest_seq NOT IN (SELECT ingest_seq FROM p))::BIGINT
         AS published_from_batch
FROM g WHERE NOT g.passed"""
RAW_ID_LEAK_CHECK_SQL = f"""
SELECT transaction_id, reason FROM (
  SELECT transaction_id,
         CASE WHEN transaction_id IN (SELECT transaction_id FROM staged_transactions WHERE transaction_id IS NOT NULL)
                THEN 'raw_id'
              WHEN NOT regexp_full_match(transaction_id, '[0-9a-f]{{64}}') THEN 'not_hash'
              WHEN transaction_date <> date_trunc('day', transaction_date) THEN 'exact_time' END AS reason
  FROM ({REPLAY_APPENDED_SQL})) WHERE reason IS NOT NULL"""
