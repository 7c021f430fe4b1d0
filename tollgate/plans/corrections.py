"""Later changes to what was published: recovered batches, erased users, corrected transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import publish as pub
from tollgate.operators import quality as q
from tollgate.plans import pipeline as pl
from tollgate.plans.config import configured_suites, masking_ruleset
from tollgate.plans.models import build_models
from tollgate.plans.publishing import ELIGIBLE_SQL
from tollgate.plans.quality import AUDIT_GATE_SQL
from tollgate.plans.runs import PASSING_BATCHES_SQL, REPLAY_DAILY_BATCHES_SQL
from tollgate.schemas import PUBLISHED_COLUMNS
from tollgate.sources.tables import AppendOnlyTable, BucketedTable, append_rows, staged, table_path
from tollgate.workspace import materialize


def _replayed(spark: SparkSession, base_dir: str, tables: pl.WapTables | None) -> tuple:
    """The deployment's tables after a replay of all batches, with what the replay did and its configuration."""
    if tables is None:
        tables = pl.workspace_tables(spark, published_base=(table_path(base_dir, "published_transactions"),))
    config = (*configured_suites(spark, base_dir), masking_ruleset(spark, base_dir))
    return tables, config, pl.replay_batches(spark, staged(spark, base_dir), tables.published, *config)


# --------------------------------------------------------------------------
# Blocked batches
# --------------------------------------------------------------------------


def recover_blocked(spark: SparkSession, batches: DataFrame, verdicts: DataFrame, tables: pl.WapTables, critical: q.Suite, warning: q.Suite,
                    rules: list) -> DataFrame:
    """Publish the sound rows of the batches that ``verdicts`` blocks.

    Rows without a user or an id go first, then those that a failing critical check finds
    unexpected among the rest.  They are appended to ``tables.set_aside`` with the reason.  What
    remains is audited again and published on a pass.  One row per blocked batch:
    ``batch_date, reason, removed_rows, remaining_rows, recovered, records_published``.
    """
    blocked = materialize(verdicts.filter("not passed").select("batch_date", F.col("reason").alias("_reason")), "blocked_batches")
    # one row per batch
    rows = batches.join(F.broadcast(blocked), "batch_date", "left_semi")
    no_key = F.when(F.col("user_id").isNull(), "null_user_id").when(F.col("transaction_id").isNull(), "null_transaction_id")
    keyless = rows.withColumn("broken_check", no_key).filter("broken_check is not null")
    sorted_out = materialize(q.name_broken_checks(rows.dropna(subset=["user_id", "transaction_id"]), critical).unionByName(keyless), "sorted_out")
    append_rows(sorted_out.filter("broken_check is not null").withColumnRenamed("broken_check", "reason"), tables.set_aside)

    remaining = sorted_out.filter("broken_check is null").drop("broken_check")
    second = pl.replay_batches(spark, remaining, tables.published, critical, warning, rules)
    counts = sorted_out.groupBy("batch_date").agg(
        F.count("broken_check").alias("removed_rows"), F.count_if(F.col("broken_check").isNull()).alias("remaining_rows"))
    published = second.assigned.groupBy("batch_date").agg(F.count(F.lit(1)).alias("records_published"))
    return blocked.join(counts, "batch_date").join(second.verdicts.select("batch_date", "passed"), "batch_date", "left").join(
        published, "batch_date", "left").select(
        "batch_date", F.col("_reason").alias("reason"), "removed_rows", "remaining_rows",
        F.coalesce("passed", F.lit(False)).alias("recovered"), F.coalesce("records_published", F.lit(0)).cast("long").alias("records_published"))


def recover_blocked_batches(spark: SparkSession, base_dir: str, tables: pl.WapTables | None = None) -> DataFrame:
    """After a replay of all batches, recover what is sound in the blocked ones."""
    tables, config, replay = _replayed(spark, base_dir, tables)
    return materialize(recover_blocked(spark, staged(spark, base_dir), replay.verdicts, tables, *config), "recovered_batches")


# --------------------------------------------------------------------------
# Erased users
# --------------------------------------------------------------------------


def erase(spark: SparkSession, table: AppendOnlyTable | BucketedTable, user_ids) -> AppendOnlyTable | BucketedTable:
    """Take the users' rows out of the published ``table`` for good and return the table as it then stands.

    Their masked ids are listed first, so that even after a stop in between no later run
    publishes them again; nothing else of them is kept.  Erasing again changes nothing.
    """
    named = F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))
    rows = table.read(spark, PUBLISHED_COLUMNS)
    keys = materialize(rows.filter(named).select("transaction_id"), "erased_keys")
    if keys.isEmpty():
        return table
    table.forget(spark, keys)
    return table.replace(spark, rows.filter(~named))


def erase_users(spark: SparkSession, base_dir: str, user_ids=(1000,), tables: pl.WapTables | None = None) -> DataFrame:
    """The published table after erasing ``user_ids`` and replaying all batches again, which brings nothing back."""
    tables, config, _ = _replayed(spark, base_dir, tables)
    table = erase(spark, tables.published, user_ids)
    pl.replay_batches(spark, staged(spark, base_dir), table, *config)
    build_models(table.read(spark), tables.models)
    return table.read(spark, PUBLISHED_COLUMNS)


# --------------------------------------------------------------------------
# Corrected transactions
# --------------------------------------------------------------------------


def corrected_rows(published: DataFrame, batches: DataFrame, verdicts: DataFrame, rules: list) -> DataFrame:
    """``published`` brought in line with each transaction's latest version in a passing batch.

    The latest version is that of the latest batch, then the highest ``ingest_seq``.  Its
    values replace the published ones if it may be published; otherwise the row goes.
    Quality score and processing time stay.  Rows without such a version stay as they are.
    """
    passing = batches.join(F.broadcast(verdicts.filter("passed").select("batch_date")), "batch_date", "left_semi")
    values = [c for c in PUBLISHED_COLUMNS if c not in ("transaction_id", "data_quality_score", "processed_at")]
    stays = F.coalesce(pub.publishable_condition(), F.lit(False))
    # partitioned by the masked key from the start: reduced and joined in place, without a second shuffle
    masked = pub.mask_by_key(passing.filter("transaction_id is not null").withColumn("_stays", stays), rules)
    latest = masked.groupBy("transaction_id").agg(F.max(F.struct("batch_date", "ingest_seq", F.struct(*values).alias("row"), "_stays")).alias("_v"))
    versions = latest.select("transaction_id", "_v._stays", F.col("_v.row").alias("_new"))
    rows = published.join(versions, "transaction_id", "left").filter("_stays is null or _stays")
    return rows.select(*[F.when(F.col("_stays"), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                         for c in PUBLISHED_COLUMNS])


def correct_published_rows(spark: SparkSession, base_dir: str, tables: pl.WapTables | None = None) -> DataFrame:
    """The published table after a replay, with outdated values corrected and refunded sales removed."""
    tables, config, replay = _replayed(spark, base_dir, tables)
    rows = corrected_rows(tables.published.read(spark, PUBLISHED_COLUMNS), staged(spark, base_dir), replay.verdicts, config[2])
    table = tables.published.replace(spark, rows)
    build_models(table.read(spark), tables.models)
    return table.read(spark, PUBLISHED_COLUMNS)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, used by tests.
# --------------------------------------------------------------------------

_SOUND_ROW_SQL = "user_id IS NOT NULL AND transaction_id IS NOT NULL AND regexp_matches(transaction_id, '^TX-[0-9]{12}$')"
RECOVER_BLOCKED_BATCHES_SQL = f"""
WITH b AS (SELECT batch_date, reason FROM ({AUDIT_GATE_SQL}) WHERE NOT passed),
     r AS (SELECT batch_date, transaction_id, coalesce({_SOUND_ROW_SQL}, FALSE) AS sound, coalesce({ELIGIBLE_SQL}, FALSE) AS eligible
           FROM staged_transactions WHERE batch_date IN (SELECT batch_date FROM b)),
     p AS (SELECT min(batch_date) AS batch_date FROM r WHERE sound AND eligible
             AND sha256('fixture-salt' || transaction_id) NOT IN (SELECT transaction_id FROM ({REPLAY_DAILY_BATCHES_SQL}))
           GROUP BY transaction_id),
     n AS (SELECT batch_date, count(*) AS n FROM p GROUP BY batch_date),
     c AS (SELECT batch_date, count(*) FILTER (WHERE NOT sound)::BIGINT AS removed_rows, count(*) FILTER (WHERE sound)::BIGINT AS remaining_rows
           FROM r GROUP BY batch_date)
SELECT b.batch_date, b.reason, c.removed_rows, c.remaining_rows, c.remaining_rows > 0 AS recovered, coalesce(n.n, 0)::BIGINT AS records_published
FROM b JOIN c ON c.batch_date = b.batch_date LEFT JOIN n ON n.batch_date = b.batch_date"""
ERASE_USERS_SQL = f"SELECT * FROM ({REPLAY_DAILY_BATCHES_SQL}) WHERE user_id <> 1000"
CORRECT_PUBLISHED_ROWS_SQL = f"""
WITH v AS (
  SELECT *, sha256('fixture-salt' || transaction_id) AS masked, coalesce({ELIGIBLE_SQL}, FALSE) AS eligible
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date DESC, ingest_seq DESC) AS rn
        FROM staged_transactions WHERE batch_date IN ({PASSING_BATCHES_SQL})) WHERE rn = 1),
     p AS (SELECT * FROM ({REPLAY_DAILY_BATCHES_SQL}))
SELECT p.* FROM p WHERE p.transaction_id NOT IN (SELECT masked FROM v)
UNION ALL
SELECT p.transaction_id, v.user_id, v.product_category, v.amount, v.currency, date_trunc('day', v.transaction_date)::TIMESTAMP, v.status,
       v.ingested_at, v.ingest_seq, p.data_quality_score, p.processed_at
FROM p JOIN v ON v.masked = p.transaction_id WHERE v.eligible"""
