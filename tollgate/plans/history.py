"""Reports that follow the published table batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators import batch_history as bh
from tollgate.operators import models as mdl
from tollgate.operators import monitoring as mon
from tollgate.plans import pipeline as pl
from tollgate.plans.config import configured_suites, masking_ruleset
from tollgate.plans.monitoring import MONITOR_FRESHNESS_RUNS_SQL, runs
from tollgate.plans.quality import AUDIT_GATE_SQL
from tollgate.plans.runs import REPLAY_APPENDED_SQL, REPLAY_DAILY_BATCHES_SQL
from tollgate.schemas import PUBLISHED_COLUMNS
from tollgate.sources.tables import append_rows, published, read_table, staged, table_path
from tollgate.workspace import materialize, scratch_path


def followed(spark: SparkSession, base_dir: str) -> tuple:
    """A replay of all batches: ``(rows, batches)``.

    ``rows`` are the published rows with the number of the ``batch`` that added them, 0 for
    those from before; ``batches`` has one row per staged batch: ``batch, batch_date, passed``.
    """
    table = pl.workspace_tables(spark, published_base=(table_path(base_dir, "published_transactions"),)).published
    replay = pl.replay_batches(spark, staged(spark, base_dir), table, *configured_suites(spark, base_dir), masking_ruleset(spark, base_dir))
    batches = materialize(replay.verdicts.select("batch_date", "passed").withColumn(
        "batch", F.row_number().over(Window.orderBy("batch_date"))), "batches")
    added = replay.assigned.join(F.broadcast(batches.select("batch_date", "batch")), "batch_date").select(*PUBLISHED_COLUMNS, "batch")
    return published(spark, base_dir).withColumn("batch", F.lit(0)).unionByName(added), batches


def _per_batch(batches: DataFrame, changes: DataFrame, counts: dict) -> DataFrame:
    """``counts`` of the changes summed up per batch, 0 for batches without any."""
    sums = changes.groupBy("batch").agg(*[F.sum(c).cast("long").alias(name) for name, c in counts.items()])
    return batches.join(sums, "batch", "left").select(
        "batch_date", *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in counts])


def model_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: rows published, those dated into existing histories, and the older rows whose running total they moved."""
    rows, batches = followed(spark, base_dir)
    return _per_batch(batches, bh.user_changes(rows, batches.count()), {
        "published_rows": F.col("new_rows"), "late_rows": F.col("late_rows"), "shifted_totals": F.col("shifted")})


def daily_model_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: users whose models changed, and the dimension and history rows added or changed for them."""
    rows, batches = followed(spark, base_dir)
    known = F.col("old_rows") > 0
    return _per_batch(batches, bh.user_changes(rows, batches.count()), {
        "users_rewritten": F.lit(1), "dimension_rows_inserted": (~known).cast("int"), "dimension_rows_updated": known.cast("int"),
        "history_rows_inserted": F.col("new_rows"),
        # a new mean changes all of a user's rows, else only those after a new row change
        "history_rows_updated": F.when(F.col("new_mean"), F.col("old_rows")).otherwise(F.col("shifted"))})


def user_dimension_history(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Every state of the user dimension with the days on which it held, stored at ``target``."""
    rows, batches = followed(spark, base_dir)
    day = lambda number, name: F.broadcast(batches.select(F.col("batch").alias(number), F.col("batch_date").alias(name)))
    versions = bh.user_versions(mdl.standardize_transactions(rows, keep=["batch"])).join(day("batch", "valid_from"), "batch", "left").join(day("next_batch", "valid_to"), "next_batch", "left")
    columns = ["user_id", "valid_from", "valid_to", *mdl.DIMENSION_COLUMNS[1:]]
    target = target or scratch_path(spark, "dim_users_history")
    append_rows(versions.select(*columns), target)
    return spark.read.schema(versions.select(*columns).schema).parquet(target)


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per month, category and currency over the fact model after all batches."""
    rows, _ = followed(spark, base_dir)
    return bh.monthly_totals(mdl.fact_transactions(mdl.standardize_transactions(rows)))


def daily_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar day: whether the job ran, data came, the audit passed and rows were published."""
    rows, batches = followed(spark, base_dir)
    arrivals = read_table(spark, base_dir, "staged_transactions", ["batch_date", "ingested_at"])
    all_runs = runs(spark, base_dir)
    freshness = mon.freshness_log_rows(mon.run_freshness(all_runs, arrivals)).select("run_id", F.col("status").alias("freshness_status"))
    last = F.max(F.struct("attempt", "started_at", "run_id", "state", "freshness_status")).alias("last")
    ran = all_runs.join(freshness, "run_id", "left").groupBy("batch_date").agg(F.count(F.lit(1)).alias("attempts"), last)
    came = arrivals.groupBy("batch_date").agg(F.count(F.lit(1)).alias("staged_rows"))
    added = rows.filter("batch > 0").groupBy("batch").agg(F.count(F.lit(1)).alias("records_published"))
    days = ran.select("batch_date").union(came.select("batch_date")).agg(F.min("batch_date").alias("a"), F.max("batch_date").alias("b")).filter(
        "a is not null").select(F.explode(F.sequence("a", "b")).alias("batch_date"))
    report = days.join(ran, "batch_date", "left").join(came, "batch_date", "left").join(batches, "batch_date", "left").join(added, "batch", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    outcome = F.when(count("staged_rows") > 0, F.when(F.col("passed"), "passed").otherwise("blocked")).when(
        F.col("attempts").isNull(), "no_run").otherwise("no_batch")
    return report.select(
        "batch_date", count("attempts").alias("attempts"), F.col("last.state").alias("final_state"),
        F.col("last.freshness_status").alias("freshness_status"), count("staged_rows").alias("staged_rows"), outcome.alias("outcome"),
        count("records_published").alias("records_published"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports return, used by tests.  It
# compares every row of a user with every other one.
# --------------------------------------------------------------------------

BATCH_ROWS_SQL = f"""
SELECT *, DATE '0001-01-01' AS batch_date FROM published_transactions
UNION ALL SELECT *, processed_at::DATE FROM ({REPLAY_APPENDED_SQL})"""
_PLACED_SQL = f"""
placed AS (SELECT *, coalesce(transaction_date, TIMESTAMP '0001-01-01') AS day FROM ({BATCH_ROWS_SQL})),
pairs AS (SELECT n.batch_date, n.transaction_id AS new_id, o.transaction_id AS old_id
          FROM placed n JOIN placed o ON n.user_id = o.user_id AND o.batch_date < n.batch_date
           AND (o.day > n.day OR (o.day = n.day AND o.transaction_id > n.transaction_id))
          WHERE n.batch_date > DATE '0001-01-01')"""
_STAGED_DAYS_SQL = "SELECT DISTINCT batch_date FROM staged_transactions"
MODEL_DRIFT_SQL = f"""
WITH {_PLACED_SQL},
     p AS (SELECT batch_date, count(*) AS n FROM placed GROUP BY batch_date),
     d AS (SELECT batch_date, count(DISTINCT new_id) AS late, count(DISTINCT old_id) AS shifted FROM pairs GROUP BY batch_date)
SELECT s.batch_date, coalesce(n, 0)::BIGINT AS published_rows, coalesce(late, 0)::BIGINT AS late_rows, coalesce(shifted, 0)::BIGINT AS shifted_totals
FROM ({_STAGED_DAYS_SQL}) s LEFT JOIN p USING (batch_date) LEFT JOIN d USING (batch_date)"""
DAILY_MODEL_UPSERTS_SQL = f"""
WITH {_PLACED_SQL},
     touched AS (SELECT batch_date, user_id, count(*) AS added, sum(amount) AS added_sum FROM placed
                 WHERE batch_date > DATE '0001-01-01' GROUP BY batch_date, user_id),
     o AS (SELECT t.batch_date, t.user_id, t.added, t.added_sum, count(r.user_id) AS old, coalesce(sum(r.amount), 0) AS old_sum
           FROM touched t LEFT JOIN placed r ON r.user_id = t.user_id AND r.batch_date < t.batch_date
           GROUP BY t.batch_date, t.user_id, t.added, t.added_sum),
     m AS (SELECT p.batch_date, r.user_id, count(DISTINCT p.old_id) AS shifted FROM pairs p JOIN placed r ON r.transaction_id = p.old_id
           GROUP BY p.batch_date, r.user_id),
     c AS (SELECT o.batch_date, o.added, o.old,
                  CASE WHEN o.added_sum * o.old <> o.old_sum * o.added THEN o.old ELSE coalesce(m.shifted, 0) END AS changed
           FROM o LEFT JOIN m ON m.batch_date = o.batch_date AND m.user_id = o.user_id)
SELECT s.batch_date, count(c.added)::BIGINT AS users_rewritten, count(*) FILTER (WHERE c.old = 0)::BIGINT AS dimension_rows_inserted,
       count(*) FILTER (WHERE c.old > 0)::BIGINT AS dimension_rows_updated, coalesce(sum(c.added), 0)::BIGINT AS history_rows_inserted,
       coalesce(sum(c.changed), 0)::BIGINT AS history_rows_updated
FROM ({_STAGED_DAYS_SQL}) s LEFT JOIN c ON c.batch_date = s.batch_date GROUP BY s.batch_date"""
USER_DIMENSION_HISTORY_SQL = f"""
WITH r AS ({BATCH_ROWS_SQL}),
     v AS (SELECT user_id, batch_date, lead(batch_date) OVER (PARTITION BY user_id ORDER BY batch_date) AS valid_to
           FROM (SELECT DISTINCT user_id, batch_date FROM r))
SELECT v.user_id, CASE WHEN v.batch_date > DATE '0001-01-01' THEN v.batch_date END AS valid_from, v.valid_to,
       count(*)::BIGINT AS txn_count, sum(amount)::DECIMAL(28,2) AS total_amount, sum(amount)::DOUBLE / count(amount) AS avg_amount,
       min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date,
       count(DISTINCT lower(trim(product_category, ' ')))::BIGINT AS distinct_categories,
       count(DISTINCT upper(trim(currency, ' ')))::BIGINT AS distinct_currencies
FROM v JOIN r ON r.user_id = v.user_id AND r.batch_date <= v.batch_date GROUP BY v.user_id, v.batch_date, v.valid_to"""
MONTHLY_SALES_SQL = f"""
WITH g AS (
  SELECT date_trunc('month', transaction_date)::DATE AS month, lower(trim(product_category, ' ')) AS product_category,
         upper(trim(currency, ' ')) AS currency, count(*)::BIGINT AS transactions, count(DISTINCT user_id)::BIGINT AS buyers,
         sum(amount)::DECIMAL(28,2) AS total_amount
  FROM ({REPLAY_DAILY_BATCHES_SQL}) WHERE data_quality_score >= 0.7 GROUP BY 1, 2, 3)
SELECT *, total_amount::DOUBLE / nullif(sum(total_amount) OVER (PARTITION BY month, currency), 0)::DOUBLE AS share FROM g"""
DAILY_STATUS_REPORT_SQL = f"""
WITH b AS (SELECT batch_date FROM dag_runs UNION SELECT batch_date FROM staged_transactions),
     days AS (SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date FROM b),
     l AS (SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY attempt DESC, started_at DESC, run_id DESC) AS rn,
                  count(*) OVER (PARTITION BY batch_date) AS attempts FROM dag_runs),
     s AS (SELECT batch_date, count(*) AS n FROM staged_transactions GROUP BY batch_date),
     p AS (SELECT processed_at::DATE AS batch_date, count(*) AS n FROM ({REPLAY_APPENDED_SQL}) GROUP BY 1)
SELECT d.batch_date, coalesce(l.attempts, 0)::BIGINT AS attempts, l.state AS final_state, f.status AS freshness_status,
       coalesce(s.n, 0)::BIGINT AS staged_rows,
       CASE WHEN s.n > 0 THEN CASE WHEN g.passed THEN 'passed' ELSE 'blocked' END WHEN l.attempts IS NULL THEN 'no_run' ELSE 'no_batch' END AS outcome,
       coalesce(p.n, 0)::BIGINT AS records_published
FROM days d LEFT JOIN l ON l.batch_date = d.batch_date AND l.rn = 1 LEFT JOIN s ON s.batch_date = d.batch_date
LEFT JOIN p ON p.batch_date = d.batch_date LEFT JOIN ({AUDIT_GATE_SQL}) g ON g.batch_date = d.batch_date
LEFT JOIN ({MONITOR_FRESHNESS_RUNS_SQL}) f ON f.run_id = l.run_id"""
