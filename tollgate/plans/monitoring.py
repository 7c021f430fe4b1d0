"""Monitoring jobs: freshness, late arrivals, approximate profiles and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import monitoring as mon
from tollgate.sources.tables import append_rows, read_table, staged
from tollgate.workspace import materialize, scratch_path

FRESHNESS_OFFSETS = (-3600, 0, 5400, 7200, 21600, 86400, 86401)


def runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dag_runs")


def last_ingestion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run that checked freshness: the latest arrival of its batch within 24 h before the check."""
    stg = read_table(spark, base_dir, "staged_transactions", ["batch_date", "ingested_at"])
    return mon.run_freshness(runs(spark, base_dir), stg).select("run_id", "last_ingestion")


def freshness_status(spark: SparkSession, base_dir: str, offsets=FRESHNESS_OFFSETS) -> DataFrame:
    """Freshness status at the 2 h, 6 h and 24 h boundaries around the latest arrival."""
    stg = read_table(spark, base_dir, "staged_transactions", ["ingested_at"])
    return mon.freshness_at_offsets(stg, offsets)


def monitor_freshness_runs(spark: SparkSession, base_dir: str, log_target: str | None = None) -> DataFrame:
    """Classify each run's freshness at its own check time and append the freshness log rows."""
    stg = read_table(spark, base_dir, "staged_transactions", ["batch_date", "ingested_at"])
    rows = materialize(mon.freshness_log_rows(mon.run_freshness(runs(spark, base_dir), stg)))
    append_rows(rows, log_target or scratch_path(spark, "freshness_log"))
    return rows


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: late, future-dated and undated transactions, and late eligible rows."""
    return mon.late_arrival_report(staged(spark, base_dir))


def approx_distinct_users_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users and ids per batch (HyperLogLog++, about 1 % standard error)."""
    stg = read_table(spark, base_dir, "staged_transactions", ["batch_date", "user_id", "transaction_id"])
    return mon.approx_distinct_per_batch(stg)


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amount per batch."""
    stg = read_table(spark, base_dir, "staged_transactions", ["batch_date", "amount"])
    return mon.approx_quantiles_per_batch(stg)


def batch_anomalies(spark: SparkSession, base_dir: str, window: int = 14, threshold: float = 3.0) -> DataFrame:
    """Batches whose volume, amounts or missing values stray from the batches before them."""
    return mon.batch_anomalies(staged(spark, base_dir), window, threshold)


def record_lineage(spark: SparkSession, base_dir: str, log_target: str | None = None) -> DataFrame:
    """The declared lineage graph for every run, appended to the lineage log in one write."""
    rows = mon.lineage_log_rows(runs(spark, base_dir))
    append_rows(rows, log_target or scratch_path(spark, "lineage_log"))
    return rows


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the monitoring queries return, used by tests.
# --------------------------------------------------------------------------

LAST_INGESTION_SQL = """
SELECT r.run_id,
       (SELECT max(s.ingested_at) FROM staged_transactions s
        WHERE s.batch_date = r.batch_date AND s.ingested_at >= r.checked_at - INTERVAL 24 HOUR) AS last_ingestion
FROM dag_runs r WHERE r.checked_at IS NOT NULL"""
MONITOR_FRESHNESS_RUNS_SQL = f"""
WITH l AS ({LAST_INGESTION_SQL}),
     f AS (SELECT r.run_id, r.checked_at AS as_of, l.last_ingestion AS last,
                  (epoch_us(r.checked_at) - epoch_us(l.last_ingestion)) / 3600000000.0 AS lag
           FROM dag_runs r JOIN l USING (run_id))
SELECT run_id, 'audit.raw_transactions' AS table_name, as_of - INTERVAL 2 HOUR AS expected_arrival_time,
       last AS actual_arrival_time, lag::DOUBLE AS freshness_lag,
       CASE WHEN lag IS NULL THEN 'MISSING' WHEN lag < 2 THEN 'FRESH' WHEN lag < 6 THEN 'STALE' ELSE 'MISSING' END AS status,
       120 AS threshold_minutes
FROM f"""
LATE_ARRIVAL_REPORT_SQL = """
SELECT batch_date, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE transaction_date < batch_date::TIMESTAMP - INTERVAL 48 HOUR)::BIGINT AS late_rows,
       count(*) FILTER (WHERE transaction_date > ingested_at)::BIGINT AS future_rows,
       count(*) FILTER (WHERE transaction_date IS NULL)::BIGINT AS undated_rows,
       greatest(0, coalesce(max(floor((epoch_us(batch_date::TIMESTAMP) - epoch_us(transaction_date)) / 86400000000.0)), 0))::INTEGER
         AS max_lateness_days,
       count(*) FILTER (WHERE transaction_date < batch_date::TIMESTAMP - INTERVAL 48 HOUR
                          AND status = 'COMPLETED' AND amount > 0 AND user_id IS NOT NULL)::BIGINT AS late_publishable
FROM staged_transactions GROUP BY batch_date"""
FRESHNESS_STATUS_SQL = """
WITH l AS (SELECT max(ingested_at) AS latest FROM staged_transactions),
     o AS (SELECT unnest([-3600, 0, 5400, 7200, 21600, 86400, 86401]) AS offset_seconds),
     f AS (SELECT offset_seconds,
                  CASE WHEN latest >= latest + to_seconds(offset_seconds) - INTERVAL 24 HOUR
                       THEN offset_seconds / 3600.0 END AS lag
           FROM l, o)
SELECT offset_seconds::BIGINT AS offset_seconds, lag::DOUBLE AS lag_hours,
       CASE WHEN lag IS NULL THEN 'MISSING' WHEN lag < 2 THEN 'FRESH' WHEN lag < 6 THEN 'STALE' ELSE 'MISSING' END
         AS status
FROM f"""
_NULL_SHARES_SQL = "".join(
    f" UNION ALL SELECT batch_date, 'null_share:{c}', count(*) FILTER (WHERE {c} IS NULL)::DOUBLE / count(*) FROM staged_transactions GROUP BY batch_date"
    for c in mon.PROFILED_COLUMNS)
BATCH_ANOMALIES_SQL = f"""
WITH m AS (
  SELECT batch_date, 'row_count' AS metric, count(*)::DOUBLE AS value FROM staged_transactions GROUP BY batch_date
  UNION ALL SELECT batch_date, 'mean_amount', sum(amount)::DOUBLE / nullif(count(amount), 0) FROM staged_transactions GROUP BY batch_date
  UNION ALL SELECT batch_date, 'publishable_share', count(*) FILTER (WHERE status = 'COMPLETED' AND amount > 0 AND user_id IS NOT NULL)::DOUBLE / count(*)
            FROM staged_transactions GROUP BY batch_date{_NULL_SHARES_SQL}),
     n AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY batch_date) AS rn FROM m),
     b AS (SELECT a.batch_date, a.metric, a.value, count(e.value) = 14 AND a.value IS NOT NULL AS complete, min(e.value) = max(e.value) AS equal,
                  min(e.value) AS least, avg(e.value) AS mean, stddev_samp(e.value) AS sd
           FROM n a LEFT JOIN n e ON e.metric = a.metric AND e.rn BETWEEN a.rn - 14 AND a.rn - 1 GROUP BY a.batch_date, a.metric, a.value)
SELECT batch_date, metric, value, CASE WHEN complete THEN CASE WHEN equal THEN least ELSE mean END END AS baseline_mean,
       CASE WHEN complete THEN CASE WHEN equal THEN 0 ELSE sd END END::DOUBLE AS baseline_sd,
       CASE WHEN complete THEN CASE WHEN equal THEN value <> least ELSE abs(value - mean) > 3 * sd END END AS anomalous
FROM b"""
