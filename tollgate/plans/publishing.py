"""Publishing jobs: which staged rows are eligible, how they are masked, and what is new."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import masking as m
from tollgate.functions.timestamps import ntz_literal
from tollgate.operators import publish as pub
from tollgate.plans.config import as_date, as_datetime, first_batch_date, masking_ruleset, run_time
from tollgate.schemas import PUBLISHED_COLUMNS, STAGED_COLUMNS
from tollgate.sources.api_log import json_object_doc, variant_type
from tollgate.sources.tables import published, published_key_scan, read_table, staged, table_path

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, 0, 0)


def filter_publishable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows eligible for publishing: COMPLETED, positive amount, known user."""
    return pub.filter_publishable(staged(spark, base_dir))


def stamp_rows(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, score: float = 1.0) -> DataFrame:
    """Eligible rows with the constant quality score and the run's processing time."""
    return pub.stamp_rows(pub.filter_publishable(staged(spark, base_dir)), as_datetime(as_of), score)


def mask_columns(spark: SparkSession, base_dir: str, ruleset: str = "default") -> DataFrame:
    """Eligible rows masked as a named rule set directs; a bad rule set fails the job."""
    rules = masking_ruleset(spark, base_dir, ruleset)
    return pub.mask_columns(pub.filter_publishable(staged(spark, base_dir)), rules).select(*STAGED_COLUMNS)


def mask_hash_ids(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Each staged row's transaction id as a salted SHA-256, stable across runs; by default with the default rule set's salt."""
    if salt is None:
        salt = next(r.options["salt"] for r in masking_ruleset(spark, base_dir) if r.column == "transaction_id" and r.method == m.HASH)
    df = read_table(spark, base_dir, "staged_transactions", ["ingest_seq", "transaction_id"])
    return df.select("ingest_seq", m.hash_column(F.col("transaction_id"), salt).alias("masked_id"))


def mask_truncate_dates(spark: SparkSession, base_dir: str, unit: str = "day") -> DataFrame:
    """Each staged row's transaction time truncated to the day (or hour)."""
    if unit not in m.TRUNCATE_UNITS:
        raise m.MaskingError(f"unsupported unit {unit!r}")
    df = read_table(spark, base_dir, "staged_transactions", ["ingest_seq", "transaction_date"])
    return df.select(
        "ingest_seq",
        m.truncate_time_column(F.col("transaction_date"), unit, df.schema["transaction_date"].dataType).alias("masked_date"),
    )


def mask_redact(spark: SparkSession, base_dir: str, column: str = "product_category") -> DataFrame:
    """A text column redacted character by character, keeping shape and length."""
    df = read_table(spark, base_dir, "staged_transactions", ["ingest_seq", column])
    return df.select("ingest_seq", m.redact_column(F.col(column)).alias("redacted"))


def dedup_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (batch, transaction id), the earliest-arriving one."""
    return pub.dedup_by_key(staged(spark, base_dir), ["batch_date", "transaction_id"])


def masked_candidates(staged_df: DataFrame, rules: list) -> DataFrame:
    """Eligible rows, masked, deduplicated per (batch, masked id); ten staged columns."""
    eligible = pub.filter_publishable(staged_df)
    masked = pub.mask_columns(eligible, rules)
    return pub.dedup_by_key(masked, ["batch_date", "transaction_id"])


def new_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked candidate rows of every batch whose key is not yet in the published table."""
    keys = published_key_scan(spark, table_path(base_dir, "published_transactions"))
    return pub.new_rows(masked_candidates(staged(spark, base_dir), masking_ruleset(spark, base_dir)), keys).select(*STAGED_COLUMNS)


def publish_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: rows published, rows filtered, keys already published, approval rate."""
    stg = staged(spark, base_dir)
    keys = published_key_scan(spark, table_path(base_dir, "published_transactions"))
    candidates = masked_candidates(stg, masking_ruleset(spark, base_dir))
    new = pub.new_rows(candidates, keys)
    return pub.publish_metrics(stg, candidates, new)


def ignored_resends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible ids resent with changed values, which insert-only publishing ignores."""
    return pub.ignored_resends(staged(spark, base_dir))


def batch_publish_rows(staged_batch: DataFrame, published_keys: DataFrame, as_of: dt.datetime,
                       rules: list, score: float = 1.0) -> DataFrame:
    """The masked, stamped rows one batch would append: P1, P2, P3, A1 and J1 in order."""
    candidates = pub.publish_candidates(staged_batch, ntz_literal(as_of), rules, score, by=())
    return pub.new_rows(candidates, published_keys).select(*PUBLISHED_COLUMNS)


def publish_batch(spark: SparkSession, base_dir: str, batch_date=None, as_of=None, ruleset: str = "default") -> DataFrame:
    """Exactly the rows one batch would append to the published table."""
    stg = staged(spark, base_dir)
    d = as_date(batch_date) if batch_date is not None else first_batch_date(stg)
    t = as_datetime(as_of) if as_of is not None else run_time(d)
    rules = masking_ruleset(spark, base_dir, ruleset)
    keys = published_key_scan(spark, table_path(base_dir, "published_transactions"))
    return batch_publish_rows(stg.filter(F.col("batch_date") == F.lit(d)), keys, t, rules)


def masking_rules_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every masking rule checked against the staged schema before any publish uses it.

    The checks are Spark expressions over the rule table: the first problem
    of unknown column, unknown method, a non-hash method on the key, or bad
    options (not a JSON object, a hash without a text salt, an unsupported
    truncation unit).
    """
    rules = read_table(spark, base_dir, "masking_rules")
    opts = F.coalesce(F.col("options"), F.lit("{}"))
    parsed = json_object_doc(opts)
    option_type = lambda name: variant_type(F.variant_get(parsed, f"$.{name}", "variant"))
    salt_is_text = F.coalesce(option_type("salt") == "STRING", F.lit(False))
    known_unit = option_type("unit").isNull() | (
        (option_type("unit") == "STRING") & F.variant_get(parsed, "$.unit", "string").isin(*m.TRUNCATE_UNITS))
    key_methods = F.create_map(*[x for k, v in m.KEY_METHODS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    allowed_on_col = F.coalesce(key_methods[F.col("column_name")], F.array(*map(F.lit, m.METHODS)))
    problem = (
        F.when(~F.col("column_name").isin(*STAGED_COLUMNS), F.lit("unknown_column"))
        .when(~F.col("method").isin(*m.METHODS), F.lit("unknown_method"))
        .when(~F.array_contains(allowed_on_col, F.col("method")), F.lit("key_not_hashed"))
        .when(parsed.isNull(), F.lit("bad_options"))
        .when((F.col("method") == m.HASH) & ~salt_is_text, F.lit("bad_options"))
        .when((F.col("method") == m.TRUNCATE_TIME) & ~known_unit, F.lit("bad_options"))
    )
    return rules.select("ruleset", "rule_no", problem.isNull().alias("valid"), problem.alias("problem"))


def published_key_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the key column of the whole published table, read in parallel."""
    return published_key_scan(spark, table_path(base_dir, "published_transactions"))


__all__ = [
    "filter_publishable", "stamp_rows", "mask_columns", "mask_hash_ids", "mask_truncate_dates", "mask_redact",
    "dedup_by_key", "new_rows", "publish_metrics", "ignored_resends", "publish_batch", "masking_rules_validation",
    "published_key_scan_job", "batch_publish_rows", "masked_candidates", "published",
]


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the publishing queries return, used by tests.
# --------------------------------------------------------------------------

ELIGIBLE_SQL = "status = 'COMPLETED' AND amount > 0 AND user_id IS NOT NULL"
MASKED_ELIGIBLE_SQL = f"""
SELECT sha256('fixture-salt' || transaction_id) AS transaction_id, user_id, product_category, amount, currency,
       date_trunc('day', transaction_date)::TIMESTAMP AS transaction_date, status, ingested_at, ingest_seq, batch_date
FROM staged_transactions WHERE {ELIGIBLE_SQL}"""
DEDUPED_MASKED_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_date, transaction_id ORDER BY ingest_seq) AS rn
  FROM ({MASKED_ELIGIBLE_SQL})) WHERE rn = 1"""

FILTER_PUBLISHABLE_SQL = f"SELECT * FROM staged_transactions WHERE {ELIGIBLE_SQL}"
STAMP_ROWS_SQL = f"""
SELECT *, 1.0::DOUBLE AS data_quality_score, TIMESTAMP '2026-04-01 00:00:00' AS processed_at
FROM staged_transactions WHERE {ELIGIBLE_SQL}"""
MASK_HASH_IDS_SQL = "SELECT ingest_seq, sha256('fixture-salt' || transaction_id) AS masked_id FROM staged_transactions"
MASK_TRUNCATE_DATES_SQL = """
SELECT ingest_seq, date_trunc('day', transaction_date)::TIMESTAMP AS masked_date FROM staged_transactions"""
DEDUP_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_date, transaction_id ORDER BY ingest_seq) AS rn
  FROM staged_transactions) WHERE rn = 1"""
NEW_ROWS_SQL = f"""
SELECT * FROM ({DEDUPED_MASKED_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM published_transactions p WHERE p.transaction_id = d.transaction_id)"""
PUBLISH_METRICS_SQL = f"""
WITH t AS (SELECT batch_date, count(*) AS total FROM staged_transactions GROUP BY ALL),
     n AS (SELECT batch_date, count(*) AS c FROM ({NEW_ROWS_SQL}) GROUP BY ALL),
     d AS (SELECT batch_date, count(DISTINCT transaction_id) AS c FROM ({MASKED_ELIGIBLE_SQL}) e
           WHERE transaction_id IN (SELECT transaction_id FROM published_transactions) GROUP BY ALL)
SELECT t.batch_date, total::BIGINT AS total_records, coalesce(n.c, 0)::BIGINT AS records_published,
       (total - coalesce(n.c, 0))::BIGINT AS records_filtered, coalesce(d.c, 0)::BIGINT AS duplicate_records,
       CASE WHEN coalesce(n.c, 0) = 0 THEN 0.0
            ELSE ((coalesce(n.c, 0) * 20000 + total) // (2 * total)) / 100.0 END::DOUBLE AS approval_rate
FROM t LEFT JOIN n USING (batch_date) LEFT JOIN d USING (batch_date)"""
IGNORED_RESENDS_SQL = f"""
WITH v AS (SELECT DISTINCT transaction_id, user_id, product_category, amount, currency, transaction_date, status
           FROM staged_transactions WHERE {ELIGIBLE_SQL} AND transaction_id IS NOT NULL),
     s AS (SELECT transaction_id, min(ingest_seq) AS first_ingest_seq, min(batch_date) AS first_batch,
                  max(batch_date) AS last_batch
           FROM staged_transactions WHERE {ELIGIBLE_SQL} AND transaction_id IS NOT NULL GROUP BY ALL)
SELECT s.transaction_id, first_ingest_seq::BIGINT AS first_ingest_seq, count(*)::BIGINT AS versions, first_batch, last_batch
FROM s JOIN v USING (transaction_id) GROUP BY ALL HAVING count(*) > 1"""
PUBLISH_BATCH_SQL = f"""
WITH dd AS (SELECT min(batch_date) AS d FROM staged_transactions)
SELECT transaction_id, user_id, product_category, amount, currency, transaction_date, status, ingested_at, ingest_seq,
       1.0::DOUBLE AS data_quality_score, (batch_date + INTERVAL 1 HOUR)::TIMESTAMP AS processed_at
FROM ({NEW_ROWS_SQL}) WHERE batch_date = (SELECT d FROM dd)"""
PUBLISHED_KEY_SCAN_SQL = "SELECT transaction_id FROM published_transactions"
MASKING_RULES_VALIDATION_SQL = f"""
SELECT ruleset, rule_no, problem IS NULL AS valid, problem FROM (
  SELECT ruleset, rule_no, CASE
    WHEN column_name NOT IN ({", ".join(f"'{c}'" for c in STAGED_COLUMNS)}) THEN 'unknown_column'
    WHEN method NOT IN ('hash', 'truncate_time', 'redact') THEN 'unknown_method'
    WHEN column_name = 'transaction_id' AND method <> 'hash' THEN 'key_not_hashed'
    WHEN options IS NOT NULL AND coalesce(json_type(try_cast(options AS JSON)), '') <> 'OBJECT' THEN 'bad_options'
    WHEN method = 'hash' AND coalesce(json_type(try_cast(options AS JSON), '$.salt'), '') <> 'VARCHAR' THEN 'bad_options'
    WHEN method = 'truncate_time'
         AND coalesce(json_extract_string(try_cast(options AS JSON), '$.unit'), 'day') NOT IN ('day', 'hour')
      THEN 'bad_options'
  END AS problem
  FROM masking_rules)"""
MASK_COLUMNS_SQL = MASKED_ELIGIBLE_SQL
MASK_REDACT_SQL = r"""
SELECT ingest_seq,
       regexp_replace(regexp_replace(regexp_replace(product_category, '\p{Lu}', 'X', 'g'), '\p{Ll}', 'x', 'g'),
                      '\p{Nd}', 'n', 'g') AS redacted
FROM staged_transactions"""
