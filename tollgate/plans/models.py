"""Model jobs: build the four analytical tables from the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import models as mdl
from tollgate.sources.tables import COMPRESSION, published
from tollgate.workspace import scratch_path


def standardize_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published rows with tidy text and a calendar day."""
    return mdl.standardize_transactions(published(spark, base_dir))


def enrich_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each published transaction with its user's running history."""
    return mdl.enrich_history(mdl.standardize_transactions(published(spark, base_dir)))


def fact_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched transactions with a quality score of at least 0.7."""
    return mdl.fact_transactions(enrich_history(spark, base_dir))


def user_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user; reads only columns that the enriched model passes on unchanged, so no history is computed."""
    return mdl.user_dimension(standardize_transactions(spark, base_dir))


def _write_counted(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written, observed during the write."""
    observation = Observation()
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return int(observation.get["rows"])


def build_models(published_df: DataFrame, targets: dict) -> dict:
    """Rebuild the four models from ``published_df`` into ``targets`` (name -> path).

    Every build is a full overwrite.  The enriched model is written once and
    read back by both of its consumers, so its windows run once.  Row counts
    are observed while writing, not by reading the tables again.  Any failure
    propagates and fails the whole job.  Returns row counts per model.
    """
    spark = published_df.sparkSession
    counts = {}
    stg = mdl.standardize_transactions(published_df)
    counts["stg_raw_transactions"] = _write_counted(stg, targets["stg_raw_transactions"])
    stg_saved = spark.read.parquet(targets["stg_raw_transactions"])
    counts["int_transactions_enriched"] = _write_counted(mdl.enrich_history(stg_saved), targets["int_transactions_enriched"])
    enriched = spark.read.parquet(targets["int_transactions_enriched"])
    counts["fct_transactions"] = _write_counted(mdl.fact_transactions(enriched), targets["fct_transactions"])
    counts["dim_users"] = _write_counted(mdl.user_dimension(enriched), targets["dim_users"])
    return {name: counts[name] for name in mdl.MODEL_NAMES}


def model_targets(spark: SparkSession) -> dict:
    root = scratch_path(spark, "models")
    schema_of = {"stg_raw_transactions": "staging", "int_transactions_enriched": "intermediate",
                 "fct_transactions": "analytics", "dim_users": "analytics"}
    return {name: f"{root}/{schema_of[name]}/{name}" for name in mdl.MODEL_NAMES}


def materialize_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild all four models from the published table and report their row counts."""
    counts = build_models(published(spark, base_dir), model_targets(spark))
    return spark.createDataFrame(list(counts.items()), "model_name STRING, row_count BIGINT")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the models hold, used by tests.
# --------------------------------------------------------------------------

def _standardized_sql(source: str) -> str:
    return f"""
SELECT transaction_id, user_id, lower(trim(product_category, ' ')) AS product_category, amount,
       upper(trim(currency, ' ')) AS currency, transaction_date, transaction_date::DATE AS transaction_day,
       upper(trim(status, ' ')) AS status, data_quality_score, ingested_at, processed_at
FROM ({source})"""


def _enriched_sql(source: str) -> str:
    return f"""
SELECT *,
       row_number() OVER u AS txn_number,
       sum(amount) OVER (u ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(28,2) AS running_total,
       lag(amount) OVER u AS previous_amount,
       (transaction_day - lag(transaction_day) OVER u)::INTEGER AS days_since_previous,
       (sum(amount) OVER (PARTITION BY user_id))::DOUBLE / count(amount) OVER (PARTITION BY user_id) AS user_avg_amount
FROM ({_standardized_sql(source)})
WINDOW u AS (PARTITION BY user_id ORDER BY transaction_date ASC NULLS FIRST, transaction_id ASC NULLS FIRST)"""


def _dimension_sql(source: str) -> str:
    return f"""
SELECT user_id, count(*)::BIGINT AS txn_count, sum(amount)::DECIMAL(28,2) AS total_amount,
       sum(amount)::DOUBLE / count(amount) AS avg_amount,
       min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date,
       count(DISTINCT product_category)::BIGINT AS distinct_categories,
       count(DISTINCT currency)::BIGINT AS distinct_currencies
FROM ({_standardized_sql(source)}) GROUP BY user_id"""


STANDARDIZE_TRANSACTIONS_SQL = _standardized_sql("SELECT * FROM published_transactions")
ENRICH_HISTORY_SQL = _enriched_sql("SELECT * FROM published_transactions")
FACT_TRANSACTIONS_SQL = f"SELECT * FROM ({ENRICH_HISTORY_SQL}) WHERE data_quality_score >= 0.7"
USER_DIMENSION_SQL = _dimension_sql("SELECT * FROM published_transactions")
MATERIALIZE_MODELS_SQL = """
SELECT 'stg_raw_transactions' AS model_name, count(*)::BIGINT AS row_count FROM published_transactions
UNION ALL SELECT 'int_transactions_enriched', count(*)::BIGINT FROM published_transactions
UNION ALL SELECT 'fct_transactions', count(*) FILTER (WHERE data_quality_score >= 0.7)::BIGINT FROM published_transactions
UNION ALL SELECT 'dim_users', count(*)::BIGINT FROM (SELECT DISTINCT user_id FROM published_transactions)"""
