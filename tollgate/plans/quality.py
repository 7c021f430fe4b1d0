"""Audit jobs over the staged table: single checks, suites, the gate and its log.

Every job audits all staged batches at once, grouped by ``batch_date``: one
scan of the staged table answers every batch, instead of one job per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.operators import quality as q
from tollgate.plans.config import CRITICAL_SUITE, WARNING_SUITE, suite, suites
from tollgate.schemas import STAGED_SCHEMA
from tollgate.sources.tables import append_rows, read_table, staged
from tollgate.workspace import materialize, scratch_path

CHECK_COLUMNS = ("batch_date", "considered", "unexpected_count", "success")


def run_check(df: DataFrame, expectation_type: str, kwargs: dict, columns=CHECK_COLUMNS) -> DataFrame:
    """Evaluate one expectation per batch and keep the check's columns."""
    one = q.Suite(expectation_type, (q.Expectation(1, expectation_type, kwargs),))
    return q.evaluate_suite(df, one).select(*columns)


def _kwargs(**params) -> dict:
    return {k: v for k, v in params.items() if v is not None}


def check_not_null(spark: SparkSession, base_dir: str, column: str = "amount", mostly: float = 1) -> DataFrame:
    """Null values of one column per staged batch."""
    return run_check(staged(spark, base_dir), "not_null", _kwargs(column=column, mostly=mostly))


def check_in_set(spark: SparkSession, base_dir: str, column: str = "currency", values=("USD", "EUR"),
                 mostly: float = 1) -> DataFrame:
    """Values outside an allowed set (exact, case- and space-sensitive) per staged batch."""
    return run_check(staged(spark, base_dir), "in_set", _kwargs(column=column, values=list(values), mostly=mostly))


def check_between(spark: SparkSession, base_dir: str, column: str = "amount", min=0.01, max=1000000,
                  mostly: float = 1) -> DataFrame:
    """Values outside inclusive bounds, compared as exact decimals, per staged batch."""
    return run_check(staged(spark, base_dir), "between", _kwargs(column=column, min=min, max=max, mostly=mostly))


def check_matches(spark: SparkSession, base_dir: str, column: str = "transaction_id",
                  regex: str = "^TX-[0-9]{12}$", mostly: float = 1) -> DataFrame:
    """Text values in which a regular expression finds no match, per staged batch."""
    return run_check(staged(spark, base_dir), "matches", _kwargs(column=column, regex=regex, mostly=mostly))


def check_length_between(spark: SparkSession, base_dir: str, column: str = "product_category", min=1, max=64,
                         mostly: float = 1) -> DataFrame:
    """Text values whose length in characters is outside bounds, per staged batch."""
    return run_check(staged(spark, base_dir), "length_between", _kwargs(column=column, min=min, max=max, mostly=mostly))


def check_pair_compare(spark: SparkSession, base_dir: str, left: str = "transaction_date", op: str = "<=",
                       right: str = "ingested_at", mostly: float = 1) -> DataFrame:
    """Rows where a comparison between two columns is false, per staged batch."""
    return run_check(staged(spark, base_dir), "pair_compare", _kwargs(left=left, op=op, right=right, mostly=mostly))


def check_unique(spark: SparkSession, base_dir: str, columns=("transaction_id",), mostly: float = 1) -> DataFrame:
    """Rows whose key occurs more than once in their batch, all copies counted."""
    return run_check(staged(spark, base_dir), "unique", _kwargs(columns=list(columns), mostly=mostly))


def check_row_count_between(spark: SparkSession, base_dir: str, min=1, max=None) -> DataFrame:
    """Whether each staged batch holds a number of rows within bounds."""
    return run_check(staged(spark, base_dir), "row_count_between", _kwargs(min=min, max=max))


def check_stat_between(spark: SparkSession, base_dir: str, column: str = "amount", stat: str = "avg",
                       min=1, max=5000) -> DataFrame:
    """Whether a column statistic of each staged batch lies within bounds."""
    return run_check(staged(spark, base_dir), "stat_between", _kwargs(column=column, stat=stat, min=min, max=max),
                     ("batch_date", "considered", "stat_value", "unexpected_count", "success"))


def check_has_column(spark: SparkSession, base_dir: str, column: str = "merchant_id", type: str | None = None) -> DataFrame:
    """Whether the staged schema holds a column (of a type); decided from the schema, no rows read."""
    df = staged(spark, base_dir)
    found = column in df.columns and (type is None or df.schema[column].dataType == T.DataType.fromDDL(type))
    return df.select("batch_date").distinct().select(
        "batch_date",
        F.lit(None).cast("long").alias("considered"),
        F.lit(None).cast("long").alias("unexpected_count"),
        F.lit(bool(found)).alias("success"),
    )


def evaluate_suite(spark: SparkSession, base_dir: str, suite_name: str = WARNING_SUITE) -> DataFrame:
    """Every expectation of a suite against every staged batch: success and unexpected rows."""
    return q.evaluate_suite(staged(spark, base_dir), suite(spark, base_dir, suite_name)).select(
        "batch_date", "check_no", "expectation_type", "success", "unexpected_count"
    )


def summarize_suite(spark: SparkSession, base_dir: str, suite_name: str = WARNING_SUITE) -> DataFrame:
    """One summary per batch: success, counts, rate and failure messages in suite order."""
    return q.summarize_suite(staged(spark, base_dir), suite(spark, base_dir, suite_name))


def null_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without a user and rows without a transaction id per staged batch, in one pass."""
    return q.null_key_counts(staged(spark, base_dir))


def audit(spark: SparkSession, base_dir: str, critical: str = CRITICAL_SUITE, warning: str = WARNING_SUITE) -> DataFrame:
    loaded = suites(spark, base_dir)
    return q.audit_table(staged(spark, base_dir), q.get_suite(loaded, critical), q.get_suite(loaded, warning))


def audit_gate(spark: SparkSession, base_dir: str, critical: str = CRITICAL_SUITE, warning: str = WARNING_SUITE) -> DataFrame:
    """Per batch: may publishing proceed, and if not, why."""
    return audit(spark, base_dir, critical, warning).select(
        "batch_date", "passed", "reason",
        F.col("crit_success").alias("critical_success"), F.col("warn_success").alias("warning_success"),
    )


def combined_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passed checks over both suites together, for each passing batch."""
    return audit(spark, base_dir).filter("passed").select(
        "batch_date",
        F.col("combined_total").alias("total_expectations"),
        F.col("combined_failed").alias("total_failed"),
        F.col("combined_rate").alias("success_rate"),
        F.col("crit_success").alias("critical_success"),
        F.col("warn_success").alias("warning_success"),
    )


def validation_log(spark: SparkSession, base_dir: str, log_target: str | None = None) -> DataFrame:
    """Append each batch's audit to the validation log table and return the rows written."""
    rows = materialize(q.validation_log_rows(audit(spark, base_dir), CRITICAL_SUITE))
    append_rows(rows, log_target or scratch_path(spark, "validation_log"))
    return rows


def audit_batches(spark: SparkSession, base_dir: str, log_target: str | None = None) -> DataFrame:
    """Audit every staged batch, append its validation log rows, then report the verdicts.

    The audit (one small row per batch) is checkpointed so the log write and
    the returned verdicts come from the same computation; the log is written
    before any verdict is returned.
    """
    result = materialize(audit(spark, base_dir))
    log_target = log_target or scratch_path(spark, "validation_log")
    append_rows(q.validation_log_rows(result, CRITICAL_SUITE), log_target)
    blocked_on_keys = F.coalesce(F.col("reason").isin("null_user_id", "null_transaction_id"), F.lit(False))
    return result.select(
        "batch_date",
        F.col("passed").alias("audit_passed"),
        F.col("reason").alias("blocked_reason"),
        "null_users",
        "null_ids",
        F.col("crit_total_expectations").alias("critical_total"),
        F.col("crit_failed_count").alias("critical_failed"),
        F.col("warn_total_expectations").alias("warning_total"),
        F.col("warn_failed_count").alias("warning_failed"),
        F.when(F.col("passed"), F.col("combined_rate"))
        .when(~blocked_on_keys, F.col("crit_success_rate")).alias("success_rate"),
    )


def empty_batch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit an empty batch with every configured suite: each must fail with one message.

    The empty batch is the staged table restricted to rows with no batch date,
    of which there are none, so it has exactly the staged schema.
    """
    batch = staged(spark, base_dir).filter(F.col("batch_date").isNull())
    loaded = suites(spark, base_dir)
    parts = []
    for name in sorted(loaded):
        summary = q.summarize_suite(batch, loaded[name], by=())
        parts.append(summary.select(
            F.lit(name).alias("suite_name"), "success", "total_expectations", "passed_count", "failed_count",
            "success_rate", F.size("failed_expectations").alias("message_count"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def suite_config_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Static validation of every configured expectation, computed with Spark expressions.

    The kind registry (ten rows) is joined to the suite table; argument
    names come from the kwargs JSON object as map keys.
    """
    spark_schema_cols = list(STAGED_SCHEMA.fieldNames())
    kinds = spark.createDataFrame(
        [(k.name, list(k.required), list(k.accepted), list(k.column_args)) for k in q.KINDS.values()],
        "kind STRING, required ARRAY<STRING>, accepted ARRAY<STRING>, column_args ARRAY<STRING>",
    )
    exps = read_table(spark, base_dir, "expectation_suites").filter(F.col("expectation_type").isNotNull())
    args = F.coalesce(F.from_json("kwargs", "map<string,string>"), F.create_map().cast("map<string,string>"))
    exps = exps.withColumn("_args", args).withColumn("_keys", F.map_keys("_args"))
    joined = exps.join(F.broadcast(kinds), exps["expectation_type"] == kinds["kind"], "left")
    known = F.col("kind").isNotNull()
    empty = F.array().cast("array<string>")

    def arg_columns(name):
        value = F.col("_args")[name]
        as_list = F.from_json(value, "array<string>")
        return F.when(F.array_contains(F.col("column_args"), name),
                      F.when(F.col("expectation_type") == "unique", F.coalesce(as_list, empty))
                      .otherwise(F.when(value.isNotNull(), F.array(value)).otherwise(empty))).otherwise(empty)

    named = F.array_distinct(F.concat(arg_columns("column"), arg_columns("left"), arg_columns("right"), arg_columns("columns")))
    schema_cols = F.array(*[F.lit(c) for c in spark_schema_cols])
    return joined.select(
        "suite_name",
        "check_no",
        known.alias("known"),
        F.when(known, F.array_sort(F.array_except("required", "_keys"))).otherwise(empty).alias("missing_args"),
        F.when(known, F.array_sort(F.array_except(named, schema_cols))).otherwise(empty).alias("unknown_columns"),
        F.when(known, F.array_sort(F.array_except("_keys", "accepted"))).otherwise(empty).alias("ignored_args"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the single checks return, used by tests.
# --------------------------------------------------------------------------

def _row_check_sql(considered: str, unexpected: str) -> str:
    return f"""
SELECT batch_date,
       count(*) FILTER (WHERE {considered})::BIGINT AS considered,
       count(*) FILTER (WHERE {considered} AND {unexpected})::BIGINT AS unexpected_count,
       count(*) FILTER (WHERE {considered} AND {unexpected}) = 0 AS success
FROM staged_transactions GROUP BY batch_date"""


CHECK_NOT_NULL_SQL = _row_check_sql("TRUE", "amount IS NULL")
CHECK_IN_SET_SQL = _row_check_sql("currency IS NOT NULL", "currency NOT IN ('USD', 'EUR')")
CHECK_BETWEEN_SQL = _row_check_sql("amount IS NOT NULL", "(amount < 0.01 OR amount > 1000000)")
CHECK_MATCHES_SQL = _row_check_sql("transaction_id IS NOT NULL", "NOT regexp_matches(transaction_id, '^TX-[0-9]{12}$')")
CHECK_LENGTH_BETWEEN_SQL = _row_check_sql(
    "product_category IS NOT NULL", "(length(product_category) < 1 OR length(product_category) > 64)")
CHECK_PAIR_COMPARE_SQL = _row_check_sql(
    "transaction_date IS NOT NULL AND ingested_at IS NOT NULL", "NOT (transaction_date <= ingested_at)")
CHECK_UNIQUE_SQL = """
WITH k AS (SELECT batch_date, transaction_id, count(*) AS c FROM staged_transactions
           WHERE transaction_id IS NOT NULL GROUP BY ALL),
     b AS (SELECT batch_date, count(*) FILTER (WHERE transaction_id IS NOT NULL) AS n FROM staged_transactions GROUP BY ALL),
     u AS (SELECT batch_date, sum(c) FILTER (WHERE c > 1) AS dup FROM k GROUP BY ALL)
SELECT b.batch_date, n::BIGINT AS considered, coalesce(dup, 0)::BIGINT AS unexpected_count,
       coalesce(dup, 0) = 0 AS success
FROM b LEFT JOIN u USING (batch_date)"""
CHECK_ROW_COUNT_BETWEEN_SQL = """
SELECT batch_date, count(*)::BIGINT AS considered, NULL::BIGINT AS unexpected_count, count(*) >= 1 AS success
FROM staged_transactions GROUP BY batch_date"""
CHECK_STAT_BETWEEN_SQL = """
SELECT batch_date, count(amount)::BIGINT AS considered, avg(amount)::DOUBLE AS stat_value,
       NULL::BIGINT AS unexpected_count, coalesce(avg(amount) BETWEEN 1 AND 5000, FALSE) AS success
FROM staged_transactions GROUP BY batch_date"""
NULL_KEY_COUNTS_SQL = """
SELECT batch_date, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_users,
       count(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS null_ids
FROM staged_transactions GROUP BY batch_date"""


def validation_trend(spark: SparkSession, base_dir: str, suite_names=(CRITICAL_SUITE, WARNING_SUITE)) -> DataFrame:
    """Per configured check: over how many batches it ran, how often it failed, and when.

    Every named suite is evaluated over every staged batch in one grouped pass
    per suite; the per-batch outcomes are then summarised per check.
    """
    stg = staged(spark, base_dir)
    loaded = suites(spark, base_dir)
    parts = []
    for name in suite_names:
        results = q.evaluate_suite(stg, q.get_suite(loaded, name))
        failed = ~F.col("success")
        parts.append(results.groupBy("check_no", "expectation_type").agg(
            F.count(F.lit(1)).alias("batches"),
            F.count_if(failed).alias("failed_batches"),
            F.sum("unexpected_count").cast("long").alias("total_unexpected"),
            F.min(F.when(failed, F.col("batch_date"))).alias("first_failed"),
            F.max(F.when(failed, F.col("batch_date"))).alias("last_failed"),
        ).withColumn("suite_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "suite_name", "check_no", "expectation_type", "batches", "failed_batches",
        (F.col("failed_batches") * 100.0 / F.col("batches")).alias("failure_rate"),
        "total_unexpected", "first_failed", "last_failed",
    )

# The configured suites written out in SQL: critical = a non-empty batch, no null id or user,
# every id matching the pattern; warning = the thirteen checks in suite order (the check on the
# absent merchant_id column and the unknown kind always fail).
_BATCH_PROFILE_SQL = """
SELECT batch_date,
       count(*) AS n,
       count(*) FILTER (WHERE user_id IS NULL) AS null_users,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE NOT regexp_matches(transaction_id, '^TX-[0-9]{12}$')) AS bad_ids,
       count(*) FILTER (WHERE amount IS NULL) AS u1,
       count(*) FILTER (WHERE amount < 0.01 OR amount > 1000000) AS u2,
       count(currency) AS n3,
       count(*) FILTER (WHERE currency NOT IN ('USD', 'EUR')) AS u3,
       count(*) FILTER (WHERE status NOT IN ('COMPLETED', 'PENDING', 'FAILED')) AS u4,
       count(*) FILTER (WHERE transaction_date IS NULL) AS u6,
       count(*) FILTER (WHERE length(product_category) < 1 OR length(product_category) > 64) AS u7,
       count(*) FILTER (WHERE transaction_date > ingested_at) AS u8,
       sum(amount)::DOUBLE / count(amount) AS mean_amount,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'MXN')) AS u11
FROM staged_transactions GROUP BY batch_date"""
_REPEATS_SQL = """
SELECT batch_date, sum(c) FILTER (WHERE c > 1) AS u5
FROM (SELECT batch_date, transaction_id, count(*) AS c FROM staged_transactions
      WHERE transaction_id IS NOT NULL GROUP BY ALL) GROUP BY batch_date"""
EVALUATE_SUITE_SQL = f"""
WITH a AS ({_BATCH_PROFILE_SQL}),
     r AS (SELECT a.*, coalesce(d.u5, 0) AS u5 FROM a LEFT JOIN ({_REPEATS_SQL}) d USING (batch_date))
SELECT batch_date, 1 AS check_no, 'not_null' AS expectation_type, u1 = 0 AS success, u1::BIGINT AS unexpected_count FROM r
UNION ALL SELECT batch_date, 2, 'between', u2 = 0, u2::BIGINT FROM r
UNION ALL SELECT batch_date, 3, 'in_set', u3 = 0, u3::BIGINT FROM r
UNION ALL SELECT batch_date, 4, 'in_set', u4 = 0, u4::BIGINT FROM r
UNION ALL SELECT batch_date, 5, 'unique', u5 = 0, u5::BIGINT FROM r
UNION ALL SELECT batch_date, 6, 'not_null', u6 = 0, u6::BIGINT FROM r
UNION ALL SELECT batch_date, 7, 'length_between', u7 = 0, u7::BIGINT FROM r
UNION ALL SELECT batch_date, 8, 'pair_compare', u8 = 0, u8::BIGINT FROM r
UNION ALL SELECT batch_date, 9, 'stat_between', coalesce(mean_amount BETWEEN 1 AND 5000, FALSE), NULL::BIGINT FROM r
UNION ALL SELECT batch_date, 10, 'stat_between', users >= 2, NULL::BIGINT FROM r
UNION ALL SELECT batch_date, 11, 'in_set', n3 = 0 OR (n3 - u11)::DOUBLE / n3 >= 0.95, u11::BIGINT FROM r
UNION ALL SELECT batch_date, 12, 'has_column', FALSE, NULL::BIGINT FROM r
UNION ALL SELECT batch_date, 13, 'expect_column_values_to_be_dateutil_parseable', FALSE, NULL::BIGINT FROM r"""
AUDIT_GATE_SQL = f"""
WITH a AS ({_BATCH_PROFILE_SQL})
SELECT batch_date,
       null_users = 0 AND null_ids = 0 AND bad_ids = 0 AS passed,
       CASE WHEN null_users > 0 THEN 'null_user_id' WHEN null_ids > 0 THEN 'null_transaction_id'
            WHEN bad_ids > 0 THEN 'critical_suite' END AS reason,
       CASE WHEN null_users = 0 AND null_ids = 0 THEN bad_ids = 0 END AS critical_success,
       CASE WHEN null_users = 0 AND null_ids = 0 AND bad_ids = 0 THEN FALSE END AS warning_success
FROM a"""
COMBINED_SCORE_SQL = f"""
WITH g AS ({AUDIT_GATE_SQL}), e AS ({EVALUATE_SUITE_SQL})
SELECT g.batch_date, 17::BIGINT AS total_expectations,
       count(*) FILTER (WHERE NOT e.success)::BIGINT AS total_failed,
       (17 - count(*) FILTER (WHERE NOT e.success)) * 100.0 / 17 AS success_rate,
       TRUE AS critical_success, bool_and(e.success) AS warning_success
FROM g JOIN e USING (batch_date) WHERE g.passed GROUP BY g.batch_date"""
AUDIT_BATCHES_SQL = f"""
WITH g AS ({AUDIT_GATE_SQL}), a AS ({_BATCH_PROFILE_SQL}), c AS ({COMBINED_SCORE_SQL})
SELECT g.batch_date, g.passed AS audit_passed, g.reason AS blocked_reason,
       a.null_users::BIGINT AS null_users, a.null_ids::BIGINT AS null_ids,
       CASE WHEN g.critical_success IS NOT NULL THEN 4 END::BIGINT AS critical_total,
       CASE WHEN g.critical_success IS NOT NULL THEN (CASE WHEN a.bad_ids > 0 THEN 1 ELSE 0 END) END::BIGINT
         AS critical_failed,
       CASE WHEN g.passed THEN 13 END::BIGINT AS warning_total,
       CASE WHEN g.passed THEN c.total_failed END::BIGINT AS warning_failed,
       CASE WHEN g.passed THEN c.success_rate WHEN g.critical_success IS NOT NULL THEN 75.0 END::DOUBLE AS success_rate
FROM g JOIN a USING (batch_date) LEFT JOIN c USING (batch_date)"""
EMPTY_BATCH_AUDIT_SQL = """
SELECT suite_name, FALSE AS success, count(expectation_type)::BIGINT AS total_expectations, 0::BIGINT AS passed_count,
       count(expectation_type)::BIGINT AS failed_count, 0.0::DOUBLE AS success_rate, 1 AS message_count
FROM expectation_suites GROUP BY suite_name"""
CHECK_HAS_COLUMN_SQL = """
SELECT DISTINCT batch_date, NULL::BIGINT AS considered, NULL::BIGINT AS unexpected_count, FALSE AS success
FROM staged_transactions"""
