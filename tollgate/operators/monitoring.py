"""Freshness, arrival and lineage operators.

Freshness looks for the latest arrival at or after ``as_of`` minus 24 hours.
The greatest value above a threshold is the overall greatest value when that
one qualifies, and there is none otherwise, so each check needs only the
maximum arrival per batch: one small aggregate instead of a join of every
run with every staged row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.numeric import hours_between
from tollgate.operators.publish import publishable_condition

LOOKBACK_HOURS = 24
FRESH_HOURS = 2
STALE_HOURS = 6
THRESHOLD_MINUTES = 120
STAGING_TABLE = "audit.raw_transactions"


def freshness_status_column(lag_hours: Column, fresh_hours: float = FRESH_HOURS, stale_hours: float = STALE_HOURS) -> Column:
    """FRESH under 2 hours, STALE from 2 to under 6, MISSING otherwise or with no arrival."""
    return (
        F.when(lag_hours.isNull(), F.lit("MISSING"))
        .when(lag_hours < fresh_hours, F.lit("FRESH"))
        .when(lag_hours < stale_hours, F.lit("STALE"))
        .otherwise(F.lit("MISSING"))
    )


def last_arrival_within(latest: Column, as_of: Column, lookback_hours: int = LOOKBACK_HOURS) -> Column:
    """``latest`` when it is at or after ``as_of`` minus the lookback, else null."""
    return F.when(latest >= as_of - F.make_dt_interval(F.lit(0), F.lit(lookback_hours)), latest)


def latest_arrival_per_batch(staged: DataFrame) -> DataFrame:
    return staged.groupBy("batch_date").agg(F.max("ingested_at").alias("latest_arrival"))


def run_freshness(runs: DataFrame, staged: DataFrame, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Per run that checked freshness: ``as_of`` (its check time) and its last arrival."""
    checked = runs.filter(F.col("checked_at").isNotNull()).select("run_id", "batch_date", F.col("checked_at").alias("as_of"))
    latest = latest_arrival_per_batch(staged)
    joined = checked.join(latest, "batch_date", "left")
    return joined.select(
        "run_id", "batch_date", "as_of",
        last_arrival_within(F.col("latest_arrival"), F.col("as_of"), lookback_hours).alias("last_ingestion"),
    )


def freshness_log_rows(fresh: DataFrame, table_name: str = STAGING_TABLE) -> DataFrame:
    """Freshness log rows: expected arrival (as_of minus 2 h), actual arrival, lag, status."""
    lag = hours_between(F.col("as_of"), F.col("last_ingestion"))
    return fresh.select(
        "run_id",
        F.lit(table_name).alias("table_name"),
        (F.col("as_of") - F.make_dt_interval(F.lit(0), F.lit(FRESH_HOURS))).alias("expected_arrival_time"),
        F.col("last_ingestion").alias("actual_arrival_time"),
        lag.alias("freshness_lag"),
        freshness_status_column(lag).alias("status"),
        F.lit(THRESHOLD_MINUTES).cast("int").alias("threshold_minutes"),
    )


def late_arrival_report(staged: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per batch: late, future-dated and undated rows, the worst lateness, and late eligible rows."""
    midnight = F.col("batch_date").cast("timestamp_ntz")
    late = F.col("transaction_date") < midnight - F.make_dt_interval(F.lit(0), F.lit(late_hours))
    days_late = F.floor(F.timestamp_diff("MICROSECOND", F.col("transaction_date"), midnight) / F.lit(86_400_000_000))
    return staged.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("transaction_date") > F.col("ingested_at")).alias("future_rows"),
        F.count_if(F.col("transaction_date").isNull()).alias("undated_rows"),
        F.greatest(F.lit(0), F.max(days_late)).cast("int").alias("max_lateness_days"),
        F.count_if(late & publishable_condition()).alias("late_publishable"),
    )


def approx_distinct_per_batch(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and ids per batch, capped at the row count."""
    rows = F.count(F.lit(1))
    return staged.groupBy("batch_date").agg(
        rows.alias("row_count"),
        F.least(F.approx_count_distinct("user_id", rsd), rows).alias("approx_users"),
        F.least(F.approx_count_distinct("transaction_id", rsd), rows).alias("approx_ids"),
    )


def approx_quantiles_per_batch(staged: DataFrame, column: str = "amount", accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles per batch (rank error about 1/accuracy)."""
    data_type = staged.schema[column].dataType
    q = F.percentile_approx(column, [0.5, 0.9, 0.99], accuracy)
    return staged.groupBy("batch_date").agg(F.count(column).alias("n"), q.alias("_q")).select(
        "batch_date", "n",
        *[F.col("_q")[i].cast(data_type).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


# --------------------------------------------------------------------------
# Lineage
# --------------------------------------------------------------------------

SOURCE_NODE = "API Transacciones"

#: Declared datasets: (name, type, schema, table, description).
LINEAGE_NODES = (
    (SOURCE_NODE, "source", None, None, "Where payment records come from, page by page"),
    ("audit.raw_transactions", "table", "audit", "raw_transactions", "What the loader landed for the day, unaudited"),
    ("prod.raw_transactions", "table", "prod", "raw_transactions", "Payments that passed the audit, under hashed ids"),
    ("stg_raw_transactions", "model", "staging", "stg_raw_transactions", "Published payments with tidy categories and currencies"),
    ("int_transactions_enriched", "model", "intermediate", "int_transactions_enriched", "Each payment beside its user's running totals"),
    ("fct_transactions", "model", "analytics", "fct_transactions", "Payments good enough to report on"),
    ("dim_users", "model", "analytics", "dim_users", "One row per payer with lifetime figures"),
)

#: Declared flows between them, by node name: (source, target, transformation).
LINEAGE_EDGES = (
    (SOURCE_NODE, "audit.raw_transactions", "read all pages, keep well-formed records"),
    ("audit.raw_transactions", "prod.raw_transactions", "publish completed payments once per hashed id"),
    ("prod.raw_transactions", "stg_raw_transactions", "normalise text and flags"),
    ("stg_raw_transactions", "int_transactions_enriched", "add running totals per user"),
    ("int_transactions_enriched", "fct_transactions", "keep quality scores of 0.7 and more"),
    ("int_transactions_enriched", "dim_users", "sum up by user"),
)


def node_id(name: str, schema: str | None, table: str | None) -> str:
    """``schema.table``, or the name when either part is missing."""
    return f"{schema}.{table}" if schema and table else name


def lineage_graph_rows() -> list:
    """The 13 declared graph rows; edges refer to node ids so every edge resolves."""
    ids = {name: node_id(name, schema, table) for name, _, schema, table, _ in LINEAGE_NODES}
    nodes = [("node", node_id(n, s, t), n, ty, s, t, d, None, None, None) for n, ty, s, t, d in LINEAGE_NODES]
    edges = [("edge", None, None, None, None, None, None, ids[a], ids[b], tr) for a, b, tr in LINEAGE_EDGES]
    return nodes + edges


_GRAPH_FIELDS = ("lineage_type", "node_id", "node_name", "node_type", "schema_name", "table_name",
                 "description", "source_id", "target_id", "transformation")


def lineage_log_rows(runs: DataFrame, run_id_col: str = "run_id") -> DataFrame:
    """For every run, the declared graph's 13 rows tagged with the run id.

    The graph is a literal array expanded per run by a generator, so each run
    row yields its own 13 rows in the same task, with no join.
    """
    graph = F.array(*[
        F.struct(*[F.lit(v).cast("string").alias(f) for f, v in zip(_GRAPH_FIELDS, row)])
        for row in lineage_graph_rows()
    ])
    return runs.select(F.col(run_id_col).alias("dag_execution_id"), F.inline(graph)).select(
        "dag_execution_id", *_GRAPH_FIELDS
    )


def freshness_at_offsets(staged: DataFrame, offsets_seconds) -> DataFrame:
    """Freshness relative to the latest arrival L, at ``as_of`` = L + offset for each offset."""
    latest = staged.agg(F.max("ingested_at").alias("L"))
    offsets = F.array(*[F.lit(int(o)).cast("long") for o in offsets_seconds])
    exploded = latest.select("L", F.explode(offsets).alias("offset_seconds"))
    as_of = F.col("L") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("offset_seconds"))
    last = last_arrival_within(F.col("L"), as_of)
    lag = hours_between(as_of, last)
    return exploded.select("offset_seconds", lag.alias("lag_hours"), freshness_status_column(lag).alias("status"))




# --------------------------------------------------------------------------
# Batches unlike the recent past
# --------------------------------------------------------------------------

PROFILED_COLUMNS = ("transaction_id", "user_id", "product_category", "amount", "currency", "transaction_date", "status")


def batch_anomalies(staged: DataFrame, window: int = 14, threshold: float = 3.0) -> DataFrame:
    """Per batch and metric, its value and whether it strays from the ``window`` batches before it.

    A value strays when it differs from their mean by more than ``threshold`` sample
    standard deviations.  Without enough earlier batches, or with a null among the values,
    mean, deviation and verdict are null.
    """
    rows = F.count(F.lit(1))
    metrics = {
        "row_count": rows.cast("double"),
        "mean_amount": F.try_divide(F.sum("amount").cast("double"), F.count("amount").cast("double")),
        "publishable_share": F.count_if(publishable_condition()) / rows,
        **{f"null_share:{c}": F.count_if(F.col(c).isNull()) / rows for c in PROFILED_COLUMNS},
    }
    values = staged.groupBy("batch_date").agg(*[m.alias(name) for name, m in metrics.items()]).unpivot(
        "batch_date", [F.col(f"`{name}`") for name in metrics], "metric", "value")
    before = Window.partitionBy("metric").orderBy("batch_date").rowsBetween(-window, -1)
    complete = (F.count("value").over(before) == window) & F.col("value").isNotNull()
    least, most = F.min("value").over(before), F.max("value").over(before)
    baseline = values.withColumns({
        "baseline_mean": F.when(complete, F.when(least == most, least).otherwise(F.avg("value").over(before))),
        "baseline_sd": F.when(complete, F.when(least == most, 0.0).otherwise(F.stddev_samp("value").over(before))),
    })
    strays = F.abs(F.col("value") - F.col("baseline_mean")) > threshold * F.col("baseline_sd")
    return baseline.withColumn("anomalous", strays)
