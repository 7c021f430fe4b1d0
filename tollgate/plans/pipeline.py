"""The write-audit-publish cycle: one daily run, and a replay of many days.

Daily run
---------
``run_daily`` replaces the staging table with one batch, audits it, appends
its validation log row, publishes its new masked rows only on a pass,
rebuilds the four models, and appends a freshness row and the lineage graph
(the lineage is written in ``finally``, whatever happened before).  The new
rows are checkpointed and counted *before* the append, because the publish
reads the very table it appends to.

Replay
------
``replay_batches`` gives the published table as it stands after running the
daily cycle for every batch in date order.  Because the audit verdict of a
batch depends only on the batch, the sequential result has a closed form: a
masked key is published by the earliest passing batch in which it is
eligible (its row being that batch's lowest ``ingest_seq`` for the key),
unless the table already held it.  So the whole replay is one audit pass
grouped by batch, one grouped minimum per masked key and one anti-join with the existing keys, appended in a
single write.  Re-running it adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.timestamps import ntz_literal, truncate_ntz
from tollgate.operators import monitoring as mon
from tollgate.operators import publish as pub
from tollgate.operators import quality as q
from tollgate.plans.models import build_models
from tollgate.schemas import PUBLISHED_COLUMNS, PUBLISHED_SCHEMA, STAGED_COLUMNS
from tollgate.sources.tables import AppendOnlyTable, BucketedTable, JdbcTable, append_and_read, append_rows, scan_table, stage_batch
from tollgate.workspace import materialize, scratch_path


@dataclass(frozen=True)
class WapTables:
    """Where one deployment keeps its tables: folders, catalog tables or, where only rows are added or replaced, a database."""

    staging: str | JdbcTable
    fetched: str              # accepted API records, replaced per fetch session
    refused: str              # refused API records, likewise
    set_aside: str            # rows removed from blocked batches
    published: AppendOnlyTable | BucketedTable
    validation_log: str
    freshness_log: str
    lineage_log: str
    models: dict

    @classmethod
    def under(cls, spark: SparkSession, root: str, published_base=(), published=None) -> "WapTables":
        """Tables under ``root``.

        The published table is ``published`` when given (for example a
        ``BucketedTable`` in the catalog, the layout to use on a large cluster),
        else an append-only folder starting from the ``published_base`` files.
        """
        if published is None:
            published = AppendOnlyTable.open(spark, f"{root}/prod/raw_transactions", PUBLISHED_SCHEMA, published_base)
        return cls(
            staging=f"{root}/audit/raw_transactions",
            fetched=f"{root}/audit/fetched_records",
            refused=f"{root}/audit/refused_records",
            set_aside=f"{root}/audit/rows_set_aside",
            published=published,
            validation_log=f"{root}/audit/data_quality_validations",
            freshness_log=f"{root}/audit/data_freshness",
            lineage_log=f"{root}/audit/data_lineage",
            models={
                "stg_raw_transactions": f"{root}/staging/stg_raw_transactions",
                "int_transactions_enriched": f"{root}/intermediate/int_transactions_enriched",
                "fct_transactions": f"{root}/analytics/fct_transactions",
                "dim_users": f"{root}/analytics/dim_users",
            },
        )


def new_run_id() -> str:
    """An 8-character run id."""
    return uuid.uuid4().hex[:8]


def daily_metrics_row(spark: SparkSession, batch_date, total: int, verdict, published: int | None,
                      duplicates: int | None) -> DataFrame:
    passed = bool(verdict["passed"])
    rate = None
    if passed:
        rate = 0.0 if not published else int((published * 20000 + total) // (2 * total)) / 100.0
    row = (
        batch_date, total, passed, verdict["reason"], published if passed else 0,
        (total - published) if passed else None, duplicates if passed else None, rate,
    )
    return spark.createDataFrame(
        [row],
        "batch_date DATE, total_records BIGINT, audit_passed BOOLEAN, blocked_reason STRING, records_published BIGINT, "
        "records_filtered BIGINT, duplicate_records BIGINT, approval_rate DOUBLE",
    )


def run_daily(spark: SparkSession, batch: DataFrame, batch_date: dt.date, tables: WapTables, critical: q.Suite,
              warning: q.Suite, rules, as_of: dt.datetime, run_id: str | None = None,
              rebuild_models: bool = True) -> DataFrame:
    """One day's write-audit-publish cycle for ``batch``; returns its one-row metrics."""
    run_id = run_id or new_run_id()
    try:
        stage_batch(batch.select(*STAGED_COLUMNS), tables.staging)
        staged = scan_table(spark, tables.staging)

        verdict_df = materialize(q.audit_table(staged, critical, warning, by=()).withColumn("batch_date", F.lit(batch_date)))
        append_rows(q.validation_log_rows(verdict_df, critical.name, by=("batch_date",)), tables.validation_log, 1)
        verdict = verdict_df.first()
        total = int(verdict["row_count"])

        published_n = duplicates = None
        if verdict["passed"]:
            keys = tables.published.keys(spark)
            candidates = materialize(pub.publish_candidates(staged, ntz_literal(as_of), rules, by=()), "publish_candidates")
            new = pub.new_rows(candidates, keys, keys_partitioned=tables.published.keys_partitioned)
            new = materialize(new.select(*PUBLISHED_COLUMNS), "publish_new_rows")
            new_rows_n, new_keys = new.agg(F.count(F.lit(1)), F.count("transaction_id")).first()
            published_n = int(new_rows_n)
            duplicates = int(candidates.agg(F.count("transaction_id")).first()[0] - new_keys)
            tables.published.append(new, published_n)
        if rebuild_models:
            build_models(tables.published.read(spark), tables.models)

        fresh = (
            staged.agg(F.max("ingested_at").alias("latest_arrival"))
            .select(F.lit(run_id).alias("run_id"), ntz_literal(as_of).alias("as_of"),
                    mon.last_arrival_within(F.col("latest_arrival"), ntz_literal(as_of)).alias("last_ingestion"))
        )
        append_rows(mon.freshness_log_rows(fresh), tables.freshness_log, 1)
        return daily_metrics_row(spark, batch_date, total, verdict, published_n, duplicates)
    finally:
        runs = spark.createDataFrame([(run_id,)], "run_id STRING")
        append_rows(mon.lineage_log_rows(runs), tables.lineage_log, len(mon.lineage_graph_rows()))


# --------------------------------------------------------------------------
# Replay of many daily batches
# --------------------------------------------------------------------------


def batch_run_time(hour: int = 1) -> Column:
    """Each batch's default run time: its batch date at ``hour``:00."""
    return F.col("batch_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hour))


@dataclass
class Replay:
    verdicts: DataFrame        # per batch: passed, reason, ...
    candidates: DataFrame      # per (batch, masked key): the batch's surviving row, stamped
    assigned: DataFrame        # rows the replay appends: one per new masked key (by its earliest passing batch)


def plan_replay(staged: DataFrame, existing_keys: DataFrame, critical: q.Suite, warning: q.Suite,
                rules: list, score: float = 1.0, key_buckets: int | None = None, verdicts: DataFrame | None = None) -> Replay:
    """Plan a date-ordered replay of every batch of ``staged`` as a single computation.

    The gate needs only the null-key counts and the critical suite (warnings
    never block), so without given ``verdicts`` the warning suite is not evaluated here.  The eligible
    masked rows of passing batches are reduced to one row per key by a single
    grouped minimum over ``(batch_date, ingest_seq, ...)``: the earliest
    passing batch, and within it the lowest sequence, exactly as running the
    days in order would choose.

    The rows are partitioned by key before the reduction, which would otherwise sort
    whole input splits on disk, and stay so for the anti-join: they are shuffled once.
    With ``key_buckets`` (the existing keys come from a table bucketed by the key
    into that many buckets) there are as many partitions, and the anti-join reads
    the existing keys in their bucket layout without shuffling them.
    """
    if verdicts is None:
        verdicts = q.audit_table(staged, critical, q.Suite(warning.name, (), found=True))
    as_of = batch_run_time()
    eligible = pub.filter_publishable(staged).withColumns(
        {"data_quality_score": F.lit(float(score)), "processed_at": as_of.cast("timestamp_ntz")}
    )
    passing = F.broadcast(verdicts.filter("passed").select("batch_date"))  # one row per batch
    by_key = pub.mask_by_key(eligible.join(passing, "batch_date", "left_semi"), rules, key_buckets)
    first = pub.dedup_by_key(by_key, ["transaction_id"], order_by=["batch_date", "ingest_seq"])
    assigned = pub.new_rows(first, existing_keys, keys_partitioned=True)
    candidates = pub.dedup_by_key(pub.mask_by_key(eligible, rules), ["batch_date", "transaction_id"])
    return Replay(verdicts, candidates, assigned)


def replay_batches(spark: SparkSession, staged: DataFrame, published: AppendOnlyTable, critical: q.Suite,
                   warning: q.Suite, rules: list, verdicts: DataFrame | None = None) -> Replay:
    """Replay every batch against the ``published`` table and append the result.

    The new rows are written once, straight to the table, and ``assigned`` reads them there.
    No row is added when no key is new.
    """
    buckets = getattr(published, "buckets", None) if published.keys_partitioned else None
    plan = plan_replay(staged, published.keys(spark), critical, warning, rules, key_buckets=buckets, verdicts=verdicts)
    added = append_and_read(spark, published, plan.assigned.select(*PUBLISHED_COLUMNS))
    return Replay(plan.verdicts, plan.candidates, added.withColumn("batch_date", F.to_date("processed_at")))  # the day of the batch's run


def reconcile(staged: DataFrame, replay: Replay, seed_keys: DataFrame) -> DataFrame:
    """Per batch: staged, eligible and published rows, and eligible keys already published before it."""
    eligible_rows = pub.filter_publishable(staged).groupBy("batch_date").agg(F.count(F.lit(1)).alias("eligible_rows"))
    staged_rows = staged.groupBy("batch_date").agg(F.count(F.lit(1)).alias("staged_rows"))
    first_batch = replay.assigned.select("transaction_id", F.col("batch_date").alias("_first"))
    # rows without an id count for nothing here; partitioned by id, they would all meet in one task
    keys = replay.candidates.filter("transaction_id is not null").select("batch_date", "transaction_id")
    seed = seed_keys.select("transaction_id").distinct().withColumn("_seed", F.lit(True))
    flagged = keys.join(first_batch, "transaction_id", "left").join(seed, "transaction_id", "left")
    already = F.coalesce(F.col("_seed"), F.lit(False)) | F.coalesce(F.col("_first") < F.col("batch_date"), F.lit(False))
    per_batch = flagged.groupBy("batch_date").agg(
        F.count("transaction_id").alias("eligible_ids"),
        F.count_if(already).alias("already_published"),
    )
    published_rows = replay.assigned.groupBy("batch_date").agg(F.count(F.lit(1)).alias("published_rows"))
    out = (
        staged_rows.join(eligible_rows, "batch_date", "left")
        .join(replay.verdicts.select("batch_date", "passed"), "batch_date", "left")
        .join(published_rows, "batch_date", "left")
        .join(per_batch, "batch_date", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "batch_date",
        F.col("staged_rows").cast("long"),
        F.coalesce(F.col("eligible_rows"), zero).cast("long").alias("eligible_rows"),
        (~F.col("passed")).alias("blocked"),
        F.when(F.col("passed"), F.coalesce(F.col("published_rows"), zero)).otherwise(zero).cast("long").alias("published_rows"),
        F.coalesce(F.col("eligible_ids"), zero).cast("long").alias("eligible_ids"),
        F.coalesce(F.col("already_published"), zero).cast("long").alias("already_published"),
    )


def duplicate_keys(published: DataFrame) -> DataFrame:
    """Masked keys stored more than once, with their number of copies."""
    return (
        published.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


HEX_SHA256 = r"^[0-9a-f]{64}\z"


def raw_id_leaks(added: DataFrame, staged: DataFrame) -> DataFrame:
    """Added rows that carry a raw id, a non-hash key, or an untruncated time."""
    raw_ids = staged.select(F.col("transaction_id").alias("_raw")).filter(F.col("_raw").isNotNull()).distinct()
    flagged = added.join(raw_ids, added["transaction_id"] == raw_ids["_raw"], "left")
    reason = (
        F.when(F.col("_raw").isNotNull(), F.lit("raw_id"))
        .when(~F.coalesce(F.regexp_like(F.col("transaction_id"), F.lit(HEX_SHA256)), F.lit(False)), F.lit("not_hash"))
        .when(F.col("transaction_date") != truncate_ntz(F.col("transaction_date"), "day"), F.lit("exact_time"))
    )
    return flagged.select("transaction_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def blocked_isolation(final_published: DataFrame, staged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per blocked batch: rows of the published table that only that blocked batch could have produced."""
    seq_batch = staged.select("ingest_seq", "batch_date").distinct().join(
        verdicts.select("batch_date", "passed"), "batch_date"
    )
    per_seq = seq_batch.groupBy("ingest_seq").agg(F.max(F.col("passed").cast("int")).alias("_any_pass"))
    blocked_only = seq_batch.filter(~F.col("passed")).join(per_seq.filter(F.col("_any_pass") == 0), "ingest_seq", "left_semi")
    hits = final_published.select("ingest_seq").join(blocked_only, "ingest_seq").groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("published_from_batch")
    )
    blocked = verdicts.filter(~F.col("passed")).select("batch_date", "reason")
    return blocked.join(hits, "batch_date", "left").select(
        "batch_date", "reason", F.coalesce(F.col("published_from_batch"), F.lit(0)).cast("long").alias("published_from_batch")
    )


def workspace_tables(spark: SparkSession, name: str = "wap", published_base=()) -> WapTables:
    return WapTables.under(spark, scratch_path(spark, name), published_base)


__all__ = [
    "WapTables", "run_daily", "plan_replay", "replay_batches", "reconcile", "duplicate_keys", "raw_id_leaks",
    "blocked_isolation", "workspace_tables",
]
