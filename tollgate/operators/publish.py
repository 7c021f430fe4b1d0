"""Publishing operators: choose, stamp, mask, deduplicate and diff staged rows.

The publish step keeps the order *filter, stamp, mask, deduplicate,
anti-join, append*.  Filtering before deduplication matters: a valid resend
of an invalid row is published.  Masking before deduplication matters too:
the key is compared in its masked form, which is why only a deterministic
hash may be applied to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.masking import MaskRule, apply_masking, masked_columns, require_hashed_key
from tollgate.functions.numeric import percent_half_up
from tollgate.functions.timestamps import ntz_literal

PUBLISHED_STATUS = "COMPLETED"


def publishable_condition() -> Column:
    """Status exactly COMPLETED, a positive amount and a known user.

    A null in any part makes the condition null, which a filter (and
    ``count_if``) treats as false.  Kept as plain comparisons so that
    Catalyst pushes them into the Parquet scan.
    """
    return (F.col("status") == F.lit(PUBLISHED_STATUS)) & (F.col("amount") > 0) & F.col("user_id").isNotNull()


def filter_publishable(df: DataFrame) -> DataFrame:
    """Keep rows eligible for publishing; repeats stay repeated, columns unchanged."""
    return df.filter(publishable_condition())


def stamp_rows(df: DataFrame, as_of: dt.datetime, score: float = 1.0) -> DataFrame:
    """Add the constant quality score and the run's processing time."""
    return df.withColumns(
        {
            "data_quality_score": F.lit(float(score)).cast("double"),
            "processed_at": ntz_literal(as_of),
        }
    )


def mask_columns(df: DataFrame, rules: list[MaskRule]) -> DataFrame:
    """Mask ``df`` for publishing; an unusable rule, or none that hashes the key, raises before any work."""
    require_hashed_key(rules)
    return apply_masking(df, list(rules))


def mask_by_key(df: DataFrame, rules: list[MaskRule], partitions: int | None = None) -> DataFrame:
    """``mask_columns``, with the result partitioned by the masked ``transaction_id``.

    Rows are shuffled before they are masked: raw ids take a fraction of the space of their hashes.
    """
    require_hashed_key(rules)
    key = masked_columns(df, rules)["transaction_id"]
    return mask_columns(df.repartition(*([partitions] if partitions else []), key), rules)


def dedup_by_key(df: DataFrame, keys, order_by="ingest_seq") -> DataFrame:
    """One row per key: the row with the lowest ``order_by`` (a column or a list, compared in order).

    Rows whose key is null form one group.  Implemented as a grouped minimum
    over a struct led by ``order_by`` rather than a ranking window: the
    aggregate is partial (combined map-side), so a key holding a large share of
    the rows never lands whole in one task.  Rows tied on ``order_by`` are
    identical, so the struct minimum picks one deterministically.
    """
    keys = list(keys)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def new_rows(batch: DataFrame, published_keys: DataFrame, keys=("transaction_id",),
             keys_partitioned: bool = False) -> DataFrame:
    """Insert-only diff: rows of ``batch`` whose key is not yet published.

    A changed row with a known key is ignored.  Keys compare null-safely, so a
    null key is new until a row with that null key has been published, and
    publishing the same batch twice appends nothing the second time.  The
    published side is never force-broadcast because it grows without bound;
    Catalyst and AQE choose the join.

    By default this is one null-safe anti-join (one pass over the batch).
    With ``keys_partitioned`` (the published keys come from a table bucketed
    by the key) rows with complete keys use a plain equi anti-join, which
    reads the published side in its bucket layout without a shuffle, and the
    few rows with a null key part are compared null-safely on their own.
    """
    keys = list(keys)
    known = published_keys.select(*keys)
    if not keys_partitioned:
        other = known.select(*[F.col(k).alias(f"_pk_{i}") for i, k in enumerate(keys)])
        return batch.join(other, [batch[k].eqNullSafe(other[f"_pk_{i}"]) for i, k in enumerate(keys)], "left_anti")
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    keyed = batch.filter(complete).join(known.filter(complete), keys, "left_anti")
    partial = batch.filter(~complete)
    other = known.filter(~complete).select(*[F.col(k).alias(f"_pk_{i}") for i, k in enumerate(keys)])
    cond = [partial[k].eqNullSafe(other[f"_pk_{i}"]) for i, k in enumerate(keys)]
    return keyed.unionByName(partial.join(other, cond, "left_anti"))


def publish_candidates(staged: DataFrame, as_of_col: Column, rules: list[MaskRule], score: float = 1.0,
                       by=("batch_date",)) -> DataFrame:
    """Filter, stamp, mask and deduplicate staged rows, per batch.

    ``as_of_col`` gives each row its run time (a literal for one run, or an
    expression of ``batch_date`` when many daily runs are evaluated at once).
    """
    eligible = filter_publishable(staged)
    stamped = eligible.withColumns(
        {"data_quality_score": F.lit(float(score)), "processed_at": as_of_col.cast("timestamp_ntz")}
    )
    masked = mask_columns(stamped, rules)
    return dedup_by_key(masked, [*by, "transaction_id"])


def publish_metrics(staged: DataFrame, candidates: DataFrame, new: DataFrame, by=("batch_date",)) -> DataFrame:
    """Per batch: total, published, filtered, already-published keys and approval rate.

    ``candidates`` holds one row per ``by`` and masked key of the eligible
    rows, and ``new`` those of them that are not yet published.  Every
    candidate key is either new or already published, so the already
    published keys are counted as candidates minus new ones, without a second
    join against the published table.
    """
    by = list(by)
    key = F.col("transaction_id")
    totals = staged.groupBy(*by).agg(F.count(F.lit(1)).alias("total_records"))
    keys = candidates.groupBy(*by).agg(F.count(key).alias("_candidate_keys"))
    published = new.groupBy(*by).agg(F.count(F.lit(1)).alias("records_published"), F.count(key).alias("_new_keys"))
    out = totals.join(keys, by, "left").join(published, by, "left")
    n_pub = F.coalesce(F.col("records_published"), F.lit(0)).cast("long")
    n_dup = (F.coalesce(F.col("_candidate_keys"), F.lit(0)) - F.coalesce(F.col("_new_keys"), F.lit(0))).cast("long")
    return out.select(
        *by,
        F.col("total_records").cast("long").alias("total_records"),
        n_pub.alias("records_published"),
        (F.col("total_records") - n_pub).cast("long").alias("records_filtered"),
        n_dup.alias("duplicate_records"),
        F.when(n_pub > 0, percent_half_up(n_pub, F.col("total_records"))).otherwise(F.lit(0.0)).alias("approval_rate"),
    )


def ignored_resends(staged: DataFrame) -> DataFrame:
    """Eligible ids resent with different values, which insert-only publishing ignores."""
    value_cols = ["user_id", "product_category", "amount", "currency", "transaction_date", "status"]
    eligible = filter_publishable(staged).filter(F.col("transaction_id").isNotNull())
    versions = (
        eligible.groupBy("transaction_id", *value_cols)
        .agg(F.min("ingest_seq").alias("seq"), F.min("batch_date").alias("b0"), F.max("batch_date").alias("b1"))
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.min("seq").alias("first_ingest_seq"),
            F.count(F.lit(1)).alias("versions"),
            F.min("b0").alias("first_batch"),
            F.max("b1").alias("last_batch"),
        )
        .filter(F.col("versions") > 1)
    )
