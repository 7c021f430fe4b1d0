"""Streaming versions of the ingest, publish and monitoring jobs.

Each job reads a table as a stream (in any split into micro-batches), keeps
its state in Spark's checkpointed state store or in its own epoch-versioned
output, and can be stopped and restarted from its checkpoint without losing
or repeating records.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.operators import publish as pub
from tollgate.schemas import API_PAGES_SCHEMA, PUBLISHED_COLUMNS, PUBLISHED_SCHEMA, RECORD_FIELDS, STAGED_SCHEMA
from tollgate.sources import api_log as api
from tollgate.streaming.common import (EPOCH, epochs_before, instant_to_ntz, latest_per_key, ntz_to_instant,
                                       read_epochs, read_stream, run_available, write_epoch)

__all__ = ["EPOCH", "latest_per_key", "read_epochs", "run_null_key_monitor", "run_hourly_arrivals",
           "run_publish_new_keys", "run_ingest_pages", "ingested_elements"]

log = logging.getLogger(__name__)

LATENESS = "24 hours"


# --------------------------------------------------------------------------
# Null keys per batch day
# --------------------------------------------------------------------------

NULL_MONITOR_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_users", T.LongType()),
    T.StructField("null_ids", T.LongType()),
    T.StructField("first_null_seq", T.LongType()),
])


def null_key_monitor(stream: DataFrame) -> DataFrame:
    """Running per-day counts of rows, null users and null ids, and the first null row's sequence."""
    null_key = F.col("user_id").isNull() | F.col("transaction_id").isNull()
    return stream.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("user_id").isNull()).alias("null_users"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_ids"),
        F.min(F.when(null_key, F.col("ingest_seq"))).alias("first_null_seq"),
    )


def run_null_key_monitor(spark: SparkSession, staged_path: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Watch the staging stream; warn for every day whose null-key counts rose; return the final counts.

    With a ``trigger`` the stream keeps running and its query is returned.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*NULL_MONITOR_SCHEMA.fieldNames())
        write_epoch(rows, output, epoch_id)
        for r in rows.filter((F.col("null_users") > 0) | (F.col("null_ids") > 0)).collect():
            log.warning("null keys in batch %s: %s null users, %s null ids", r["batch_date"], r["null_users"], r["null_ids"])

    stream = read_stream(spark, staged_path, STAGED_SCHEMA, max_files_per_trigger)
    writer = null_key_monitor(stream).writeStream.outputMode("update").foreachBatch(sink)
    query = run_available(writer, checkpoint, trigger)
    if query is not None:
        return query
    return latest_per_key(read_epochs(spark, output, NULL_MONITOR_SCHEMA), ["batch_date"])


# --------------------------------------------------------------------------
# Hourly arrivals
# --------------------------------------------------------------------------

PAIR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("last_arrival", T.TimestampNTZType()),
])


def hourly_pairs(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per hour of load time and transaction id: rows and last arrival.

    Grouping by (hour, id) in the state store makes distinct ids exact: each
    id is one group of its hour.  The watermark bounds the state: an hour is
    dropped once arrivals are ``lateness`` past it.
    """
    timed = stream.withColumn("_t", ntz_to_instant(F.col("ingested_at"))).withWatermark("_t", lateness)
    return timed.groupBy(F.window("_t", "1 hour").alias("_w"), "transaction_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("ingested_at").alias("last_arrival")
    ).select(instant_to_ntz(F.col("_w.start")).alias("window_start"), "transaction_id", "n", "last_arrival")


def hourly_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per hour: rows, distinct non-null ids and last arrival, from the latest version of every pair."""
    latest = latest_per_key(pairs, ["window_start", "transaction_id"])
    return latest.groupBy("window_start").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.count("transaction_id").alias("distinct_ids"),
        F.max("last_arrival").alias("last_arrival"),
    )


def run_hourly_arrivals(spark: SparkSession, staged_path: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Hourly arrival windows from the staging stream (the running query when given a ``trigger``)."""
    stream = read_stream(spark, staged_path, STAGED_SCHEMA, max_files_per_trigger)
    writer = hourly_pairs(stream).writeStream.outputMode("update").foreachBatch(
        lambda batch, epoch_id: write_epoch(batch, output, epoch_id)
    )
    query = run_available(writer, checkpoint, trigger)
    if query is not None:
        return query
    return hourly_from_pairs(read_epochs(spark, output, PAIR_SCHEMA))


# --------------------------------------------------------------------------
# Publishing new keys continuously
# --------------------------------------------------------------------------


def run_publish_new_keys(spark: SparkSession, staged_path: str, published_keys: DataFrame, output: str,
                         checkpoint: str, rules: list, max_files_per_trigger: int | None = None,
                         trigger: dict | None = None):
    """Append each new masked key once, across all micro-batches, with its lowest-sequence row.

    Per micro-batch: eligible rows are stamped, masked and reduced to one row
    per key (lowest ``ingest_seq``); keys already in the published table or
    emitted by an earlier micro-batch are dropped.  The emitted keys are the
    job's per-key state; they live in its output, which survives restarts.
    """
    out_schema = PUBLISHED_SCHEMA

    def sink(batch: DataFrame, epoch_id: int) -> None:
        candidates = pub.publish_candidates(batch, F.current_timestamp().cast("timestamp_ntz"), rules, by=())
        earlier = epochs_before(spark, output, epoch_id, out_schema).select("transaction_id")
        known = published_keys.select("transaction_id").unionByName(earlier)
        write_epoch(pub.new_rows(candidates, known).select(*PUBLISHED_COLUMNS), output, epoch_id)

    stream = read_stream(spark, staged_path, STAGED_SCHEMA, max_files_per_trigger)
    query = run_available(stream.writeStream.foreachBatch(sink), checkpoint, trigger)
    if query is not None:
        return query
    return read_epochs(spark, output, out_schema).select(*PUBLISHED_COLUMNS)


# --------------------------------------------------------------------------
# Ingesting API pages as attempts arrive
# --------------------------------------------------------------------------

def run_ingest_pages(spark: SparkSession, api_pages_path: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Stream request attempts into conformed records; return the accepted ones.

    Every micro-batch adds its attempts to a log beside ``target`` and resolves the
    pages they belong to anew, from all attempts known so far and by the rules of
    the batch job.  A page's latest resolution replaces earlier ones when
    ``ingested_elements`` reads the result, so neither the order of attempts nor
    the split into micro-batches matters.  With a ``trigger`` the stream keeps
    running and its query is returned.
    """
    log = f"{target.rstrip('/')}_attempts"

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, log, epoch_id)
        pages = read_epochs(spark, log).filter(F.col(EPOCH) == epoch_id).select(*api.PAGE_KEY).distinct()
        known = read_epochs(spark, log).filter(F.col(EPOCH) <= epoch_id).drop(EPOCH).join(pages, list(api.PAGE_KEY), "left_semi")
        conformed = api.conform_elements(api.explode_used_pages(api.used_pages(api.resolve_attempts(known))))
        write_epoch(pages.join(conformed, list(api.PAGE_KEY), "left"), target, epoch_id)  # a page without records is noted too

    stream = read_stream(spark, api_pages_path, API_PAGES_SCHEMA, max_files_per_trigger)
    query = run_available(stream.writeStream.foreachBatch(sink), checkpoint, trigger)
    if query is not None:
        return query
    return ingested_elements(spark, target).filter("accepted").select(*api.PAGE_KEY, "element_index", *RECORD_FIELDS)


def ingested_elements(spark: SparkSession, target: str) -> DataFrame:
    """Every page element of an ingest stream's result, accepted or rejected, by its page's latest resolution."""
    rows = read_epochs(spark, target)
    latest = rows.groupBy(*api.PAGE_KEY).agg(F.max(EPOCH).alias(EPOCH))
    return rows.join(latest, [*api.PAGE_KEY, EPOCH], "left_semi").filter("element_index is not null").drop(EPOCH)
