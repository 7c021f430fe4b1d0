"""Declared schemas of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

#: The seven columns a source record must carry, in the order they are checked.
RECORD_FIELDS = (
    "transaction_id",
    "user_id",
    "product_category",
    "amount",
    "currency",
    "transaction_date",
    "status",
)

AMOUNT_TYPE = T.DecimalType(18, 2)
TOTAL_TYPE = T.DecimalType(28, 2)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("currency", T.StringType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

STAGED_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("batch_date", T.DateType()),
    ]
)

STAGED_COLUMNS = tuple(f.name for f in STAGED_SCHEMA.fields)

PUBLISHED_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("data_quality_score", T.DoubleType()),
        T.StructField("processed_at", T.TimestampNTZType()),
    ]
)

PUBLISHED_COLUMNS = tuple(f.name for f in PUBLISHED_SCHEMA.fields)

API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

VALIDATION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("expectation_suite_name", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
        T.StructField("success_rate", T.DoubleType()),
        T.StructField("critical_failures", T.ArrayType(T.StringType())),
        T.StructField("blocking_triggered", T.BooleanType()),
    ]
)

FRESHNESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("expected_arrival_time", T.TimestampNTZType()),
        T.StructField("actual_arrival_time", T.TimestampNTZType()),
        T.StructField("freshness_lag", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("threshold_minutes", T.IntegerType()),
    ]
)

LINEAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("dag_execution_id", T.StringType()),
        T.StructField("lineage_type", T.StringType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("node_name", T.StringType()),
        T.StructField("node_type", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("transformation", T.StringType()),
    ]
)
