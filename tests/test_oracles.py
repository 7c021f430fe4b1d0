"""Every query with a stated SQL answer matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tollgate.plans import corrections, history, models, monitoring, publishing, quality, runs

CASES = {
    "check_not_null": (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_in_set": (quality.check_in_set, quality.CHECK_IN_SET_SQL),
    "check_between": (quality.check_between, quality.CHECK_BETWEEN_SQL),
    "check_matches": (quality.check_matches, quality.CHECK_MATCHES_SQL),
    "check_length_between": (quality.check_length_between, quality.CHECK_LENGTH_BETWEEN_SQL),
    "check_pair_compare": (quality.check_pair_compare, quality.CHECK_PAIR_COMPARE_SQL),
    "check_unique": (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_row_count_between": (quality.check_row_count_between, quality.CHECK_ROW_COUNT_BETWEEN_SQL),
    "check_stat_between": (quality.check_stat_between, quality.CHECK_STAT_BETWEEN_SQL),
    "null_key_counts": (quality.null_key_counts, quality.NULL_KEY_COUNTS_SQL),
    "evaluate_suite": (quality.evaluate_suite, quality.EVALUATE_SUITE_SQL),
    "audit_gate": (quality.audit_gate, quality.AUDIT_GATE_SQL),
    "combined_score": (quality.combined_score, quality.COMBINED_SCORE_SQL),
    "audit_batches": (quality.audit_batches, quality.AUDIT_BATCHES_SQL),
    "empty_batch_audit": (quality.empty_batch_audit, quality.EMPTY_BATCH_AUDIT_SQL),
    "masking_rules_validation": (publishing.masking_rules_validation, publishing.MASKING_RULES_VALIDATION_SQL),
    "check_has_column": (quality.check_has_column, quality.CHECK_HAS_COLUMN_SQL),
    "mask_columns": (publishing.mask_columns, publishing.MASK_COLUMNS_SQL),
    "mask_redact": (publishing.mask_redact, publishing.MASK_REDACT_SQL),
    "materialize_models": (models.materialize_models, models.MATERIALIZE_MODELS_SQL),
    "freshness_status": (monitoring.freshness_status, monitoring.FRESHNESS_STATUS_SQL),
    "blocked_batch_isolation": (runs.blocked_batch_isolation, runs.BLOCKED_BATCH_ISOLATION_SQL),
    "raw_id_leak_check": (runs.raw_id_leak_check, runs.RAW_ID_LEAK_CHECK_SQL),
    "filter_publishable": (publishing.filter_publishable, publishing.FILTER_PUBLISHABLE_SQL),
    "stamp_rows": (publishing.stamp_rows, publishing.STAMP_ROWS_SQL),
    "mask_hash_ids": (publishing.mask_hash_ids, publishing.MASK_HASH_IDS_SQL),
    "mask_truncate_dates": (publishing.mask_truncate_dates, publishing.MASK_TRUNCATE_DATES_SQL),
    "dedup_by_key": (publishing.dedup_by_key, publishing.DEDUP_BY_KEY_SQL),
    "new_rows": (publishing.new_rows, publishing.NEW_ROWS_SQL),
    "publish_metrics": (publishing.publish_metrics, publishing.PUBLISH_METRICS_SQL),
    "ignored_resends": (publishing.ignored_resends, publishing.IGNORED_RESENDS_SQL),
    "publish_batch": (publishing.publish_batch, publishing.PUBLISH_BATCH_SQL),
    "published_key_scan": (publishing.published_key_scan_job, publishing.PUBLISHED_KEY_SCAN_SQL),
    "standardize_transactions": (models.standardize_transactions, models.STANDARDIZE_TRANSACTIONS_SQL),
    "enrich_history": (models.enrich_history, models.ENRICH_HISTORY_SQL),
    "fact_transactions": (models.fact_transactions, models.FACT_TRANSACTIONS_SQL),
    "user_dimension": (models.user_dimension, models.USER_DIMENSION_SQL),
    "last_ingestion": (monitoring.last_ingestion, monitoring.LAST_INGESTION_SQL),
    "monitor_freshness_runs": (monitoring.monitor_freshness_runs, monitoring.MONITOR_FRESHNESS_RUNS_SQL),
    "late_arrival_report": (monitoring.late_arrival_report, monitoring.LATE_ARRIVAL_REPORT_SQL),
    "replay_daily_batches": (runs.replay_daily_batches, runs.REPLAY_DAILY_BATCHES_SQL),
    "stage_batch": (runs.stage_batch_job, runs.STAGE_BATCH_SQL),
    "append_published_rows": (runs.append_published_rows, runs.APPEND_PUBLISHED_ROWS_SQL),
    "published_keys_unique": (runs.published_keys_unique, runs.PUBLISHED_KEYS_UNIQUE_SQL),
    "model_drift": (history.model_drift, history.MODEL_DRIFT_SQL),
    "daily_model_upserts": (history.daily_model_upserts, history.DAILY_MODEL_UPSERTS_SQL),
    "user_dimension_history": (history.user_dimension_history, history.USER_DIMENSION_HISTORY_SQL),
    "monthly_sales": (history.monthly_sales, history.MONTHLY_SALES_SQL),
    "daily_status_report": (history.daily_status_report, history.DAILY_STATUS_REPORT_SQL),
    "batch_anomalies": (monitoring.batch_anomalies, monitoring.BATCH_ANOMALIES_SQL),
    "recover_blocked_batches": (corrections.recover_blocked_batches, corrections.RECOVER_BLOCKED_BATCHES_SQL),
    "erase_users": (corrections.erase_users, corrections.ERASE_USERS_SQL),
    "correct_published_rows": (corrections.correct_published_rows, corrections.CORRECT_PUBLISHED_ROWS_SQL),
    "incremental_user_dimension": (runs.incremental_user_dimension, runs.INCREMENTAL_USER_DIMENSION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_sf001(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), odd, sql)
