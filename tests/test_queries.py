"""Compare every query that has a SQL equivalent against its reference SQL run in DuckDB."""

import pytest

from keepwell.queries import (
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    requests,
    requests_sql,
    scoring,
    scoring_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_tables_equal, run_sql
from tests.odd_tables import write_empty_tables
from tests.running import selected_param_values, side_by_side

SQL_BY_QUERY = {
    features.build_features: features_sql.FEATURE_TABLE,
    features.feature_snapshots: features_sql.FEATURE_SNAPSHOTS,
    features.member_features: features_sql.MEMBER_FEATURES,
    features.transaction_features: features_sql.TRANSACTION_FEATURES,
    features.usage_features: features_sql.USAGE_FEATURES,
    features.clean_transactions: features_sql.CLEAN_TRANSACTIONS,
    features.order_transactions: features_sql.ORDER_TRANSACTIONS,
    features.store_usage_by_month: features_sql.USAGE_BY_MONTH,
    features.table_shapes: features_sql.TABLE_SHAPES,
    features.raw_data_quality: features_sql.RAW_DATA_QUALITY,
    features.check_join_coverage: features_sql.JOIN_COVERAGE,
    steps.clean_age: steps_sql.CLEAN_AGES,
    steps.fill_unknown: steps_sql.FILLED_GENDERS,
    steps.member_tenure: steps_sql.MEMBER_TENURES,
    steps.age_group: steps_sql.AGE_GROUPS,
    steps.parse_dates: steps_sql.PAYMENT_DATES,
    steps.valid_transactions: steps_sql.VALID_TRANSACTIONS,
    steps.dedup_transactions: steps_sql.DAILY_TRANSACTIONS,
    steps.discounts: steps_sql.DISCOUNTS,
    steps.last_transaction: steps_sql.LAST_TRANSACTIONS,
    steps.transaction_totals: steps_sql.TRANSACTION_TOTALS,
    steps.transaction_tenure: steps_sql.TRANSACTION_TENURES,
    steps.join_last_and_totals: steps_sql.TRANSACTION_SUMMARY,
    steps.usage_since: steps_sql.FILTERED_USAGE,
    steps.cap_usage_seconds: steps_sql.CAPPED_USAGE,
    steps.usage_totals: steps_sql.USAGE_TOTALS,
    steps.recent_usage: steps_sql.RECENT_USAGE,
    steps.join_recent_usage: steps_sql.USAGE_SUMMARY,
    steps.recent_usage_ratio: steps_sql.RECENT_USAGE_RATIOS,
    steps.restrict_to_users: steps_sql.LABELLED_USAGE_TOTALS,
    steps.join_feature_blocks: steps_sql.JOINED_FEATURE_GROUPS,
    steps.fill_numeric: features_sql.FEATURE_TABLE,
    steps.check_row_count: steps_sql.FEATURE_ROW_COUNT,
    deliveries.audit_deliveries: deliveries_sql.DELIVERY_AUDIT,
    deliveries.ingest_members: deliveries_sql.DELIVERED_MEMBERS,
    deliveries.ingest_transactions: deliveries_sql.DELIVERED_PAYMENTS,
    deliveries.ingest_usage_logs: deliveries_sql.DELIVERED_USAGE,
    deliveries.upsert_members: deliveries_sql.MERGED_MEMBERS,
    deliveries.upsert_labels: deliveries_sql.MERGED_LABELS,
    deliveries.merge_usage_partials: deliveries_sql.MERGED_USAGE_FEATURES,
    deliveries.merge_transaction_features: deliveries_sql.MERGED_TRANSACTION_FEATURES,
    deliveries.refresh_features: deliveries_sql.REFRESHED_FEATURES,
    deliveries.rescore_touched_subscribers: deliveries_sql.RESCORED_SUBSCRIBERS,
    deliveries.refresh_score_publish: deliveries_sql.PUBLISHED_SCORES,
    preparation.model_inputs: preparation_sql.MODEL_INPUTS,
    preparation.select_model_inputs: preparation_sql.SELECTED_INPUTS,
    preparation.encode_categories: preparation_sql.AGE_CODES,
    preparation.screen_feature_columns: preparation_sql.CONSTANT_COLUMN_CHECKS,
    preparation.feature_profile: preparation_sql.FEATURE_PROFILE,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    scoring.score_batch: scoring_sql.BATCH_SCORES,
    scoring.score_submission: scoring_sql.SUBMISSION_SCORES,
    scoring.apply_threshold: scoring_sql.LABELLED_SCORES,
    scoring.persist_model: scoring_sql.BATCH_SCORES,
    scoring.compare_models: scoring_sql.MODEL_COMPARISON,
    scoring.cutoff_leakage_audit: scoring_sql.CUTOFF_LEAKAGE,
    requests.validate_requests: requests_sql.REQUEST_VALIDATION_RESULTS,
    requests.align_request_features: requests_sql.REQUEST_INPUTS,
    requests.replay_logged_requests: requests_sql.REPLAYED_REQUESTS,
    requests.request_feature_skew: requests_sql.REQUEST_FEATURE_SKEW,
    requests.unknown_request_keys: requests_sql.UNKNOWN_REQUEST_KEYS,
    evaluation.log_loss: evaluation_sql.LOG_LOSS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.segment_metrics: evaluation_sql.SEGMENT_METRICS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.lift_deciles: evaluation_sql.LIFT_DECILES,
    evaluation.evaluate_saved_models: evaluation_sql.SAVED_MODEL_QUALITY,
    evaluation.replay_early_stopping: evaluation_sql.EARLY_STOPPING_LOSS_CURVES,
    evaluation.model_info: evaluation_sql.MODEL_INFO,
    evaluation.feature_importance: evaluation_sql.FEATURE_IMPORTANCE,
    evaluation.cv_summary: evaluation_sql.CV_SUMMARY,
    evaluation.compare_run_settings: evaluation_sql.RANKED_HYPERPARAMETERS,
    evaluation.log_run_metrics: evaluation_sql.RECORDED_RUNS,
    monitoring.prediction_log_daily: monitoring_sql.DAILY_VOLUME,
    monitoring.score_drift: monitoring_sql.SCORE_DRIFT,
    monitoring.risk_transitions: monitoring_sql.RISK_TRANSITIONS,
    monitoring.evaluate_batch_runs: monitoring_sql.BATCH_RUN_QUALITY,
    monitoring.calibration_table: monitoring_sql.CALIBRATION_TABLE,
    streams.score_stream: streams_sql.REQUEST_OUTCOMES,
    streams.stream_usage_features: features_sql.USAGE_FEATURES,
    streams.stream_transaction_features: features_sql.TRANSACTION_FEATURES,
    streams.stream_deliveries: streams_sql.DAILY_DELIVERIES,
    streams.stream_request_health: streams_sql.HOURLY_REQUEST_HEALTH,
    streams.stream_latest_scores: streams_sql.LATEST_SCORES,
}

# Reports that return rows even with no subscribers, given a single model that splits on two features.
EXPECTED_ROW_COUNTS = {
    features.table_shapes: 5,
    features.raw_data_quality: 12,
    features.check_join_coverage: 3,
    steps.check_row_count: 1,
    preparation.screen_feature_columns: 29,
    evaluation.log_loss: 1,
    evaluation.roc_auc: 1,
    evaluation.threshold_sweep: 99,
    evaluation.model_info: 1,
    evaluation.feature_importance: 2,
    evaluation.log_run_metrics: 1,
}


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, request):
    with side_by_side(
        spark, folder, selected_param_values(request, "query")
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, folder, query):
    assert_tables_equal(results[query].result(), run_sql(SQL_BY_QUERY[query], folder))


def test_empty_inputs_yield_expected_row_counts(spark, tmp_path):
    write_empty_tables(tmp_path)
    with side_by_side(spark, str(tmp_path), SQL_BY_QUERY) as futures:
        row_counts = {
            query: future.result().num_rows for query, future in futures.items()
        }
    assert {
        query: count for query, count in row_counts.items() if count
    } == EXPECTED_ROW_COUNTS
