"""Each job against its DuckDB reference SQL, on the smallest scale and on the odd-rows tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from riskloom.plans import features, logs, metrics, modeling, profiles, scoring

PAIRS = [
    (features.build_application_features, features.APPLICATION_FEATURES_SQL),
    (features.build_bureau_features, features.BUREAU_FEATURES_SQL),
    (features.build_training_set, features.TRAINING_SET_SQL),
    (features.point_in_time_join, features.POINT_IN_TIME_JOIN_SQL),
    (features.point_in_time_training_set, features.POINT_IN_TIME_TRAINING_SET_SQL),
    (features.materialize_online_features, features.ONLINE_SNAPSHOT_SQL),
    (features.materialize_online_incremental, features.ONLINE_SNAPSHOT_SQL),
    (features.online_feature_lookup, features.ONLINE_LOOKUP_SQL),
    (features.feature_snapshot_as_of, features.FEATURE_SNAPSHOT_AS_OF_SQL),
    (features.multi_entity_training_set, features.MULTI_ENTITY_TRAINING_SET_SQL),
    (features.refresh_bureau_features, features.REFRESHED_BUREAU_FEATURES_SQL),
    (features.feature_snapshot_changes, features.FEATURE_SNAPSHOT_CHANGES_SQL),
    (features.application_feature_history, features.APPLICATION_HISTORY_SQL),
    (profiles.application_missing_rates, profiles.APPLICATION_MISSING_RATES_SQL),
    (profiles.credit_status_profile, profiles.CREDIT_STATUS_PROFILE_SQL),
    (profiles.orphan_bureau_credits, profiles.ORPHAN_BUREAU_CREDITS_SQL),
    (profiles.application_revision_audit, profiles.APPLICATION_REVISION_AUDIT_SQL),
    (profiles.bureau_rereported_credits, profiles.BUREAU_REREPORTED_CREDITS_SQL),
    (profiles.bureau_skew_profile, profiles.BUREAU_SKEW_PROFILE_SQL),
    (features.feature_freshness_report, features.FEATURE_FRESHNESS_REPORT_SQL),
    (logs.log_decode, logs.LOG_DECODE_SQL),
    (logs.log_flatten, logs.LOG_FLATTEN_SQL),
    (logs.ingest_prediction_logs, logs.INGEST_PREDICTION_LOGS_SQL),
    (logs.log_date_partitions, logs.LOG_DATE_PARTITIONS_SQL),
    (logs.prediction_log_sink, logs.PREDICTION_LOG_SINK_SQL),
    (logs.log_redelivery_report, logs.LOG_REDELIVERY_REPORT_SQL),
    (logs.late_log_arrivals, logs.LATE_LOG_ARRIVALS_SQL),
    (logs.daily_prediction_summary, logs.DAILY_PREDICTION_SUMMARY_SQL),
    (metrics.queue_time_rate, metrics.QUEUE_TIME_RATE_SQL),
    (metrics.compute_time_rate, metrics.COMPUTE_TIME_RATE_SQL),
    (metrics.cumulative_requests, metrics.CUMULATIVE_REQUESTS_SQL),
    (metrics.load_ratio_histogram, metrics.LOAD_RATIO_HISTOGRAM_SQL),
    (metrics.failure_ratio_hourly, metrics.FAILURE_RATIO_HOURLY_SQL),
    (metrics.counter_resets, metrics.COUNTER_RESETS_SQL),
    (metrics.scrape_gaps, metrics.SCRAPE_GAPS_SQL),
    (metrics.endpoint_request_metrics, metrics.ENDPOINT_REQUEST_METRICS_SQL),
    (modeling.scaler_fit, modeling.SCALER_FIT_SQL),
    (modeling.standardize_features, modeling.STANDARDIZE_FEATURES_SQL),
    (modeling.mlp_logits, modeling.MLP_LOGITS_SQL),
    (modeling.evaluate_model_versions, modeling.EVALUATE_MODEL_VERSIONS_SQL),
    (modeling.calibration_by_bin, modeling.CALIBRATION_BY_BIN_SQL),
    (modeling.score_decile_lift, modeling.SCORE_DECILE_LIFT_SQL),
    (modeling.stratified_split, modeling.STRATIFIED_SPLIT_SQL),
    (modeling.resolve_model_alias, modeling.RESOLVE_MODEL_ALIAS_SQL),
    (modeling.feature_drift_psi, modeling.FEATURE_DRIFT_PSI_SQL),
    (scoring.request_reject_summary, scoring.REQUEST_REJECT_SUMMARY_SQL),
    (scoring.request_validation, scoring.REQUEST_VALIDATION_SQL),
    (scoring.serve_prediction_requests, scoring.SERVE_PREDICTION_REQUESTS_SQL),
    (scoring.shadow_score_comparison, scoring.SHADOW_SCORE_COMPARISON_SQL),
    (scoring.score_application_test, scoring.SCORE_APPLICATION_TEST_SQL),
    (scoring.score_requests_from_online_features, scoring.SCORE_REQUESTS_FROM_ONLINE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), sql, sf0001)


ODD_PAIRS = [p for p in PAIRS if p[0] in {
    features.refresh_bureau_features, features.feature_snapshot_changes, features.multi_entity_training_set,
    features.build_bureau_features, features.build_training_set, features.point_in_time_join,
    features.point_in_time_training_set, features.materialize_online_incremental, features.application_feature_history,
    profiles.application_missing_rates, profiles.bureau_rereported_credits, profiles.application_revision_audit,
    logs.log_decode, logs.ingest_prediction_logs, logs.late_log_arrivals, metrics.load_ratio_histogram,
    metrics.counter_resets, metrics.failure_ratio_hourly, modeling.stratified_split,
    scoring.request_validation, scoring.serve_prediction_requests, scoring.request_reject_summary,
    modeling.feature_drift_psi,
}]


@pytest.mark.parametrize("job,sql", ODD_PAIRS, ids=[j.__name__ for j, _ in ODD_PAIRS])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
