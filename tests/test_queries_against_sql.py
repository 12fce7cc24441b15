"""Tests that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from tests.compare import assert_matches_sql
from tillscore.queries import (
    defaults,
    evaluation,
    evidence,
    exploration,
    features,
    ingestion,
    labels,
    monitoring,
    preprocessing,
    scoring,
    streams,
)

CASES = [
    (ingestion.ingest_transaction_files, ingestion.ACCEPTED_RECORDS_SQL),
    (ingestion.quarantine_csv_lines, ingestion.QUARANTINED_LINES_SQL),
    (ingestion.infer_csv_schema, ingestion.INFERRED_TYPES_SQL),
    (ingestion.merge_transactions, ingestion.MERGED_TRANSACTIONS_SQL),
    (exploration.volume_check, exploration.VOLUME_SQL),
    (exploration.strict_time_check, exploration.UNPARSEABLE_TIMESTAMPS_SQL),
    (exploration.transaction_column_summary, exploration.COLUMN_SUMMARY_SQL),
    (exploration.value_counts, exploration.LEVEL_FREQUENCIES_SQL),
    (exploration.feature_correlations, exploration.CORRELATIONS_SQL),
    (features.temporal_features, features.TEMPORAL_FEATURES_SQL),
    (features.frequency_encode, features.FREQUENCIES_SQL),
    (features.customer_numeric_aggs, features.CUSTOMER_STATISTICS_SQL),
    (features.customer_modes, features.CUSTOMER_MODES_SQL),
    (features.customer_profile, features.PROFILES_SQL),
    (features.custom_profile_job, features.ACCOUNT_PROFILES_SQL),
    (features.refresh_customer_profiles, features.REFRESHED_PROFILES_SQL),
    (features.feature_job, features.FEATURE_TABLE_SQL),
    (features.feature_preview, features.FIRST_CUSTOMERS_SQL),
    (preprocessing.median_impute, preprocessing.MEDIAN_IMPUTED_SQL),
    (preprocessing.mode_impute, preprocessing.MODE_IMPUTED_SQL),
    (preprocessing.standard_scale, preprocessing.STANDARDISED_SQL),
    (preprocessing.one_hot_encode, preprocessing.ONE_HOT_SQL),
    (preprocessing.preprocess, preprocessing.PROFILE_FEATURES_SQL),
    (preprocessing.apply_saved_preprocessor, preprocessing.REFRESHED_FEATURES_SQL),
    (preprocessing.variance_select, preprocessing.VARIANCES_SQL),
    (evidence.woe_bins, evidence.WOE_BINS_SQL),
    (evidence.woe_encode, evidence.WOE_ENCODED_SQL),
    (evidence.information_value, evidence.INFORMATION_VALUES_SQL),
    (labels.rfm, labels.RFM_SQL),
    (labels.rfm_at_snapshot, labels.RFM_AT_REPORTING_DATE_SQL),
    (labels.rfm_monthly_history, labels.MONTHLY_RFM_SQL),
    (labels.label_summary, labels.LABEL_SUMMARY_SQL),
    (defaults.default_label_job, defaults.DEFAULT_LABELS_SQL),
    (defaults.score_default_backtest, defaults.MONTHLY_DEFAULTS_SQL),
    (defaults.vintage_default_curves, defaults.VINTAGES_SQL),
    (defaults.arrears_roll_rates, defaults.ROLL_RATES_SQL),
    (evaluation.classification_metrics, evaluation.THRESHOLD_METRICS_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.roc_curve, evaluation.ROC_POINTS_SQL),
    (evaluation.best_model, evaluation.BEST_MODEL_TYPES_SQL),
    (evaluation.experiment_results, evaluation.RUN_RESULTS_SQL),
    (scoring.score_table, scoring.TABLE_SCORES_SQL),
    (scoring.score_customers, scoring.LOOKUP_SCORES_SQL),
    (scoring.score_transactions, scoring.TRANSACTION_SCORES_SQL),
    (scoring.score_requests, scoring.RESPONSES_SQL),
    (scoring.parse_request_features, scoring.REQUEST_VALUES_SQL),
    (scoring.validate_requests, scoring.REJECTIONS_SQL),
    (monitoring.registry_backtest, monitoring.BACKTEST_SQL),
    (monitoring.score_cutoff_table, monitoring.CUTOFFS_SQL),
    (monitoring.score_calibration, monitoring.CALIBRATION_SQL),
    (monitoring.champion_challenger, monitoring.DECISION_CHANGES_SQL),
    (monitoring.segment_audit, monitoring.SEGMENT_RATES_SQL),
    (monitoring.score_reasons, monitoring.REFUSAL_REASONS_SQL),
    (monitoring.request_drift, monitoring.DRIFT_SQL),
    (streams.stream_ingest_files, streams.FILE_SUMMARY_SQL),
    (streams.stream_customer_aggs, features.CUSTOMER_STATISTICS_SQL),
    (streams.stream_rfm, streams.MERGED_RFM_SQL),
    (streams.stream_rescore_customers, streams.REFRESHED_SCORES_SQL),
    (streams.score_stream, streams.TIMESTAMPED_RESPONSES_SQL),
    (streams.stream_request_monitor, streams.HOURLY_REQUESTS_SQL),
    (streams.stream_lookup_scores, streams.LATEST_LOOKUP_SCORES_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_dir, as_if_large, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
