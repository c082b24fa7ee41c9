"""Check that every job expressible in SQL matches its reference query."""

import pytest

from riskloom.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    scorecards,
    scorecards_sql,
    scoring,
    scoring_sql,
    segmentation,
    segmentation_sql,
    steps,
    steps_sql,
)
from riskloom.streaming import disengagement, outcomes, payments, requests, results_sql
from tests.support import assert_matches_sql, sample_dir

REFERENCE_QUERIES = {
    ingestion.ingest_payment_files: ingestion_sql.INGESTED_PAYMENTS,
    ingestion.rejected_payment_lines: ingestion_sql.REJECTED_LINES,
    ingestion.merge_payment_deliveries: ingestion_sql.MERGED_PAYMENTS,
    ingestion.payment_rule_checks: ingestion_sql.RULE_VIOLATIONS,
    features.customer_features: features_sql.INDEXED_FEATURES,
    features.feature_vocabulary: features_sql.VOCABULARY,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.feature_label_join: features_sql.LABELLED_FEATURES,
    features.incremental_customer_features: features_sql.FEATURES_WITH_LOADS,
    features.point_in_time_features: features_sql.FEATURES_AT_OPENING,
    segmentation.rfm_table: segmentation_sql.RFM,
    segmentation.rfm_at_reference_date: segmentation_sql.RFM_AT_REPORTING_TIME,
    segmentation.rfm_scaled: segmentation_sql.SCALED_RFM,
    segmentation.rfm_monthly_snapshots: segmentation_sql.MONTHLY_SNAPSHOTS,
    segmentation.kmeans_assign: segmentation_sql.ASSIGNMENTS,
    segmentation.cluster_profile: segmentation_sql.CLUSTER_PROFILE,
    segmentation.high_risk_flag: segmentation_sql.HIGH_RISK_FLAGS,
    segmentation.segment_migration: segmentation_sql.SEGMENT_MIGRATIONS,
    evaluation.classification_metrics: evaluation_sql.THRESHOLD_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.auc_confidence_interval: evaluation_sql.AUC_INTERVALS,
    evaluation.score_cutoff_table: evaluation_sql.SCORE_CUTOFFS,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.best_model: evaluation_sql.EXPERIMENT_WINNERS,
    scoring.parse_feature_records: scoring_sql.REQUEST_INPUTS,
    scoring.rejected_records: scoring_sql.REJECTED_REQUESTS,
    scoring.score_batch: scoring_sql.REQUEST_SCORES,
    scoring.score_customers: scoring_sql.CUSTOMER_SCORES,
    scoring.latest_customer_scores: scoring_sql.LATEST_SCORES,
    scoring.predict_all_models: scoring_sql.ALL_PREDICTIONS,
    scoring.champion_challenger: scoring_sql.BAND_MIGRATIONS,
    scorecards.woe_bins: scorecards_sql.WOE_BINS,
    scorecards.information_value: scorecards_sql.INFORMATION_VALUES,
    scorecards.woe_encode: scorecards_sql.WOE_FEATURES,
    monitoring.proxy_backtest: monitoring_sql.PROXY_LABEL_METRICS,
    monitoring.adverse_selection_report: monitoring_sql.FALSE_POSITIVES_BY_SPENDING,
    monitoring.score_backtest: monitoring_sql.DEFAULTS_BY_BAND,
    monitoring.monthly_model_performance: monitoring_sql.PERFORMANCE_BY_MONTH,
    monitoring.default_vintages: monitoring_sql.VINTAGE_CURVES,
    monitoring.score_stability: monitoring_sql.SCORE_STABILITY,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    monitoring.request_feature_audit: monitoring_sql.AUDITED_REQUESTS,
    monitoring.loan_book_risk: monitoring_sql.OPEN_BOOK,
    monitoring.recalibrate_proxy: monitoring_sql.RECENCY_RULES,
    exploration.feature_correlations: exploration_sql.CORRELATIONS,
    requests.score_stream: results_sql.ANSWERS,
    requests.stream_request_monitor: results_sql.DAILY_REQUESTS,
    payments.stream_payment_ingest: results_sql.DAILY_TOTALS,
    payments.stream_rfm: results_sql.LIVE_RFM,
    payments.stream_customer_scores: results_sql.LIVE_SCORES,
    disengagement.stream_disengagement_alerts: results_sql.SILENCES,
    outcomes.stream_outcome_join: results_sql.SCORED_LOANS,
    steps.parse_timestamp: steps_sql.DELIVERED_TIMES,
    steps.time_parts: steps_sql.TIME_PARTS,
    steps.amount_stats: steps_sql.AMOUNT_STATISTICS,
    steps.time_stats: steps_sql.TIME_STATISTICS,
    steps.fill_missing: steps_sql.FILLED_STATISTICS,
    steps.modal_categories: steps_sql.MODES,
    steps.one_hot: steps_sql.INDICATORS,
    steps.reference_date: steps_sql.REFERENCE_TIME,
    steps.rfm_monetary: steps_sql.MONETARY,
    steps.rfm_frequency: steps_sql.FREQUENCY,
    steps.rfm_recency: steps_sql.RECENCY,
    steps.cluster_risk_score: steps_sql.CLUSTER_RISKS,
    steps.riskiest_cluster: steps_sql.RISKIEST_CLUSTER,
    steps.predict_proba: steps_sql.SERVED_PREDICTIONS,
    steps.credit_score: steps_sql.LOGGED_SCORES,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(job(spark, data_dir), REFERENCE_QUERIES[job], data_dir)
