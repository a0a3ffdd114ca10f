"""Compare every query that can be expressed in SQL against its DuckDB reference result."""

import pytest

from ebbline.plans import (
    backtests,
    backtests_sql,
    classifiers,
    classifiers_sql,
    exploration,
    exploration_sql,
    files,
    files_sql,
    panels,
    panels_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    survival,
    survival_sql,
)
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    CLUSTER_PLAN_CONF,
    assert_same_table,
    configured,
    run_queries,
    run_sql,
)

REFERENCE_SQL = {
    quality.repeated_key_audit: quality_sql.REPEATED_KEYS,
    quality.lookup_audit: quality_sql.LOOKUP_COVERAGE,
    quality.cleaning_funnel: quality_sql.CLEANING_FUNNEL,
    quality.describe_columns: quality_sql.COLUMN_PROFILES,
    quality.null_counts: quality_sql.NULL_COUNTS,
    quality.weekly_mean_deliveries: quality_sql.WEEKLY_MEAN_DELIVERIES,
    panels.load_activity: panels_sql.LOADED_ACTIVITY,
    panels.clean_activity: panels_sql.CLEANED_ACTIVITY,
    panels.label_churn: panels_sql.LABELLED_PANEL,
    panels.refresh_churn_labels: panels_sql.LABEL_CHANGES,
    panels.tenure_panel: panels_sql.TENURE_PANEL,
    panels.weekly_variation: panels_sql.WEEKLY_VARIATION,
    panels.rolling_mean_deliveries: panels_sql.ROLLING_MEAN_DELIVERIES,
    panels.city_week_percentiles: panels_sql.CITY_WEEK_PERCENTILES,
    panels.peer_deciles: panels_sql.PEER_DECILES,
    panels.standardized_features: panels_sql.STANDARDIZED_FEATURES,
    panels.minmax_features: panels_sql.MINMAX_FEATURE_PANEL,
    exploration.weekly_churn_odds: exploration_sql.WEEKLY_CHURN_ODDS,
    exploration.customer_churn_odds: exploration_sql.CUSTOMER_CHURN_ODDS,
    exploration.activity_gaps: exploration_sql.ACTIVITY_GAPS,
    exploration.rider_lifetimes: exploration_sql.RIDER_LIFETIMES,
    exploration.churn_odds_by_tenure: exploration_sql.CHURN_ODDS_BY_TENURE,
    exploration.class_box_stats: exploration_sql.CLASS_BOX_STATS,
    exploration.tenure_histogram: exploration_sql.TENURE_HISTOGRAM,
    exploration.log_feature_density: exploration_sql.LOG_FEATURE_DENSITY,
    exploration.variation_density: exploration_sql.VARIATION_DENSITY,
    exploration.churn_exploration_report: exploration_sql.CHURN_SHARES,
    exploration.feature_exploration_report: exploration_sql.FEATURE_SHARES,
    exploration.rider_base_ledger: exploration_sql.RIDER_LEDGER,
    backtests.roc_curve: backtests_sql.ROC_CURVES,
    backtests.compare_model_auc: backtests_sql.MODEL_AUC,
    backtests.weekly_model_auc: backtests_sql.WEEKLY_MODEL_AUC,
    backtests.youden_threshold: backtests_sql.YOUDEN_THRESHOLDS,
    backtests.threshold_predictions: backtests_sql.THRESHOLD_PREDICTIONS,
    backtests.confusion_and_accuracy: backtests_sql.CONFUSION_MATRICES,
    backtests.calibrate_scores: backtests_sql.CALIBRATED_SCORES,
    backtests.survival_forecast_accuracy: backtests_sql.FORECAST_ACCURACY,
    backtests.baseline_hazard: backtests_sql.BASELINE_HAZARDS,
    backtests.survival_curves: backtests_sql.SURVIVAL_CURVES,
    backtests.concordance_index: backtests_sql.CONCORDANCE,
    backtests.dynamic_auc: backtests_sql.DYNAMIC_AUC,
    backtests.mean_dynamic_auc: backtests_sql.MEAN_DYNAMIC_AUC,
    survival.survival_table: survival_sql.SURVIVAL_TABLE,
    survival.early_effort_quartiles: survival_sql.EARLY_EFFORT_QUARTILES,
    survival.retention_curve: survival_sql.RETENTION_CURVE,
    survival.retention_by_quartile: survival_sql.RETENTION_BY_QUARTILE,
    survival.kaplan_meier: survival_sql.KAPLAN_MEIER,
    survival.kaplan_meier_by_city: survival_sql.KAPLAN_MEIER_BY_CITY,
    survival.apply_hazard_models: survival_sql.SCORE_CARD_RISKS,
    survival.hazard_model_backtest: survival_sql.SCORE_CARD_RANKING,
    files.read_activity_files: files_sql.ACTIVITY_FILE_ROWS,
    files.read_first_order_files: files_sql.FIRST_ORDER_FILE_ROWS,
    files.activity_file_audit: files_sql.ACTIVITY_FILE_AUDIT,
    files.activity_file_columns: files_sql.ACTIVITY_FILE_COLUMNS,
    files.load_extract_folder: files_sql.LOADED_EXPORTS,
    files.merge_extracts: files_sql.MERGED_ACTIVITY,
    files.feature_drift_report: files_sql.FEATURE_DRIFT,
    streams.stream_load_extracts: files_sql.LOADED_EXPORTS,
    streams.stream_upsert_activity: streams_sql.CURRENT_VERSIONS,
    streams.stream_weekly_activity: streams_sql.WEEKLY_ACTIVITY,
    streams.stream_churn_events: streams_sql.CHURN_EVENTS,
    streams.stream_score_monitor: streams_sql.SCORE_COUNTS,
    classifiers.balance_classes: classifiers_sql.BALANCED_ROWS,
    classifiers.balancing_funnel: classifiers_sql.BALANCING_FUNNEL,
    classifiers.category_levels: classifiers_sql.CATEGORY_LEVELS,
}


@pytest.fixture(
    scope="module", params=["sample_tables", "awkward_tables_with_cluster_plans"]
)
def results(request, spark, small_tables, tmp_path_factory):
    if request.param == "sample_tables":
        return small_tables, run_queries(spark, REFERENCE_SQL, small_tables)
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    with configured(spark, CLUSTER_PLAN_CONF):
        return data_dir, run_queries(spark, REFERENCE_SQL, data_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, query):
    data_dir, futures = results
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert len(expected) > 0
    assert_same_table(futures[query].result(), expected)
