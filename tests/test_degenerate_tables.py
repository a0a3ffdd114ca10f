"""Every query returns no rows or null values, rather than failing, on empty or degenerate input tables."""

import inspect

import pytest

from ebbline.plans import (
    backtests,
    classifiers,
    exploration,
    files,
    panels,
    quality,
    streams,
    survival,
)
from tests.support import run_queries, week, write_tables

QUERIES = [
    query
    for module in (
        files,
        classifiers,
        survival,
        panels,
        exploration,
        backtests,
        quality,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
]

EMPTY_INPUT_ROW_COUNTS = {
    files.churn_study_run: 11,
    files.feature_drift_report: 20,
    classifiers.balancing_funnel: 3,
    classifiers.boosted_random_search: 47,
    classifiers.classifier_report: 6,
    classifiers.forest_feature_importance: 23,
    classifiers.logistic_coefficients: 10,
    classifiers.selected_feature_report: 4,
    classifiers.split_prevalence: 2,
    survival.cox_assumption_check: 9,
    survival.cox_fit_statistics: 1,
    survival.cox_summary: 9,
    survival.survival_report: 5,
    panels.pca_components: 36,
    quality.approx_measure_quantiles: 40,
    quality.cleaning_funnel: 7,
    quality.describe_columns: 20,
    quality.null_counts: 15,
}


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    return run_queries(spark, QUERIES, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_row_count_on_empty_tables(on_empty_tables, query):
    assert len(on_empty_tables[query].result()) == EMPTY_INPUT_ROW_COUNTS.get(query, 0)


def test_classifier_outputs_are_null_when_all_training_labels_are_churn(
    spark, tmp_path
):
    single_week_rows = [week(rider, 2021, 1) for rider in range(29)]
    dropped_by_balancing = [
        week(rider, 2021, n) for rider in range(29, 39) for n in (1, 2, 3, 20, 21)
    ]
    weeks = single_week_rows + dropped_by_balancing
    data_dir = write_tables(
        tmp_path,
        rider_weeks=weeks,
        rider_first_orders=[{"rider_id": rider} for rider in range(39)],
    )
    queries = [
        classifiers.classifier_report,
        classifiers.at_risk_riders,
        classifiers.at_risk_reasons,
    ]
    report, riders, reasons = (
        future.result().to_pandas()
        for future in run_queries(spark, queries, data_dir).values()
    )
    assert len(reasons) == 10 * 26 and reasons.drop(
        columns=["rider_key", "factor"]
    ).isna().all(axis=None)
    assert (
        sorted(report.n_rows) == [1, 1, 1, 28, 28, 28]
        and (report.churn_share == 1).all()
    )
    assert (
        report[["auc", "threshold", "tp", "accuracy", "auc_gain"]].isna().all(axis=None)
    )
    assert len(riders) == 10 and riders[["score", "flagged", "position"]].isna().all(
        axis=None
    )


def test_cox_metrics_are_null_without_churn_events(spark, tmp_path):
    weeks = [
        week(rider, 2021, n, completed_deliveries=rider)
        for rider in range(1, 15)
        for n in range(rider, 16)
    ]
    data_dir = write_tables(
        tmp_path,
        rider_weeks=weeks,
        rider_first_orders=[{"rider_id": rider} for rider in range(15)],
    )
    report = survival.survival_report(spark, data_dir).toPandas()
    assert sorted(report.riders) == [3, 3, 7, 7, 10] and not report.events.any()
    assert report[["concordance", "mean_auc"]].isna().all(axis=None)
