"""Test model quality with the full default training budgets, on tables large enough for reliable metrics."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest

from ebbline.jobs.classifiers import filter_latest_week
from ebbline.plans import classifiers, inputs, survival
from ebbline.schemas import NUMERIC_FEATURES, ROW_KEY
from ebbline.storage.workspace import OUTPUT_DIR_KEY, Workspace
from tests import brute_force
from tests.support import configured, rows, run_queries


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("full_budgets")


@pytest.fixture(scope="module")
def reports(spark, data_root, output):
    with configured(spark, {OUTPUT_DIR_KEY: str(output)}):
        queries = [
            classifiers.classifier_report,
            classifiers.selected_feature_report,
            survival.survival_report,
        ]
        futures = run_queries(spark, queries, f"{data_root}/sf0.1")
    return {
        query: future.result().to_pandas().set_index(["model", "split"])
        for query, future in futures.items()
    }


def get_query_workspace(spark, output: Path, query) -> Workspace:
    (query_dir,) = output.glob(f"{query.__name__}-*")
    return Workspace(spark, str(query_dir))


def best_feature_auc(workspace: Workspace) -> float:
    train = workspace.read("matrices").where("split = 'train'").toArrow()
    return 0.5 + max(
        abs(brute_force.auc_by_ranks(train["label"], train[name]) - 0.5)
        for name in NUMERIC_FEATURES
    )


@pytest.fixture(scope="module")
def best_single_feature(spark, output, reports) -> float:
    return best_feature_auc(
        get_query_workspace(spark, output, classifiers.classifier_report)
    )


@pytest.mark.parametrize(
    "model, lead, floor",
    [("logistic", 0.03, 0.66), ("forest", 0.02, 0.63), ("boosted", 0.05, 0.66)],
)
def test_classifier_beats_best_feature_and_meets_min_test_auc(
    reports, best_single_feature, model, lead, floor
):
    report = reports[classifiers.classifier_report]
    assert report.auc[model, "train"] >= best_single_feature + lead
    assert report.n_rows[model, "test"] >= 3000 and report.auc[model, "test"] >= floor


@pytest.mark.parametrize("model", ["logistic", "boosted"])
def test_feature_selection_auc_drop_is_within_tolerance(reports, model):
    test_metrics = reports[classifiers.selected_feature_report].loc[model, "test"]
    assert (
        test_metrics.n_rows >= 3000
        and test_metrics.auc >= 0.63
        and test_metrics.auc_change >= -0.05
    )


@pytest.mark.parametrize("model, floor", [("cox_base", 0.61), ("cox_tuned", 0.63)])
def test_penalised_cox_model_meets_min_test_concordance(reports, model, floor):
    report = reports[survival.survival_report]
    assert (
        report.riders[model, "test"] >= 1000
        and report.concordance[model, "test"] >= floor
    )
    assert floor < report.mean_auc["cox_tuned", "test"] < 1


def test_hyperparameter_search_selects_best_model_and_scores_every_rider_week(
    spark, medium_tables, output
):
    with configured(spark, {OUTPUT_DIR_KEY: str(output)}):
        scored = classifiers.searched_churn_model(spark, medium_tables).toPandas()
    workspace = get_query_workspace(spark, output, classifiers.searched_churn_model)
    candidates = rows(workspace.read("candidates"), "mean_auc", "candidate")
    assert len(candidates) == 47 and set(scored.candidate) == {candidates[-1][1]}
    assert (
        scored.predicted
        == (scored.score > workspace.read("threshold").first().threshold)
    ).all()

    joined = scored.merge(
        workspace.read("scored_rows").toPandas(), on=[*ROW_KEY, "split"]
    )
    assert (
        0
        < len(joined)
        == scored.split.notna().sum()
        < len(scored)
        == len(scored.drop_duplicates(list(ROW_KEY)))
    )
    np.testing.assert_allclose(joined.score_x, joined.score_y, atol=1e-12)

    gains = (
        workspace.read("auc_gain").where("split = 'test'").toPandas().set_index("model")
    )
    test = scored[scored.split == "test"]
    assert gains.auc_gain["searched"] == pytest.approx(
        brute_force.auc(test.label, test.score) - gains.auc["logistic"]
    )
    assert not workspace.read("riders_at_risk").isEmpty()

    train = scored[scored.split == "train"]
    assert len(train) >= 5000 and 0.66 <= candidates[-1][0] <= 0.78
    assert (
        brute_force.auc_by_ranks(train.label, train.score)
        >= best_feature_auc(workspace) + 0.05
    )


@pytest.fixture(scope="module")
def unseen_rows(spark, medium_tables):
    queries = [
        classifiers.score_new_extracts,
        classifiers.walk_forward_backtest,
        classifiers.at_risk_reasons,
    ]
    return {
        query: future.result().to_pandas()
        for query, future in run_queries(spark, queries, medium_tables).items()
    }


def test_contributions_sum_to_log_odds_and_slow_deliveries_increase_risk(
    spark, medium_tables, unseen_rows
):
    reasons = unseen_rows[classifiers.at_risk_reasons]
    riders = reasons.groupby("rider_key").agg(
        {"score": "max", "base_value": "max", "contribution": "sum"}
    )
    np.testing.assert_allclose(
        riders.base_value + riders.contribution,
        np.log(riders.score / (1 - riders.score)),
    )
    latest = filter_latest_week(inputs.history(spark, medium_tables)).toPandas()
    delivery_times = reasons[reasons.factor == "rider_delivery_time"].merge(
        latest, on="rider_key"
    )
    assert (
        len(reasons) == 26 * len(latest)
        and delivery_times.contribution.corr(delivery_times.rider_delivery_time) > 0
    )


def test_saved_model_meets_min_auc_on_new_exports(unseen_rows):
    scored = unseen_rows[classifiers.score_new_extracts]
    assert brute_force.auc_by_ranks(scored.label, scored.score) >= 0.70


@pytest.mark.parametrize("score", ["logistic_score", "boosted_score"])
def test_walk_forward_models_meet_min_auc_in_each_half_year(unseen_rows, score):
    scored = unseen_rows[classifiers.walk_forward_backtest]
    eligible = scored[(scored.train_rows >= 5000) & (scored.cutoff >= date(2021, 1, 1))]
    aucs = {
        cutoff: brute_force.auc_by_ranks(fold.label, fold[score])
        for cutoff, fold in eligible.groupby("cutoff")
    }
    assert aucs and min(aucs.values()) >= 0.68, aucs
