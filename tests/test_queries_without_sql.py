"""Check sampling, model-fitting and approximate queries against reference computations on the same inputs."""

import numpy as np
import pandas as pd
import pytest

from ebbline.plans import (
    backtests,
    backtests_sql,
    classifiers,
    classifiers_sql,
    exploration,
    files,
    panels,
    panels_sql,
    quality,
    survival,
    survival_sql,
)
from ebbline.schemas import (
    COMPONENT_INPUTS,
    COMPONENT_SCORES,
    COVARIATES,
    NUMERIC_FEATURES,
    ROW_KEY,
)
from tests import brute_force
from tests.support import assert_same_table, run_queries, run_sql

KEY = list(ROW_KEY)

QUERIES = [
    classifiers.at_risk_riders,
    classifiers.boosted_churn_model,
    classifiers.logistic_benchmark,
    classifiers.forest_benchmark,
    classifiers.forest_feature_importance,
    classifiers.design_matrix,
    classifiers.logistic_coefficients,
    classifiers.rider_split,
    classifiers.split_prevalence,
    classifiers.stratified_folds,
    survival.cox_tuned_model,
    survival.cox_base_model,
    survival.survival_curves_by_penalty,
    survival.coxnet_cross_validation,
    survival.coxnet_path,
    survival.cox_summary,
    survival.cox_fit_statistics,
    survival.survival_split,
    survival.survival_folds,
    files.files_to_feature_panel,
    panels.feature_panel,
    panels.pca_components,
    panels.pca_scores,
    panels.approx_peer_deciles,
    exploration.scatter_grid,
    quality.approx_active_riders,
    quality.approx_measure_quantiles,
    backtests.approx_roc_auc,
    backtests.approx_concordance,
]


@pytest.fixture(scope="module")
def outcomes(spark, small_tables):
    return run_queries(spark, QUERIES, small_tables)


@pytest.fixture(scope="module")
def result(outcomes, small_tables):
    """Return a function that fetches the result of a query or SQL string, sorted by rider and period."""

    def get_result(source) -> pd.DataFrame:
        pdf = (
            run_sql(source, small_tables)
            if isinstance(source, str)
            else outcomes[source].result()
        ).to_pandas()
        return pdf.sort_values([name for name in KEY if name in pdf], ignore_index=True)

    return get_result


@pytest.fixture(scope="module")
def riders(result):
    table = result(survival_sql.SURVIVAL_TABLE)
    return (
        table[list(COVARIATES)].to_numpy(float),
        table.duration.to_numpy(),
        table.event.to_numpy(),
    )


def compute_reference_pca(panel):
    x = panel[list(COMPONENT_INPUTS)].to_numpy(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    loadings = np.array(
        [
            v * np.sign(max(v, key=abs))
            for v in np.linalg.svd(z, full_matrices=False)[2][:3]
        ]
    )
    return loadings, z @ loadings.T


def test_pca_loadings_and_scores_match_reference(result):
    loadings, scores = compute_reference_pca(result(panels_sql.TENURE_PANEL))
    actual = result(panels.pca_components).pivot(
        index="component", columns="feature", values="loading"
    )
    np.testing.assert_allclose(actual[list(COMPONENT_INPUTS)], loadings, atol=1e-9)
    for query in (panels.pca_scores, panels.feature_panel):
        np.testing.assert_allclose(
            result(query)[list(COMPONENT_SCORES)], scores, atol=1e-9
        )
    file_panel = result(files.files_to_feature_panel)
    np.testing.assert_allclose(
        file_panel[list(COMPONENT_SCORES)],
        compute_reference_pca(file_panel)[1],
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "part", ["TENURE_PANEL", "MINMAX_FEATURE_PANEL", "WEEKLY_VARIATION", "PEER_DECILES"]
)
def test_feature_panel_contains_each_feature_group(outcomes, small_tables, part):
    expected = run_sql(getattr(panels_sql, part), small_tables)
    assert_same_table(
        outcomes[panels.feature_panel].result().select(expected.column_names), expected
    )


def test_scatter_grid_counts_rows_per_cell(result):
    panel = result(panels.feature_panel)
    grid = result(exploration.scatter_grid)
    axes = {
        "hours_deliveries": ("working_hours", "completed_deliveries"),
        "tenure_hours": ("tenure", "working_hours"),
        "components": ("pca_2", "pca_1"),
    }
    for pair, (x, y) in axes.items():
        actual = grid[grid.pair == pair].set_index(["label", "x_cell", "y_cell"]).n_rows
        assert (
            actual.to_dict()
            == np.floor(panel[["label", x, y]]).value_counts().to_dict()
        )


def test_rider_split_is_consistent_across_jobs(result):
    split, matrix, folds = map(
        result,
        (
            classifiers.rider_split,
            classifiers.design_matrix,
            classifiers.stratified_folds,
        ),
    )
    assert (split.split == "train").sum() == round(0.95 * len(split))
    assert (
        matrix.groupby(["rider_key", "split"]).size().to_dict()
        == split.set_index(["rider_key", "split"]).n_rows.to_dict()
    )
    assert (folds.fold.isna() == (matrix.split == "test")).all()
    assert np.ptp(pd.crosstab(folds.label, folds.fold).to_numpy(), axis=1).max() <= 1
    churn_shares = result(classifiers.split_prevalence).set_index("split").churn_share
    assert churn_shares.to_dict() == pytest.approx(
        matrix.groupby("split").label.mean().to_dict()
    )


def test_design_matrix_encodes_balanced_feature_panel(result):
    matrix = result(classifiers.design_matrix)
    levels = result(classifiers_sql.CATEGORY_LEVELS)
    panel = result(classifiers_sql.BALANCED_ROWS)[KEY].merge(
        result(panels.feature_panel)
    )
    np.testing.assert_allclose(
        matrix[["label", *NUMERIC_FEATURES]],
        panel[["label", *NUMERIC_FEATURES]],
        atol=1e-9,
    )
    assert (
        matrix.row_key
        == panel.year.astype(str) + panel.week.astype(str) + panel.rider_key
    ).all()
    level_names = levels.set_index("slot").name
    for slot, category in (
        ("country_slot", "country_code"),
        ("city_slot", "city_id"),
        ("batch_slot", "batch_number"),
    ):
        assert (
            matrix[slot].map(level_names)
            == f"{category}_" + panel[category].astype(str)
        ).all()
    assert set(matrix.width) == {23 + len(levels)}


def test_logistic_models_match_reference(result):
    matrix = result(classifiers.design_matrix)
    one_hot = np.eye(matrix.width[0] - 23)[
        matrix[["country_slot", "city_slot", "batch_slot"]]
    ].sum(axis=1)
    x = np.column_stack([matrix[list(NUMERIC_FEATURES)], one_hot])
    is_train = matrix.split == "train"
    *weights, intercept = brute_force.fit_logistic_regression(
        x[is_train], matrix.label[is_train].to_numpy()
    )
    np.testing.assert_allclose(
        result(classifiers.logistic_benchmark).score,
        1 / (1 + np.exp(-x @ weights - intercept)),
        atol=1e-7,
    )

    panel = result(panels_sql.TENURE_PANEL)
    terms = result(classifiers.logistic_coefficients)
    expected = brute_force.fit_logistic_regression(
        panel[terms.term[:-1]].to_numpy(float), panel.label.to_numpy()
    )
    np.testing.assert_allclose(
        terms[["coefficient", "odds_ratio"]].T, [expected, np.exp(expected)], rtol=1e-7
    )


def test_tree_models_separate_classes_on_training_set(result):
    for query in (classifiers.forest_benchmark, classifiers.boosted_churn_model):
        train = result(query).query("split == 'train'")
        assert (
            train.score.between(0, 1).all()
            and brute_force.auc(train.label, train.score) > 0.7
        )
    importance = result(classifiers.forest_feature_importance).sort_values("position")
    assert len(importance) == result(classifiers.design_matrix).width[0]
    assert (
        importance.importance.is_monotonic_decreasing
        and importance.importance.sum() == pytest.approx(1)
    )


def test_at_risk_rider_scores_match_boosted_model(result):
    joined = result(classifiers.at_risk_riders).merge(
        result(classifiers.boosted_churn_model), on=KEY
    )
    assert 0 < len(joined) < len(result(classifiers.at_risk_riders))
    np.testing.assert_allclose(joined.score_x, joined.score_y, atol=1e-12)
    assert (joined.flagged == joined.predicted).all()


def test_unpenalised_cox_model_matches_reference(result, riders):
    summary = result(survival.cox_summary)
    statistics = result(survival.cox_fit_statistics).iloc[0]
    loglik, gradient, information = brute_force.cox_likelihood(
        *riders, summary.coefficient.to_numpy(), efron=True
    )
    np.testing.assert_allclose(
        np.linalg.solve(information, gradient) / summary.std_error, 0, atol=1e-7
    )
    np.testing.assert_allclose(
        summary.std_error**2, np.diag(np.linalg.inv(information)), rtol=1e-7
    )
    assert (statistics.riders, statistics.events, statistics.degrees) == (
        len(riders[0]),
        riders[2].sum(),
        9,
    )
    assert statistics.log_likelihood == pytest.approx(loglik)
    assert statistics.concordance == pytest.approx(
        brute_force.concordance(*riders[1:], riders[0] @ summary.coefficient)
    )


def assert_optimal(x, durations, events, beta, alpha, l1_ratio):
    grad = brute_force.cox_likelihood(x, durations, events, beta, efron=False)[1] / len(
        x
    )
    subgrad = (grad - alpha * (1 - l1_ratio) * beta) / (alpha * l1_ratio)
    active = np.abs(beta * x.std(axis=0)) > 1e-9
    assert np.abs(subgrad).max() <= 1 + 1e-5
    np.testing.assert_allclose(subgrad[active], np.sign(beta[active]), atol=1e-5)


def test_coxnet_path_satisfies_kkt_conditions(result, riders):
    x, durations, events = riders
    path = result(survival.coxnet_path)
    assert len(path) == 900 and not path.coefficient[path.step == 1].any()
    for _, step in path[path.step % 11 == 1].groupby("step"):
        assert_optimal(
            x / x.std(axis=0),
            durations,
            events,
            step.coefficient.to_numpy(),
            step.alpha.iloc[0],
            0.9,
        )


@pytest.mark.parametrize(
    "query, seed", [(survival.cox_base_model, 5), (survival.cox_tuned_model, 37)]
)
def test_elastic_net_risks_match_optimal_fit_on_training_set(
    result, riders, query, seed
):
    risks = result(query)
    is_train = (result(query).split == "train").to_numpy()
    assert (
        risks.split.tolist()
        == result(survival.survival_split).query(f"seed == {seed}").split.tolist()
    )
    x, durations, events = riders
    x = (x - x[is_train].mean(axis=0)) / (
        x[is_train].std(axis=0) if "alpha" in risks else 1
    )
    beta = np.linalg.lstsq(x, risks.risk)[0]
    np.testing.assert_allclose(x @ beta, risks.risk, atol=1e-9)
    train_data = x[is_train], durations[is_train], events[is_train]
    if "alpha" in risks:
        assert (result(survival.survival_folds).fold.notna() == is_train).all()
        assert risks.alpha[0] == pytest.approx(
            result(survival.coxnet_cross_validation).query("best").alpha.item()
        )
        assert_optimal(*train_data, beta, risks.alpha[0], 0.9)
    else:
        max_gradient = np.abs(
            brute_force.cox_likelihood(*train_data, 0 * beta, efron=False)[1]
        ).max()
        assert_optimal(
            *train_data, beta, 1e-4 * max_gradient / is_train.sum() / 0.99, 0.99
        )


def test_survival_curves_diverge_from_nelson_aalen_as_penalty_decreases(result):
    train = result(survival.cox_base_model).query("split == 'train'")
    hazards = pd.Series(
        {time: 1 / (train.duration >= time).sum() for time in train.duration}
    )[train.duration[train.event]]
    curves = (
        result(survival.survival_curves_by_penalty)
        .set_index(["step", "week"])
        .sort_index()
    )
    np.testing.assert_allclose(
        curves.mean_survival[1],
        [np.exp(-hazards[hazards.index <= week].sum()) for week in range(1, 120)],
    )
    spread = (curves.highest - curves.lowest).groupby("step").max()
    assert spread[1] == 0 and len(spread) == 5 and (spread.diff()[1:] > 0).all()


def test_approximate_metrics_are_within_tolerance(outcomes, small_tables):
    exact_auc = run_sql(backtests_sql.MODEL_AUC, small_tables).drop_columns("auc_gain")
    assert_same_table(
        outcomes[backtests.approx_roc_auc].result(), exact_auc, tolerance=0.001
    )
    estimates = outcomes[backtests.approx_concordance].result().drop_columns("events")
    assert_same_table(
        estimates,
        run_sql(backtests_sql.CONCORDANCE, small_tables).select(estimates.column_names),
        tolerance=0.001,
    )


def test_approximate_quantiles_and_distinct_counts_are_within_tolerance(result):
    weeks = result(panels_sql.FINITE_WEEKS)
    for _, (measure, percent, n_values, estimate) in result(
        quality.approx_measure_quantiles
    ).iterrows():
        values = weeks[measure].dropna()
        tol = 0.001 * n_values + 1
        assert n_values == len(values)
        assert (
            (values < estimate).sum() + 1 - tol
            <= percent * n_values / 100
            <= (values <= estimate).sum() + tol
        )
    active_weeks = (
        weeks[weeks.completed_deliveries > 0]
        .dropna(subset="rider_id")
        .fillna({"city_id": 0})
    )
    expected = active_weeks.groupby(["year", "city_id"]).rider_id.agg(
        ["size", "nunique"]
    )
    actual = (
        result(quality.approx_active_riders).set_index(["year", "city_id"]).sort_index()
    )
    np.testing.assert_allclose(actual, expected, rtol=0.05)


def test_approximate_deciles_use_nearest_rank_for_small_groups(result):
    for _, peers in result(panels.approx_peer_deciles).groupby(
        ["year", "week", "city_id"]
    ):
        deliveries = peers.completed_deliveries.to_numpy()
        cut_points = np.sort(deliveries)[
            [-(-k * len(peers) // 10) - 1 for k in range(1, 10)]
        ]
        assert (
            peers.decile.tolist()
            == (1 + (cut_points < deliveries[:, None]).sum(axis=1)).tolist()
        )
