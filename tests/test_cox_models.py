import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbline.models import blocks, newton
from ebbline.models.cox import efron, elastic_net, residuals
from ebbline.models.cox.elastic_net import CrossValidation, PenaltyPath
from ebbline.models.cox.model import CoxModel
from ebbline.models.cox.unpenalized import CoxFit, chi_squared_sf
from ebbline.operators.score_cards import apply_score_cards
from ebbline.plans import survival_sql
from ebbline.schemas import COVARIATES
from ebbline.session import create_local_df
from ebbline.settings import PathSettings
from tests import brute_force
from tests.support import assert_same_table, configured, rows, run_sql

FEATURE_NAMES = ["up", "down", "echo", "noise"]


@pytest.fixture(scope="module")
def planted():
    """Simulate data with log hazard 0.7 * up - 0.005 * down, many tied durations, and `echo` correlated with `up`."""
    rng = np.random.default_rng(6)
    up, down, jitter, noise = rng.normal(size=(4, 400))
    churn_times = 8 * rng.exponential(np.exp(0.5 * down - 0.7 * up))
    censoring_times = rng.uniform(0, 25, 400)
    x = np.column_stack([up, 100 * down + 5000, up + 0.1 * jitter, noise])
    return (
        x,
        np.minimum(churn_times, censoring_times).astype(int),
        churn_times < censoring_times,
    )


@pytest.fixture(scope="module")
def table(spark, planted):
    records = [
        (index, index % 3, *x, int(duration), bool(event))
        for index, (x, duration, event) in enumerate(zip(*planted))
    ]
    ddl = f"id int, fold int, {' double, '.join(FEATURE_NAMES)} double, duration int, event boolean"
    return create_local_df(spark, records, ddl).selectExpr("*", "0.1D as constant")


def test_small_fit_matches_hand_computed_values(spark):
    records = zip(
        [1, 2, 2, 2, 3, 4, 5, 6],
        map(bool, [1, 1, 1, 0, 1, 0, 1, 0]),
        [3, 1, 2, 2, 0, 1, 2, 0],
    )
    riders_df = create_local_df(spark, records, "duration int, event boolean, x int")
    assert CoxFit.fit(riders_df, ["x"], efron=False).estimates[0][1:] == pytest.approx(
        (0.706024, 0.576845), abs=1e-6
    )
    assert PenaltyPath.fit(riders_df, ["x"], PathSettings(standardize=False)).alphas[
        0
    ] == pytest.approx(0.359623)
    fit = CoxFit.fit(riders_df, ["x"])
    assert (fit.null_log_likelihood, fit.log_likelihood) == pytest.approx(
        (-7.896553, -6.999611), abs=1e-6
    )
    expected = (0.713132, 2.040372, 0.574077, -0.412038, 1.838302, 1.242224, 0.214154)
    assert fit.summary(spark).first()[1:] == pytest.approx(expected, abs=1e-5)
    fit_stats = (
        fit.statistics(spark)
        .select("partial_aic", "ratio_statistic", "p_value")
        .first()
    )
    assert tuple(fit_stats) == pytest.approx((15.999222, 1.793884, 0.180454), abs=1e-5)


def test_fit_maximizes_efron_likelihood_and_skips_constant_features(
    spark, planted, table, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 37)
    fit = CoxFit.fit(table, ["constant", *FEATURE_NAMES])
    summary = fit.summary(spark).toPandas().set_index("covariate")
    assert fit.degrees == 4 and summary.loc["constant"].isna().all()
    log_likelihood, gradient, information = brute_force.cox_likelihood(
        *planted, summary.coefficient[FEATURE_NAMES].to_numpy(), efron=True
    )
    std_errors = np.sqrt(np.diag(np.linalg.inv(information)))
    assert fit.log_likelihood == pytest.approx(log_likelihood, rel=1e-12)
    np.testing.assert_allclose(
        np.linalg.solve(information, gradient) / std_errors, 0, atol=1e-7
    )
    np.testing.assert_allclose(summary.std_error[FEATURE_NAMES], std_errors, rtol=1e-8)
    assert summary.lower_95["down"] < -0.005 < summary.upper_95["down"]


@pytest.mark.parametrize("churned", [False, True])
def test_fit_converges_with_single_outlier(planted, table, churned):
    x, durations, events = planted
    outlier = np.flatnonzero((events == churned) & (durations > 2))[0]
    x = np.where(np.arange(len(x))[:, None] == outlier, [0, 1e9, 0, 0], x)
    columns = {
        name: F.expr(f"if(id = {outlier}, {value}D, {name})")
        for name, value in zip(FEATURE_NAMES, x[outlier])
    }
    fit = CoxFit.fit(table.withColumns(columns), FEATURE_NAMES)
    assert fit.status == "converged"
    _, coefficients, std_errors = map(np.array, zip(*fit.estimates))
    _, gradient, information = brute_force.cox_likelihood(
        x, durations, events, coefficients, efron=True
    )
    np.testing.assert_allclose(
        np.linalg.solve(information, gradient) / std_errors, 0, atol=1e-6
    )


@pytest.mark.parametrize(
    "riders, churned, measure, value",
    [
        (1, True, "working_hours", 1e8),
        (1, True, "working_hours", 1e9),
        (1, False, "working_hours", 1e9),
        (2, True, "completed_deliveries", 4e9),
    ],
)
def test_fit_converges_with_outliers_in_squared_features(
    spark, small_tables, riders, churned, measure, value
):
    pdf = (
        run_sql(survival_sql.SURVIVAL_TABLE, small_tables)
        .sort_by("rider_key")
        .to_pandas()
    )
    pdf.loc[
        pdf.index[(pdf.event == churned) & (pdf.duration > 2)][:riders], measure
    ] += value
    pdf["sqr_orders_working_hours"] = (
        pdf.completed_deliveries.astype(float) ** 2 + pdf.working_hours**2
    )
    pdf["log_sqr_orders_working_hours"] = np.log(pdf.sqr_orders_working_hours)
    fit = CoxFit.fit(spark.createDataFrame(pa.Table.from_pandas(pdf)), COVARIATES)
    assert fit.status == "converged"
    _, coefficients, std_errors = map(np.array, zip(*fit.estimates))
    observed = (
        pdf[list(COVARIATES)].to_numpy(float),
        pdf.duration.to_numpy(),
        pdf.event.to_numpy(),
    )
    step, expected_std_errors = brute_force.precise_cox_step(*observed, coefficients)
    np.testing.assert_allclose(step / expected_std_errors, 0, atol=1e-6)
    np.testing.assert_allclose(std_errors, expected_std_errors, rtol=1e-6)


def test_efron_correction_is_exact_for_many_tied_events(spark, monkeypatch):
    monkeypatch.setattr(efron, "_RUN_TERMS", 1000)
    x = np.array([0, 1, 0, 1, 2, 0, 2.0])
    durations = np.array([1, 1, 1, 2, 2, 2, 3])
    events = np.arange(7) % 3 != 2
    counts = np.array([9000, 14_000, 500, 3000, 6000, 4000, 10])
    riders = {
        "x": x.repeat(counts),
        "duration": durations.repeat(counts),
        "event": events.repeat(counts),
    }
    fit = CoxFit.fit(spark.createDataFrame(pa.table(riders)), ["x"])
    ((_, beta, std_error),) = fit.estimates
    log_likelihood = beta * (counts * x)[events].sum()
    gradient = (counts * x)[events].sum()
    information = 0
    for time in (1, 2, 3):
        tied = events & (durations == time)
        tie_fractions = np.arange(counts[tied].sum())[:, None] / counts[tied].sum()
        weights = (
            counts * np.exp(beta * x) * ((durations >= time) - tied * tie_fractions)
        )
        total = weights.sum(axis=1)
        mean = weights @ x / weights.sum(axis=1)
        log_likelihood = log_likelihood - np.log(total).sum()
        gradient = gradient - mean.sum()
        information += (weights @ x**2 / total - mean**2).sum()
    assert (
        fit.log_likelihood == pytest.approx(log_likelihood, rel=1e-12)
        and abs(gradient * std_error) < 1e-8
    )
    assert std_error == pytest.approx(information**-0.5, rel=1e-8)


@pytest.mark.parametrize(
    "change, rows_kept",
    [
        ("2 * up + 1", "true"),
        ("-duration", "true"),
        ("int(id = 0 and not event or duration > 21 and not event)", "true"),
        ("down", "not event"),
    ],
    ids=["collinear", "perfectly_ordered", "rare_and_never_churning", "no_events"],
)
def test_fit_reports_likelihood_without_unique_maximum(
    spark, table, caplog, change, rows_kept
):
    fit = CoxFit.fit(
        table.where(rows_kept).selectExpr("*", f"{change} as other"), ["up", "other"]
    )
    assert fit.status in ("singular", "unconverged") and fit.status in caplog.text
    assert rows(fit.summary(spark), "coefficient", "p_value") == [(None, None)] * 2
    assert fit.log_likelihood is None and np.isfinite(fit.null_log_likelihood)


@pytest.mark.parametrize(
    "statistic, degrees, tail",
    [
        (3.841459, 1, 0.05),
        (9.210340, 2, 0.01),
        (16.918978, 9, 0.05),
        (2.732637, 8, 0.95),
        (1e7, 9, 0),
    ],
)
def test_chi_squared_sf_matches_reference_values(statistic, degrees, tail):
    assert chi_squared_sf(statistic, degrees) == pytest.approx(tail, abs=1e-7)


@pytest.mark.parametrize(
    "settings",
    [PathSettings(steps=12), PathSettings(0.99, 0.0001, 12, standardize=False)],
    ids=["scaled", "unscaled"],
)
def test_penalty_path_satisfies_kkt_conditions_at_every_step(planted, table, settings):
    x, durations, events = planted
    x = (x - x.mean(axis=0)) / (x.std(axis=0) if settings.standardize else 1)
    path = PenaltyPath.fit(table, [*FEATURE_NAMES, "constant"], settings)
    assert path.alphas[-1] / path.alphas[0] == pytest.approx(settings.min_ratio)
    assert not path.at(1).weight.any() and path.at(2).weight.any()
    for alpha, model in zip(path.alphas, path.models, strict=True):
        beta = model.weight[:-1]
        score = brute_force.cox_likelihood(x, durations, events, beta, efron=False)[
            1
        ] / len(x)
        subgradient = (score - alpha * (1 - settings.l1_ratio) * beta) / (
            alpha * settings.l1_ratio
        )
        assert (
            np.abs(subgradient).max() == pytest.approx(1, abs=1e-6)
            and model.weight[-1] == 0
        )
        np.testing.assert_allclose(
            subgradient[beta != 0], np.sign(beta[beta != 0]), atol=1e-6
        )


def test_unconverged_steps_are_retained_and_flagged(spark, table, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    cv = CrossValidation.run(table, FEATURE_NAMES, 3, PathSettings(steps=5))
    steps_df = cv.path.to_frame(spark)
    assert rows(steps_df, "step", "converged") == [
        (step, step == 1) for step in range(1, 6) for _ in FEATURE_NAMES
    ]
    assert (
        cv.path.at(5).transform(table).where("risk is null").isEmpty()
        and (cv.scores[:, 1:] == 0.5).all()
    )


def test_cross_validation_matches_independent_fits(spark, planted, table):
    x, durations, events = planted
    cv = CrossValidation.run(
        table, FEATURE_NAMES, 3, PathSettings(steps=4, min_ratio=0.1, l1_ratio=0.5)
    )
    for fold in range(3):
        train_mask = np.arange(len(x)) % 3 != fold
        z = (x - x[train_mask].mean(axis=0)) / x[train_mask].std(axis=0)
        for step, alpha in enumerate(cv.path.alphas):
            beta = brute_force.fit_elastic_net_cox(
                z[train_mask], durations[train_mask], events[train_mask], alpha, 0.5
            )
            expected = brute_force.concordance(
                durations[~train_mask], events[~train_mask], z[~train_mask] @ beta
            )
            assert cv.scores[fold, step] == pytest.approx(expected, abs=5e-4)
    best_rows = cv.to_frame(spark).where("best").collect()
    assert [row.mean_concordance for row in best_rows] == [cv.scores.mean(axis=0).max()]


def test_degenerate_folds_get_chance_level_concordance(table):
    cv = CrossValidation.run(
        table.where("fold = 0"), FEATURE_NAMES, 3, PathSettings(steps=3)
    )
    assert (cv.scores == 0.5).all() and cv.best_step == 1


def test_penalty_path_is_empty_without_events(spark, table):
    censored_df = table.where("not event")
    assert CrossValidation.run(censored_df, FEATURE_NAMES, 3).to_frame(spark).isEmpty()
    path = PenaltyPath.fit(censored_df, FEATURE_NAMES)
    assert path.to_frame(spark).isEmpty()
    assert path.at(100).transform(censored_df).where("risk is not null").isEmpty()


def test_model_round_trips_through_score_card(spark, table):
    model = CoxModel(("up", "down"), [0.5, 5000.0], [1.0, 100.0], [0.7, -0.5])
    score_card_df = model.to_score_card(spark, "saved")
    assert_same_table(
        CoxModel.from_score_card(score_card_df).transform(table), model.transform(table)
    )
    assert_same_table(
        apply_score_cards(table, score_card_df, FEATURE_NAMES).drop("model"),
        model.transform(table),
    )


def test_warm_starts_give_same_path_with_fewer_evaluations(table, monkeypatch):
    original_loss = elastic_net.negative_log_likelihood
    evaluation_counts = []

    def counting_loss(packed, coefficients, *held_out):
        evaluation_counts[-1] += len(coefficients)
        return original_loss(packed, coefficients, *held_out)

    def fit_weights(spacing):
        monkeypatch.setattr(elastic_net, "ANCHOR_SPACING", spacing)
        evaluation_counts.append(0)
        return np.array(
            [model.weight for model in PenaltyPath.fit(table, FEATURE_NAMES).models]
        )

    monkeypatch.setattr(elastic_net, "negative_log_likelihood", counting_loss)
    warm = fit_weights(elastic_net.ANCHOR_SPACING)
    cold = fit_weights(1)
    np.testing.assert_allclose(warm, cold, atol=1e-8)
    assert ((warm == 0) == (cold == 0)).all() and evaluation_counts[
        0
    ] < 0.8 * evaluation_counts[1]


def test_cross_validation_is_independent_of_risk_range_partitioning(spark, table):
    def compute_scores():
        return CrossValidation.run(
            table.withColumn("up", F.round("up")),
            FEATURE_NAMES,
            3,
            PathSettings(steps=4),
        ).scores

    baseline_scores = compute_scores()
    with configured(spark, {"spark.sql.shuffle.partitions": "37"}):
        np.testing.assert_array_equal(compute_scores(), baseline_scores)


def test_scaled_schoenfeld_residuals_and_trends_match_reference(
    planted, table, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(residuals, "_RUN_TERMS", 7)
    fit = CoxFit.fit(table, [*FEATURE_NAMES, "constant"])
    (_, durations, events), beta = planted, np.array(
        [coefficient for _, coefficient, _ in fit.estimates]
    )
    covariance = np.linalg.inv(
        brute_force.cox_likelihood(*planted, beta, efron=True)[2]
    )
    expected = (
        events.sum() * brute_force.schoenfeld_residuals(*planted, beta) @ covariance
    )
    actual = residuals.compute_schoenfeld_residuals(table, fit, "id")
    np.testing.assert_allclose(
        [row[1:] for row in rows(actual, "id", *FEATURE_NAMES)],
        expected,
        rtol=1e-5,
        atol=1e-5,
    )

    hazards = [
        (events & (durations == time)).sum() / (durations >= time).sum()
        for time in range(durations.max() + 1)
    ]
    time = 1 - np.cumprod(np.subtract(1, hazards))[durations[events]]
    slope = (time - time.mean()) @ expected / (time.var() * len(time))
    z = slope * time.std() / np.sqrt(covariance.diagonal())
    ph_results = (
        residuals.check_proportional_hazards(table, actual, fit)
        .toPandas()
        .set_index("covariate")
    )
    np.testing.assert_allclose(
        ph_results.loc[FEATURE_NAMES, ["slope", "z"]],
        np.column_stack([slope, z]),
        rtol=1e-5,
    )
    assert ph_results.loc["constant"].isna().all() and ph_results.p_value.min() > 0.01


def test_proportional_hazards_check_detects_decaying_effect_and_is_null_for_single_event_time(
    spark,
):
    def run_ph_check(df):
        fit = CoxFit.fit(df, ["x"])
        return residuals.check_proportional_hazards(
            df, residuals.compute_schoenfeld_residuals(df, fit, "id"), fit
        ).first()

    base_df = spark.range(2000).selectExpr(
        "id % 2 as x", "id", "-10 * ln(rand(1)) / (1 + id % 2 * 3) as time"
    )
    riders_df = base_df.selectExpr(
        "*",
        "int(if(time < 3, time, 3 - 10 * ln(rand(2)))) as duration",
        "true as event",
    )
    ph_result = run_ph_check(riders_df)
    assert ph_result.slope < 0 and ph_result.p_value < 1e-6
    assert tuple(
        run_ph_check(riders_df.withColumn("event", F.col("duration") == 0))
    ) == ("x", None, None, None)
