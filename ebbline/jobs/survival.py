"""Survival analysis: survival curves, three Cox models and their evaluation."""

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.calendar import period_number
from ebbline.jobs.design import SPLITS
from ebbline.models.cox.elastic_net import CrossValidation, PenaltyPath
from ebbline.models.cox.model import CoxModel
from ebbline.models.cox.unpenalized import CoxFit
from ebbline.operators import curves
from ebbline.operators.concordance import concordance_index
from ebbline.operators.dynamic_auc import compute_dynamic_auc, compute_mean_dynamic_auc
from ebbline.operators.joins import union_by_name
from ebbline.operators.loading import pseudonymize_riders
from ebbline.operators.sampling import split_by_test_share, with_folds
from ebbline.operators.score_cards import apply_score_cards
from ebbline.operators.survival_table import (
    aggregate_outcomes_and_covariates,
    trim_longest_durations,
    with_effort_segment,
)
from ebbline.schemas import COVARIATES
from ebbline.session import run_concurrently, create_local_df
from ebbline.settings import SurvivalSettings
from ebbline.storage.scratch import materialize
from ebbline.storage.workspace import Workspace

# Number of base model penalties, largest first, for which one example rider's curves are computed.
EXAMPLE_PENALTIES = 5

_RISK_COLUMNS = ("rider_key", "split", "duration", "event", "risk")


def build_survival_table(
    panel: DataFrame,
    settings: SurvivalSettings = SurvivalSettings(),
    *extra_aggs: Column
) -> DataFrame:
    """Aggregate an unbalanced panel to one row per `rider_key`. A `rider_id` key is hashed once per rider."""
    entity = "rider_key" if "rider_key" in panel.columns else "rider_id"
    riders = aggregate_outcomes_and_covariates(panel, entity, settings, *extra_aggs)
    pseudonymized = riders if entity == "rider_key" else pseudonymize_riders(riders)
    return trim_longest_durations(materialize(pseudonymized), settings.trim_weeks)


def split_table(
    table: DataFrame, seed: int, settings: SurvivalSettings = SurvivalSettings()
) -> DataFrame:
    """Assign each rider to the train or test `split` using the given seed."""
    return split_by_test_share(table, ["rider_key"], settings.test_share, seed)


def assign_tuning_folds(
    split_df: DataFrame, settings: SurvivalSettings = SurvivalSettings()
) -> DataFrame:
    """Return the riders in the training split, each assigned a cross-validation `fold`."""
    return with_folds(
        split_df.where("split = 'train'"),
        ["rider_key"],
        settings.folds,
        settings.fold_seed,
    )


def cross_validate(
    split_df: DataFrame, settings: SurvivalSettings = SurvivalSettings()
) -> CrossValidation:
    """Cross-validate the tuned model's penalty on the training split."""
    train = materialize(assign_tuning_folds(split_df, settings))
    return CrossValidation.run(train, COVARIATES, settings.folds, settings.tuned_path)


def _concordance(risks: DataFrame) -> DataFrame:
    return concordance_index(risks, ["split"])


def fit_plain_cox(table: DataFrame, workspace: Workspace) -> DataFrame:
    """Fit the unpenalised model on all riders, and return its `statistics`, which include the fit's status.

    Also stores the `model`, its `summary`, every rider's `risks` and their `concordance`.
    """
    spark = workspace.spark
    fit = cache(lambda: CoxFit.fit(table, COVARIATES))
    workspace.store("summary", lambda: fit().summary(spark))
    model = CoxModel.from_score_card(
        workspace.store("model", lambda: fit().model.to_score_card(spark, "cox"))
    )
    all_riders = table.withColumn("split", F.lit("all"))
    risks = workspace.store(
        "risks", lambda: model.transform(all_riders).select(*_RISK_COLUMNS)
    )
    concordance = workspace.store("concordance", lambda: _concordance(risks))

    def build_statistics() -> DataFrame:
        counts = table.selectExpr(
            "struct(count(*) as riders, count_if(event) as events)"
        ).scalar()
        fit_stats = fit().statistics(spark)
        return fit_stats.withColumn("sizes", counts).select(
            "sizes.*",
            *fit_stats.columns,
            concordance.select("concordance").scalar().alias("concordance")
        )

    return workspace.store("statistics", build_statistics)


def fit_base_model(
    table: DataFrame,
    workspace: Workspace,
    settings: SurvivalSettings = SurvivalSettings(),
) -> DataFrame:
    """Fit the unscaled elastic net at the last step of its regularisation path, and return every rider's `risks`.

    Also stores the `penalty_path`, the `model`, its `concordance`, its `baseline_hazard` and `example_curves`.
    """
    spark = workspace.spark
    split_df = workspace.store(
        "split_table", lambda: split_table(table, settings.base_seed, settings)
    )
    fit_path = cache(
        lambda: PenaltyPath.fit(
            split_df.where("split = 'train'"), COVARIATES, settings.base_path
        )
    )
    path_df = workspace.store("penalty_path", lambda: fit_path().to_frame(spark))
    card = workspace.store(
        "model",
        lambda: fit_path()
        .at(settings.base_path.steps)
        .to_score_card(spark, "cox_base"),
    )
    risks = workspace.store(
        "risks",
        lambda: CoxModel.from_score_card(card)
        .transform(split_df)
        .select(*_RISK_COLUMNS),
    )
    is_first_rider = F.col("rider_key") == split_df.select(F.min("rider_key")).scalar()
    workspace.store_all(
        concordance=lambda: _concordance(risks),
        baseline_hazard=lambda: curves.estimate_baseline_hazard(
            risks.where("split = 'train'"), ["split"]
        ),
        example_curves=lambda: curves_by_penalty(
            split_df, path_df, is_first_rider, settings.curve_weeks
        ),
    )
    return risks


def curves_by_penalty(
    split_df: DataFrame, path_df: DataFrame, rider_filter: Column, weeks: range
) -> DataFrame:
    """Predict survival curves for riders matching `rider_filter` at each of the path's largest penalties."""
    top_penalties = path_df.where(F.col("step") <= EXAMPLE_PENALTIES)
    cards = top_penalties.selectExpr(
        "step as model",
        "covariate as feature",
        "center",
        "spread",
        "coefficient as weight",
    )
    risks = apply_score_cards(split_df, cards, COVARIATES).withColumnRenamed(
        "model", "step"
    )
    baseline = curves.estimate_baseline_hazard(risks.where("split = 'train'"), ["step"])
    curves_by_step = curves.survival_curves(
        risks.where(rider_filter), baseline, ["step"], "rider_key", weeks
    )
    # Safe to broadcast: one row per selected penalty.
    return curves_by_step.join(
        F.broadcast(top_penalties.select("step", "alpha").distinct()), "step"
    )


def fit_tuned_model(
    table: DataFrame,
    workspace: Workspace,
    settings: SurvivalSettings = SurvivalSettings(),
) -> DataFrame:
    """Fit the scaled elastic net at its cross-validated penalty, and return every rider's `risks`.

    Also stores the `cross_validation` scores, the `penalty_path`, the `model` with its `baseline_hazard`, its
    `concordance`, and the test split's `weekly_auc`, `mean_auc` and `survival_curves`.
    """
    spark = workspace.spark
    split_df = workspace.store(
        "split_table", lambda: split_table(table, settings.tuned_seed, settings)
    )
    run_cv = cache(lambda: cross_validate(split_df, settings))
    cv_scores = workspace.store("cross_validation", lambda: run_cv().to_frame(spark))
    workspace.store("penalty_path", lambda: run_cv().path.to_frame(spark))
    card = workspace.store(
        "model",
        lambda: run_cv().path.at(run_cv().best_step).to_score_card(spark, "cox_tuned"),
    )
    alpha = cv_scores.where("best").select("alpha").scalar().alias("alpha")
    model = CoxModel.from_score_card(card)
    risks = workspace.store(
        "risks", lambda: model.transform(split_df).select(*_RISK_COLUMNS, alpha)
    )
    _evaluate_over_time(
        risks.withColumn("model", F.lit("cox_tuned")), workspace, settings
    )
    return risks


def _evaluate_over_time(
    risks: DataFrame, workspace: Workspace, settings: SurvivalSettings
) -> None:
    group_cols = ["model"]
    train = risks.where("split = 'train'")
    test = risks.where("split = 'test'")

    def predict_curves() -> DataFrame:
        baseline = workspace.store(
            "baseline_hazard",
            lambda: curves.estimate_baseline_hazard(train, group_cols),
        )
        return curves.survival_curves(
            test, baseline, group_cols, "rider_key", settings.curve_weeks
        )

    def compute_mean_auc() -> DataFrame:
        weekly_auc = workspace.store(
            "weekly_auc",
            lambda: compute_dynamic_auc(risks, group_cols, settings.auc_weeks),
        )
        return compute_mean_dynamic_auc(weekly_auc, group_cols)

    workspace.store_all(
        concordance=lambda: _concordance(risks),
        survival_curves=predict_curves,
        mean_auc=compute_mean_auc,
    )


def forecast_current_riders(
    panel: DataFrame,
    tuned_workspace: Workspace,
    workspace: Workspace,
    settings: SurvivalSettings = SurvivalSettings(),
) -> DataFrame:
    """Store survival `forecasts` for riders whose latest row is not churn, using the model from `fit_tuned_model`."""
    latest_values = [
        F.max_by(name, period_number()).alias(name)
        for name in ("label", "city_id", "tenure")
    ]
    current_riders = aggregate_outcomes_and_covariates(
        panel, "rider_key", settings, *latest_values
    ).where("label = 0")
    scored = CoxModel.from_score_card(tuned_workspace.read("model")).transform(
        current_riders
    )
    forecasts = curves.predict_conditional_survival(
        scored, tuned_workspace.read("baseline_hazard"), settings.forecast_weeks
    )
    return workspace.store(
        "forecasts",
        lambda: forecasts.select(
            "rider_key", "weeks_ahead", "city_id", "tenure", "risk", "survival"
        ),
    )


def run_survival_analysis(
    panel: DataFrame,
    workspace: Workspace,
    settings: SurvivalSettings = SurvivalSettings(),
) -> DataFrame:
    """Store the `survival_table`, its curves, each Cox model in a subfolder, and the `survival_report`."""

    def build_report() -> DataFrame:
        table = workspace.store(
            "survival_table", lambda: build_survival_table(panel, settings)
        )
        store_curves = partial(
            workspace.store_all,
            retention_curve=lambda: curves.compute_retention_curve(table),
            retention_by_quartile=lambda: curves.compute_retention_curve(
                with_effort_segment(table), ["segment"]
            ),
            kaplan_meier=lambda: curves.fit_kaplan_meier(table),
        )
        fit_tasks = [
            lambda: fit_plain_cox(table, workspace.child("cox")),
            lambda: fit_base_model(table, workspace.child("cox_base"), settings),
            lambda: fit_tuned_model(table, workspace.child("cox_tuned"), settings),
        ]
        run_concurrently(workspace.spark, [store_curves, *fit_tasks])
        splits = {"cox": ("all",), "cox_base": SPLITS, "cox_tuned": SPLITS}
        reports = union_by_name(
            *[
                _build_model_report(workspace, model, names)
                for model, names in splits.items()
            ]
        )
        mean_auc = (
            workspace.child("cox_tuned")
            .read("mean_auc")
            .selectExpr("model", "'test' as split", "mean_auc")
        )
        return reports.join(mean_auc, ["model", "split"], "left")

    return workspace.store("survival_report", build_report)


def _build_model_report(
    workspace: Workspace, model: str, splits: tuple[str, ...]
) -> DataFrame:
    """Return one row per split, even if the split is empty or the model could not be fitted."""
    model_workspace = workspace.child(model)
    counts = (
        model_workspace.read("risks")
        .groupBy("split")
        .agg(F.count("*").alias("riders"), F.count_if("event").alias("events"))
    )
    return (
        create_local_df(
            workspace.spark,
            [(model, split) for split in splits],
            "model string, split string",
        )
        .join(counts, "split", "left")
        .fillna(0)
        .join(
            model_workspace.read("concordance").select("split", "concordance"),
            "split",
            "left",
        )
    )
