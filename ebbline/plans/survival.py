"""Survival analysis plans that model rider tenure from early activity."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.calendar import period_number
from ebbline.jobs import monitoring, survival
from ebbline.models.cox.elastic_net import PenaltyPath
from ebbline.models.cox.unpenalized import CoxFit
from ebbline.operators import curves
from ebbline.operators.joins import union_by_name
from ebbline.operators.score_cards import apply_score_cards, rank_score_cards
from ebbline.operators.survival_table import with_effort_segment
from ebbline.plans import inputs
from ebbline.schemas import COVARIATES
from ebbline.session import run_concurrently
from ebbline.settings import SurvivalSettings
from ebbline.sources.tables import read_table
from ebbline.storage.scratch import materialize, scratch_scope
from ebbline.storage.workspace import Workspace

_SETTINGS = SurvivalSettings()


@scratch_scope()
def survival_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per rider with duration, churn indicator and covariates from their first three weeks."""
    return Workspace.fresh(spark, "survival_table").store(
        "survival_table", lambda: inputs.riders(spark, data_dir)
    )


def survival_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's 70/30 train/test assignment for the base and tuned models."""
    riders_df = inputs.riders(spark, data_dir).select("rider_key")

    def split_with_seed(seed: int) -> DataFrame:
        return survival.split_table(riders_df, seed).select(
            F.lit(seed).alias("seed"), "*"
        )

    return union_by_name(
        *run_concurrently(
            spark,
            [
                partial(split_with_seed, _SETTINGS.base_seed),
                partial(split_with_seed, _SETTINGS.tuned_seed),
            ],
        )
    )


def survival_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's cross-validation fold for the tuned model, or null for riders in the test set."""
    split_df = survival.split_table(
        inputs.riders(spark, data_dir).select("rider_key"), _SETTINGS.tuned_seed
    )
    return union_by_name(
        survival.assign_tuning_folds(split_df), split_df.where("split = 'test'")
    ).drop("split")


def early_effort_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rider an effort quartile based on their first three weeks."""
    return with_effort_segment(inputs.riders(spark, data_dir)).select(
        "rider_key", "effort", "segment"
    )


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of riders who reach each tenure."""
    return curves.compute_retention_curve(inputs.riders(spark, data_dir))


def retention_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a retention curve for each early-effort quartile."""
    return curves.compute_retention_curve(
        with_effort_segment(inputs.riders(spark, data_dir)), ["segment"]
    )


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve and its 95% confidence intervals, accounting for censoring."""
    return curves.fit_kaplan_meier(inputs.riders(spark, data_dir))


def kaplan_meier_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves grouped by each rider's first city."""
    first_city = F.min_by("city_id", period_number()).alias("city_id")
    riders_df = survival.build_survival_table(
        inputs.activity(spark, data_dir).with_history(), _SETTINGS, first_city
    )
    return curves.fit_kaplan_meier(riders_df, ["city_id"])


@scratch_scope()
def cox_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each covariate's effect on the hazard. The saved `fit_status` table explains any null values."""
    model = CoxFit.fit(inputs.riders(spark, data_dir), COVARIATES)
    Workspace.fresh(spark, "cox_summary").store(
        "fit_status", lambda: model.statistics(spark)
    )
    return model.summary(spark)


@scratch_scope()
def cox_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpenalised Cox model's likelihood, AIC, likelihood-ratio test and concordance."""
    return survival.fit_plain_cox(
        inputs.riders(spark, data_dir), Workspace.fresh(spark, "cox_fit_statistics")
    ).drop("status")


@scratch_scope()
def cox_assumption_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the proportional hazards assumption for each covariate and save the underlying residuals."""
    workspace = Workspace.fresh(spark, "cox_assumption_check")
    return monitoring.check_proportional_hazards(
        inputs.riders(spark, data_dir), workspace
    )


@scratch_scope()
def coxnet_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised coefficients for 100 decreasing penalties, showing which covariates are selected first."""
    path_df = PenaltyPath.fit(inputs.riders(spark, data_dir), COVARIATES).to_frame(
        spark
    )
    stored_df = Workspace.fresh(spark, "coxnet_path").store(
        "penalty_path", lambda: path_df
    )
    return stored_df.select("step", "covariate", "alpha", "coefficient")


@scratch_scope()
def coxnet_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validated concordance for each penalty and flag the best one."""
    split_df = survival.split_table(
        inputs.riders(spark, data_dir), _SETTINGS.tuned_seed
    )
    return survival.cross_validate(split_df).to_frame(spark)


@scratch_scope()
def cox_base_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unscaled elastic net, save it with its evaluation metrics, and return each rider's risk score."""
    return survival.fit_base_model(
        inputs.riders(spark, data_dir), Workspace.fresh(spark, "cox_base_model")
    )


def survival_curves_by_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min and max test-set survival curves for each of the base model's five largest penalties."""
    split_df = materialize(
        survival.split_table(inputs.riders(spark, data_dir), _SETTINGS.base_seed)
    )
    path_df = PenaltyPath.fit(
        split_df.where("split = 'train'"), COVARIATES, _SETTINGS.base_path
    ).to_frame(spark)
    predictions_df = survival.curves_by_penalty(
        split_df, path_df, F.col("split") == "test", _SETTINGS.curve_weeks
    )
    return predictions_df.groupBy("step", "alpha", "week").agg(
        F.avg("survival").alias("mean_survival"),
        F.min("survival").alias("lowest"),
        F.max("survival").alias("highest"),
    )


@scratch_scope()
def cox_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the cross-validated elastic net, save it with its evaluation metrics, and return each rider's risk score."""
    return survival.fit_tuned_model(
        inputs.riders(spark, data_dir), Workspace.fresh(spark, "cox_tuned_model")
    )


@scratch_scope()
def current_rider_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast current riders' survival probabilities 4, 13, 26 and 52 weeks ahead with the saved tuned Cox model."""
    workspace = Workspace.fresh(spark, "current_rider_forecast")
    survival.fit_tuned_model(inputs.riders(spark, data_dir), workspace)
    return survival.forecast_current_riders(
        inputs.history(spark, data_dir), workspace, workspace
    )


@scratch_scope()
def survival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and save the full survival analysis, and return each Cox model's concordance per split."""
    return survival.run_survival_analysis(
        inputs.activity(spark, data_dir).with_history(),
        Workspace.fresh(spark, "survival_report"),
    )


def apply_hazard_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rider's risk score and relative hazard for every stored scorecard."""
    risks_df = apply_score_cards(
        inputs.riders(spark, data_dir),
        read_table(spark, data_dir, "hazard_models"),
        COVARIATES,
    )
    return risks_df.select(
        "model", "rider_key", "risk", F.exp("risk").alias("relative_hazard")
    )


def hazard_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored scorecards by concordance with the riders' observed survival times."""
    score_cards_df = read_table(spark, data_dir, "hazard_models")
    return rank_score_cards(
        apply_score_cards(inputs.riders(spark, data_dir), score_cards_df, COVARIATES),
        score_cards_df,
    )
