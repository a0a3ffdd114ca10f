"""Backtests of external models from their logs: `scored_weeks` for classifiers, `rider_risks` for survival models."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import monitoring
from ebbline.jobs.classifiers import BASELINE
from ebbline.operators import concordance, curves, roc
from ebbline.operators import dynamic_auc as over_time
from ebbline.operators.forecast_accuracy import forecast_accuracy
from ebbline.schemas import PERIOD
from ebbline.settings import SurvivalSettings
from ebbline.sources.tables import read_table
from ebbline.storage.scratch import materialize, scratch_scope
from ebbline.storage.workspace import Workspace

_MODEL = ["model"]
_MODEL_AND_SPLIT = ["model", "split"]
_SETTINGS = SurvivalSettings()


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_weeks")


def _read_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rider_risks")


def _build_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.apply_thresholds(
        _read_scores(spark, data_dir), youden_threshold(spark, data_dir), _MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each model and split."""
    return roc.roc_curve(
        roc.rank_scores(_read_scores(spark, data_dir), _MODEL_AND_SPLIT),
        _MODEL_AND_SPLIT,
    )


def compare_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC and its gain over the logistic baseline for each model and split."""
    auc_df = roc.roc_auc(
        roc.rank_scores(_read_scores(spark, data_dir), _MODEL_AND_SPLIT),
        _MODEL_AND_SPLIT,
    )
    return roc.with_auc_gain(materialize(auc_df), BASELINE, ["split"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUC for each model and split to within 0.002, without ranking every score."""
    return roc.approx_roc_auc(_read_scores(spark, data_dir), _MODEL_AND_SPLIT)


def weekly_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly AUC and calibration on the test split to monitor drift."""
    by = [*_MODEL, *PERIOD]
    return roc.compute_calibration_and_auc(
        roc.rank_scores(_read_scores(spark, data_dir).where("split = 'test'"), by), by
    )


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes Youden's J on the train split for each model."""
    return roc.find_youden_threshold(
        roc.rank_scores(_read_scores(spark, data_dir).where("split = 'train'"), _MODEL),
        _MODEL,
    )


@scratch_scope()
def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every logged row using its model's train threshold and store the predictions."""
    return Workspace.fresh(spark, "threshold_predictions").store(
        "predictions", lambda: _build_predictions(spark, data_dir)
    )


def confusion_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and churn rate for each model and split, using the train threshold."""
    return roc.confusion_matrix(_build_predictions(spark, data_dir), _MODEL_AND_SPLIT)


@scratch_scope()
def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every logged row with a churn probability calibrated on its model's train split."""
    return monitoring.calibrate_scores(
        _read_scores(spark, data_dir), Workspace.fresh(spark, "calibrate_scores")
    )


def baseline_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each survival model's cumulative baseline hazard from the train split."""
    return curves.estimate_baseline_hazard(
        _read_risks(spark, data_dir).where("split = 'train'"), _MODEL
    )


@scratch_scope()
def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and store survival probabilities at weeks 1 to 119 for each model and test rider."""
    test_df = _read_risks(spark, data_dir).where("split = 'test'")
    predicted_curves = curves.survival_curves(
        test_df,
        baseline_hazard(spark, data_dir),
        _MODEL,
        "rider_id",
        _SETTINGS.curve_weeks,
    )
    return Workspace.fresh(spark, "survival_curves").store(
        "survival_curves", lambda: predicted_curves
    )


def survival_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly predicted survival, observed survival and Brier score for each model on the test split."""
    return forecast_accuracy(
        _read_risks(spark, data_dir), _MODEL, _SETTINGS.curve_weeks
    )


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact concordance index for each survival model and split."""
    concordance_df = concordance.concordance_index(
        _read_risks(spark, data_dir), _MODEL_AND_SPLIT
    )
    return concordance_df.withColumns(
        {name: concordance.as_bigint(name) for name in concordance.PAIR_COUNTS}
    )


def approx_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the concordance index for each model and split to within 0.002, without ranking every risk."""
    return concordance.approx_concordance(
        _read_risks(spark, data_dir), _MODEL_AND_SPLIT
    )


def dynamic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each survival model's cumulative/dynamic AUC by week on the test split."""
    return over_time.compute_dynamic_auc(
        _read_risks(spark, data_dir), _MODEL, _SETTINGS.auc_weeks
    ).drop("survival_drop")


def mean_dynamic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each survival model's weekly AUC, weighted by the distribution of churn times in the test split."""
    return over_time.compute_mean_dynamic_auc(
        over_time.compute_dynamic_auc(
            _read_risks(spark, data_dir), _MODEL, _SETTINGS.auc_weeks
        ),
        _MODEL,
    )
