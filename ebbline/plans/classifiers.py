"""Queries for class balancing, train/test splitting and churn classifier training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.jobs import classifiers, design, monitoring, scoring, selection
from ebbline.jobs.panel import store_training_panel
from ebbline.models.logistic import LogisticModel
from ebbline.operators import encoding, sampling
from ebbline.operators.churn_tables import count_classes
from ebbline.plans import inputs
from ebbline.schemas import CATEGORIES, MEASURES, ROW_KEY
from ebbline.session import create_local_df
from ebbline.settings import ClassifierSettings
from ebbline.storage.scratch import materialize, scratch_scope
from ebbline.storage.workspace import Workspace


def _balance_panel(panel: DataFrame) -> DataFrame:
    selected_riders = sampling.select_balanced_entities(
        panel, "rider_key", ClassifierSettings().odds_quantile
    )
    return panel.join(selected_riders.select("rider_key", "odds"), "rider_key")


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the panel by dropping riders who never churned and the churners with the lowest odds."""
    return _balance_panel(
        inputs.materialize_history_columns(spark, data_dir, *ROW_KEY, "label")
    )


def balancing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rider count, row count and churn share after each balancing step."""
    panel = inputs.activity(spark, data_dir).with_history()
    return sampling.compute_balancing_funnel(
        panel, "rider_id", ClassifierSettings().odds_quantile
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced panel's category levels with their one-hot vector indices."""
    panel = inputs.materialize_history_columns(
        spark, data_dir, "rider_key", "label", *CATEGORIES
    )
    return encoding.index_category_levels(_balance_panel(panel), CATEGORIES)


def rider_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the balanced panel's riders into train and test, sampling exactly 95% for training."""
    return design.split_riders(inputs.history(spark, data_dir)).select(
        "rider_key", "n_rows", "split"
    )


def split_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rider count, row count and churn share per split. Train and test shares should be similar."""
    return design.summarize_splits(design.split_riders(inputs.history(spark, data_dir)))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced rows, with the train rows assigned to three folds stratified by label."""
    panel = inputs.materialize_history_columns(spark, data_dir, *ROW_KEY, "label")
    split_df = materialize(
        panel.join(design.split_riders(panel).select("rider_key", "split"), "rider_key")
    )
    test_df = split_df.where("split = 'test'").drop("split")
    return design.assign_stratified_folds(
        split_df.where("split = 'train'")
    ).unionByName(test_df, allowMissingColumns=True)


@scratch_scope()
def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the train and test design matrices and return their union."""
    return inputs.build_training_design(
        data_dir, Workspace.fresh(spark, "design_matrix")
    ).rows


@scratch_scope()
def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression coefficients and odds ratios for the measures and tenure, fitted on the full panel."""
    layout = encoding.FeatureLayout((*MEASURES, "tenure"))
    panel = inputs.materialize_history_columns(
        spark, data_dir, "label", *layout.numbers
    )
    if all(count_classes(panel).first()):
        coefficients = LogisticModel.fit(panel, layout).coefficients(spark)
    else:
        coefficients = create_local_df(
            spark,
            [(term, None) for term in (*layout.names, "intercept")],
            "term string, coefficient double",
        )
    return coefficients.select(
        "term", "coefficient", F.exp("coefficient").alias("odds_ratio")
    )


@scratch_scope()
def logistic_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic regression baseline and return scores and predictions for all train and test rows."""
    workspace = Workspace.fresh(spark, "logistic_benchmark")
    return classifiers.train_classifier(
        "logistic", inputs.build_training_design(data_dir, workspace), workspace
    )


@scratch_scope()
def forest_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest benchmark and return scores and predictions for all train and test rows."""
    workspace = Workspace.fresh(spark, "forest_benchmark")
    return classifiers.train_classifier(
        "forest", inputs.build_training_design(data_dir, workspace), workspace
    )


@scratch_scope()
def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their importance in the random forest benchmark."""
    workspace = Workspace.fresh(spark, "forest_feature_importance")
    return classifiers.rank_forest_features(
        inputs.build_training_design(data_dir, workspace), workspace
    )


@scratch_scope()
def boosted_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the final boosted model, and return scores and predictions for all train and test rows."""
    workspace = Workspace.fresh(spark, "boosted_churn_model")
    return classifiers.train_classifier(
        "boosted", inputs.build_training_design(data_dir, workspace), workspace
    )


@scratch_scope()
def boosted_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 47 random hyperparameter sets for the boosted model by cross-validated AUC, then refit and save the best."""
    workspace = Workspace.fresh(spark, "boosted_random_search")
    return classifiers.tune_boosted_model(
        inputs.build_training_design(data_dir, workspace), workspace
    )


@scratch_scope()
def classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three classifiers on the train and test splits."""
    workspace = Workspace.fresh(spark, "classifier_report")
    return classifiers.compare_classifiers(
        inputs.build_training_design(data_dir, workspace), workspace
    )


@scratch_scope()
def at_risk_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest week's riders within each city by the saved boosted model's churn probability."""
    workspace = Workspace.fresh(spark, "at_risk_riders")
    features = inputs.build_training_features(spark, data_dir)
    classifiers.train_classifier(
        "boosted", design.store_design(features, workspace), workspace
    )
    return classifiers.list_riders_at_risk(
        features, classifiers.Classifier.load(workspace), workspace
    )


@scratch_scope()
def at_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each factor's contribution to the saved boosted model's score for each rider in the latest week."""
    workspace = Workspace.fresh(spark, "at_risk_reasons")
    features = inputs.build_training_features(spark, data_dir)
    matrices = design.store_design(features, workspace)
    classifiers.train_classifier("boosted", matrices, workspace)
    return monitoring.explain_riders_at_risk(
        features, matrices, classifiers.Classifier.load(workspace), workspace
    )


@scratch_scope()
def searched_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit, save and reload the best of 47 boosted model candidates, then score and classify every rider-week."""
    workspace = Workspace.fresh(spark, "searched_churn_model")
    features = inputs.build_training_features(spark, data_dir)
    return classifiers.tune_and_score_panel(
        features, design.store_design(features, workspace), workspace
    )


@scratch_scope()
def selected_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic and boosted model AUC on the features selected by the random forest and on all features."""
    workspace = Workspace.fresh(spark, "selected_feature_report")
    return selection.compare_selected_features(
        inputs.build_training_design(data_dir, workspace), workspace
    )


@scratch_scope()
def score_new_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the CSV exports' panel with the saved boosted model and preprocessing fitted on the typed activity table."""
    workspace = Workspace.fresh(spark, "score_new_extracts")
    _, features = store_training_panel(
        lambda: inputs.build_training_history(spark, data_dir), workspace
    )
    classifiers.train_classifier(
        "boosted", design.store_design(features, workspace), workspace
    )
    artifacts = scoring.saved_preparation(workspace), classifiers.Classifier.load(
        workspace
    )
    return scoring.score_exports(
        *inputs.extract_export_archives(spark, data_dir), *artifacts, workspace
    )


@scratch_scope()
def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every rider-week with logistic and boosted models trained on data available at the start of its half-year."""
    return scoring.walk_forward(
        inputs.activity(spark, data_dir),
        Workspace.fresh(spark, "walk_forward_backtest"),
    )
