"""Plans for each stage of the rider-week panel, from ingestion to feature engineering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline import schemas
from ebbline.jobs import panel
from ebbline.jobs.incremental import LabelStore, label_changes
from ebbline.jobs.ingest import store_loaded_activity
from ebbline.operators.history import with_rolling_mean
from ebbline.operators.labels import with_churn_condition
from ebbline.operators.loading import pseudonymize_riders
from ebbline.operators.quantiles import exact_quantiles, with_approx_quantile_bucket
from ebbline.operators.scaling import Scaling
from ebbline.plans import inputs
from ebbline.schemas import COMPONENT_INPUTS, PEER_GROUP, ROW_KEY
from ebbline.storage.scratch import scratch_scope
from ebbline.storage.workspace import Workspace

# Lookback window of an incremental refresh, in days before the latest export.
REFRESH_DAYS = 28


@scratch_scope()
def load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed, pseudonymised activity for the riders in the lookup table."""
    return store_loaded_activity(
        inputs.activity(spark, data_dir), Workspace.fresh(spark, "load_activity")
    )


@scratch_scope()
def clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dated row per active rider-week, plus column profiles before and after cleaning."""
    return panel.store_cleaned_panel(
        inputs.activity(spark, data_dir), Workspace.fresh(spark, "clean_activity")
    )


def label_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned panel with churn labels based on the inactivity gap after each week."""
    labelled_df = with_churn_condition(
        pseudonymize_riders(inputs.activity(spark, data_dir).labelled())
    )
    return Workspace.fresh(spark, "label_churn").store(
        "labelled_panel", lambda: labelled_df
    )


@scratch_scope()
def refresh_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled panel as of the refresh cutoff, apply later exports, and return the label changes."""
    workspace = Workspace.fresh(spark, "refresh_churn_labels")
    activity = inputs.activity(spark, data_dir)
    cutoff = activity.weeks.selectExpr(
        f"string(max(exported_at) - interval {REFRESH_DAYS} days)"
    ).first()[0]
    is_recent = F.col("exported_at") > F.lit(cutoff).cast("timestamp_ntz")
    store = LabelStore(workspace, activity.lookup)
    store.apply(activity.weeks.where(~is_recent), "until_cutoff")
    store.apply(activity.weeks.where(is_recent), "since_cutoff")
    return workspace.store("label_changes", lambda: label_changes(store.last_changes()))


def tenure_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled panel with tenure and effort features, excluding warm-up weeks."""
    return inputs.history(spark, data_dir).drop(*schemas.VARIATION_FEATURES)


def weekly_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's relative change in deliveries, hours and UTR since their previous active week."""
    return inputs.history(spark, data_dir).select(
        *ROW_KEY, "label", *schemas.VARIATION_FEATURES
    )


def rolling_mean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rider's rolling mean of deliveries over their last three active weeks."""
    means_df = with_rolling_mean(
        inputs.activity(spark, data_dir).with_history(),
        "rider_id",
        "completed_deliveries",
    )
    return pseudonymize_riders(means_df).select(
        *ROW_KEY, "completed_deliveries", "rows_used", "rolling_mean"
    )


def city_week_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 10th to 90th percentiles of deliveries per city and week."""
    percentiles = {f"p{percent}": percent / 100 for percent in range(10, 100, 10)}
    quantiles_df = exact_quantiles(
        inputs.history(spark, data_dir), "completed_deliveries", percentiles, PEER_GROUP
    )
    return quantiles_df.withColumnRenamed("n_values", "riders")


def peer_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rider-week a delivery decile within its city and week."""
    return panel.with_peer_decile(
        inputs.materialize_history_columns(
            spark, data_dir, *ROW_KEY, "city_id", "completed_deliveries"
        )
    )


def approx_peer_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `peer_deciles` using bucket boundaries from a quantile sketch."""
    df = inputs.materialize_history_columns(
        spark, data_dir, *ROW_KEY, "city_id", "completed_deliveries"
    )
    return with_approx_quantile_bucket(
        df, "completed_deliveries", 10, "decile", PEER_GROUP
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the measures and effort features to zero mean and unit variance."""
    df = inputs.materialize_history_columns(
        spark, data_dir, *ROW_KEY, *COMPONENT_INPUTS
    )
    output_cols = {f"z_{name}": name for name in COMPONENT_INPUTS}
    return (
        Scaling.fit(df, COMPONENT_INPUTS)
        .standardize(df, output_cols)
        .select(*ROW_KEY, *output_cols)
    )


def minmax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale deliveries, hours and cancellations to [0, 1]."""
    output_cols = schemas.MINMAX_FEATURES
    df = inputs.materialize_history_columns(
        spark, data_dir, *ROW_KEY, *output_cols.values()
    )
    return (
        Scaling.fit(df, list(output_cols.values()))
        .minmax(df, output_cols)
        .select(*ROW_KEY, *output_cols)
    )


@scratch_scope()
def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three principal components of the measures and effort features, with explained variance."""
    return panel.fit_components(
        inputs.materialize_history_columns(spark, data_dir, *COMPONENT_INPUTS)
    ).summary(spark)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each rider-week onto the first three principal components."""
    df = inputs.materialize_history_columns(
        spark, data_dir, *ROW_KEY, *COMPONENT_INPUTS
    )
    return (
        panel.fit_components(df)
        .project(df, schemas.COMPONENT_SCORES)
        .drop(*COMPONENT_INPUTS)
    )


@scratch_scope()
def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature panel and its principal components."""
    return panel.store_feature_panel(
        lambda: inputs.history(spark, data_dir), Workspace.fresh(spark, "feature_panel")
    )
