"""Exploratory queries on churn rates, churn timing and feature distributions by class."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import exploration, monitoring
from ebbline.jobs.panel import fit_components
from ebbline.operators import churn_tables, distributions, labels
from ebbline.operators.loading import pseudonymize_riders
from ebbline.plans import inputs
from ebbline.schemas import (
    COMPONENT_INPUTS,
    COMPONENT_SCORES,
    PERIOD,
    VARIATION_FEATURES,
)
from ebbline.sources.tables import read_table
from ebbline.storage.scratch import materialize, scratch_scope
from ebbline.storage.workspace import Workspace

# Customers order only once or twice a year, so they need a much longer inactivity threshold than riders.
CUSTOMER_GAP_WEEKS = 78


def weekly_churn_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn odds for each week."""
    return churn_tables.compute_odds_by_period(
        inputs.activity(spark, data_dir).labelled()
    )


def customer_churn_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer churn odds from orders, using the same labelling logic as for riders."""
    active_weeks = labels.aggregate_events_by_week(
        read_table(spark, data_dir, "orders"), "o_custkey", "o_orderdate"
    )
    labelled_df = labels.label_churn(
        active_weeks, "o_custkey", CUSTOMER_GAP_WEEKS, order=["week_start"]
    )
    return churn_tables.compute_odds_by_period(labelled_df, ["week_start"])


def activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of gaps between riders' active weeks, used to assess the churn threshold."""
    activity = inputs.activity(spark, data_dir)
    return labels.compute_gap_distribution(
        activity.cleaned(), "rider_id", activity.rules.gap_weeks
    )


def rider_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each rider's first and last week, tenure, churn and reactivation counts, and churn odds."""
    return pseudonymize_riders(
        churn_tables.summarize_lifetimes(
            inputs.activity(spark, data_dir).with_history(), "rider_id"
        )
    )


def churn_odds_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn odds for each of the first 130 weeks of tenure."""
    return churn_tables.compute_odds_by_tenure(inputs.history(spark, data_dir))


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of deliveries, hours and tenure for each class."""
    return exploration.class_box_stats(
        inputs.history(spark, data_dir),
        ["completed_deliveries", "working_hours", "tenure"],
    )


def tenure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tenure histogram and median for each class."""
    return exploration.tenure_histogram(inputs.history(spark, data_dir))


def log_feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density of the log effort features for each class, mirrored for comparison."""
    return exploration.log_feature_density(inputs.history(spark, data_dir))


def variation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of the week-over-week changes for each class."""
    return exploration.variation_density(
        inputs.materialize_history_columns(
            spark, data_dir, "label", *VARIATION_FEATURES
        )
    )


def scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class and grid cell for three feature pairs."""
    panel = inputs.materialize_history_columns(
        spark, data_dir, "label", "tenure", *COMPONENT_INPUTS
    )
    feature_pairs = exploration.MEASURE_SCATTERS | exploration.FEATURE_SCATTERS
    return distributions.compute_scatter_grid(
        fit_components(panel).project(panel, COMPONENT_SCORES), feature_pairs, ["label"]
    )


@scratch_scope()
def churn_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the exploratory churn report and return churn shares overall and by week, country and tier."""
    required_columns = (
        *PERIOD,
        "country_code",
        "batch_number",
        "completed_deliveries",
        "working_hours",
        "label",
    )
    labelled_df = materialize(
        inputs.activity(spark, data_dir).labelled().select(*required_columns)
    )
    return exploration.explore_churn(
        labelled_df, Workspace.fresh(spark, "churn_exploration_report")
    )


@scratch_scope()
def feature_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the report on class separation by feature and return churn shares by tenure and decile."""
    return exploration.explore_features(
        inputs.features(spark, data_dir),
        Workspace.fresh(spark, "feature_exploration_report"),
    )


@scratch_scope()
def rider_base_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weekly counts per city of riders who joined, returned, moved, paused and churned."""
    labelled_df = inputs.activity(spark, data_dir).labelled()
    return monitoring.store_rider_ledger(
        labelled_df, "rider_id", Workspace.fresh(spark, "rider_base_ledger")
    )
