"""Aggregate tables for the exploratory data analysis charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators import churn_tables, distributions
from ebbline.operators.cleaning import is_warm_up
from ebbline.operators.profiling import unpivot_columns
from ebbline.schemas import VARIATION_FEATURES
from ebbline.settings import PanelRules
from ebbline.storage.workspace import Workspace

LOG_FEATURES = ("log_sqr_orders_tenure", "log_sqr_orders_working_hours")
# The columns on the x and y axes of each scatter plot.
MEASURE_SCATTERS = {"hours_deliveries": ("working_hours", "completed_deliveries")}
FEATURE_SCATTERS = {
    "tenure_hours": ("tenure", "working_hours"),
    "components": ("pca_2", "pca_1"),
}


def class_box_stats(panel: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per measure and class."""
    return distributions.compute_box_stats(
        unpivot_columns(panel, measures, "measure", ["label"]),
        "value",
        ["measure", "label"],
    )


def tenure_histogram(panel: DataFrame, num_bins: int = 150) -> DataFrame:
    """Compute the tenure histogram and median for each class."""
    return distributions.compute_histogram(
        panel, "tenure", ["label"], num_bins, "class_median"
    ).drop("center", "density")


def log_feature_density(panel: DataFrame, num_bins: int = 100) -> DataFrame:
    """Compute density histograms of the log effort features, with the non-churn class mirrored."""
    unpivoted = unpivot_columns(panel, LOG_FEATURES, "feature", ["label"])
    densities = distributions.compute_histogram(
        unpivoted, "value", ["feature", "label"], num_bins
    ).drop("bin_low", "bin_high")
    return distributions.mirror_histogram(densities, F.col("label") == 0)


def variation_density(panel: DataFrame, upper_bound: float = 4) -> DataFrame:
    """Estimate kernel densities of the weekly changes below `upper_bound`, which excludes undefined changes."""
    unpivoted = unpivot_columns(
        panel, list(VARIATION_FEATURES), "feature", ["label"]
    ).where(F.col("value") < upper_bound)
    return distributions.estimate_kernel_density(
        unpivoted, "value", ["feature", "label"]
    )


def explore_churn(
    labelled: DataFrame, workspace: Workspace, rules: PanelRules = PanelRules()
) -> DataFrame:
    """Write the exploratory churn tables, and return churn shares overall and by week, country and tier.

    The weekly tables include the warm-up period because they provide the evidence for excluding it elsewhere.
    """
    post_warm_up = labelled.where(~is_warm_up(rules))
    time_dimensions = {
        "all": F.lit("all"),
        "week": F.expr("concat(year, '-', lpad(week, 2, '0'))"),
    }
    category_dimensions = {
        "country": F.col("country_code"),
        "batch": F.col("batch_number").cast("string"),
    }
    return workspace.store_all(
        churn_shares=lambda: churn_tables.compute_shares_by_section(
            labelled, time_dimensions
        ).unionByName(
            churn_tables.compute_shares_by_section(post_warm_up, category_dimensions)
        ),
        weekly_churn_odds=lambda: churn_tables.compute_odds_by_period(labelled),
        measure_box_stats=lambda: class_box_stats(
            post_warm_up, ["completed_deliveries", "working_hours"]
        ),
        measure_scatter=lambda: distributions.compute_scatter_grid(
            post_warm_up, MEASURE_SCATTERS, ["label"]
        ),
    )["churn_shares"]


def explore_features(features: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the feature distributions by class, and return churn shares and odds by tenure and decile."""
    dimensions = {name: F.col(name) for name in ("tenure", "decile")}
    return workspace.store_all(
        feature_shares=lambda: churn_tables.with_churn_odds(
            churn_tables.compute_shares_by_section(features, dimensions)
        ),
        churn_odds_by_tenure=lambda: churn_tables.compute_odds_by_tenure(features),
        tenure_box_stats=lambda: class_box_stats(features, ["tenure"]),
        tenure_histogram=lambda: tenure_histogram(features),
        log_feature_density=lambda: log_feature_density(features),
        variation_density=lambda: variation_density(features),
        feature_scatter=lambda: distributions.compute_scatter_grid(
            features, FEATURE_SCATTERS, ["label"]
        ),
    )["feature_shares"]
