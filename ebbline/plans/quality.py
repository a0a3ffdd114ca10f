"""Data quality profiles and audits of the raw activity."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs.panel import profile_stages
from ebbline.operators import audits, profiling
from ebbline.operators.cleaning import is_active
from ebbline.plans import inputs
from ebbline.schemas import MEASURES, PERIOD
from ebbline.sources.tables import read_table
from ebbline.storage.scratch import materialize


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rider-week keys, distinguishing identical duplicates from conflicting versions."""
    return audits.find_duplicate_keys(read_table(spark, data_dir, "rider_weeks"))


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the lookup join for unmatched riders, fan-out, and gaps between first order and first activity."""
    activity = inputs.activity(spark, data_dir)
    return audits.audit_lookup_coverage(activity.weeks, activity.lookup)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and riders remaining after each cleaning rule."""
    activity = inputs.activity(spark, data_dir)
    return audits.compute_cleaning_funnel(activity.weeks, activity.lookup)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns before and after cleaning, including exact quartiles."""
    activity = inputs.activity(spark, data_dir)
    return profile_stages(
        loaded=activity.loaded(),
        cleaned=materialize(activity.cleaned().select(*PERIOD, *MEASURES)),
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the raw activity, ranked by descending count."""
    return profiling.count_missing_values(read_table(spark, data_dir, "rider_weeks"))


def weekly_mean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly mean deliveries per raw row to help detect stub and incomplete weeks."""
    return profiling.compute_weekly_mean(
        read_table(spark, data_dir, "rider_weeks"),
        "completed_deliveries",
        "mean_deliveries",
    )


def approx_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct riders with deliveries per year and city."""
    active_df = (
        read_table(spark, data_dir, "rider_weeks")
        .where(is_active())
        .where("rider_id is not null")
    )
    return profiling.approx_distinct(
        active_df.fillna(0, subset="city_id"),
        "rider_id",
        ["year", "city_id"],
        "active_rows",
        "riders",
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles and 1st and 99th percentiles in one pass over the raw activity."""
    return profiling.approx_quantiles(
        read_table(spark, data_dir, "rider_weeks"), MEASURES, [1, 25, 50, 75, 99]
    )
