"""Shared helpers that build query inputs from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs.design import Design, store_design
from ebbline.jobs.panel import Activity, add_panel_features
from ebbline.jobs.survival import build_survival_table
from ebbline.operators.loading import pseudonymize_riders
from ebbline.session import run_concurrently
from ebbline.sources.archive import unpack_archive
from ebbline.sources.tables import read_table
from ebbline.storage.scratch import materialize
from ebbline.storage.workspace import Workspace


def activity(spark: SparkSession, data_dir: str) -> Activity:
    return Activity(
        read_table(spark, data_dir, "rider_weeks"),
        read_table(spark, data_dir, "rider_first_orders"),
    )


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled panel after the warm-up period, with tenure, effort and weekly changes, by `rider_key`."""
    return pseudonymize_riders(activity(spark, data_dir).with_history())


def materialize_history_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given `history` columns to avoid recomputing them in queries that scan them repeatedly."""
    return materialize(history(spark, data_dir).select(*columns))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_panel_features(history(spark, data_dir))[0]


def build_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `history` with each rider's churn odds, for use by `store_design`."""
    return pseudonymize_riders(activity(spark, data_dir).for_training())


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_panel_features(build_training_history(spark, data_dir))[0]


def build_training_design(data_dir: str, workspace: Workspace) -> Design:
    return store_design(build_training_features(workspace.spark, data_dir), workspace)


def riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rider survival table."""
    return build_survival_table(activity(spark, data_dir).with_history())


def extract_archive(spark: SparkSession, data_dir: str, archive_table: str) -> str:
    """Extract an archive table's files to a folder and return its path."""
    return unpack_archive(read_table(spark, data_dir, archive_table))


def extract_export_archives(spark: SparkSession, data_dir: str) -> list[str]:
    """Extract the activity and rider lookup exports concurrently and return their folder paths."""
    return run_concurrently(
        spark,
        [
            lambda: extract_archive(spark, data_dir, "activity_files"),
            lambda: extract_archive(spark, data_dir, "first_order_files"),
        ],
    )
