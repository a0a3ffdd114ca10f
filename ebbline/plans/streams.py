"""Plans that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs.ingest import read_first_order_files
from ebbline.plans import backtests, inputs
from ebbline.schemas import TABLES
from ebbline.sources.tables import read_table, table_path
from ebbline.storage.scratch import scratch_scope
from ebbline.storage.workspace import Workspace
from ebbline.streaming import activity
from ebbline.streaming.runner import file_stream, parquet_stream
from ebbline.streaming.scores import monitor_scores


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return parquet_stream(spark, table_path(data_dir, table), TABLES[table])


@scratch_scope()
def stream_load_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the activity export directory and append each file's pseudonymised rows exactly once."""
    workspace = Workspace.fresh(spark, "stream_load_extracts")
    activity_dir, lookup_dir = inputs.extract_export_archives(spark, data_dir)
    lookup_df = read_first_order_files(lookup_dir, workspace)
    return activity.load_extracts(
        file_stream(spark, activity_dir), lookup_df, workspace
    ).drain()


def stream_upsert_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each rider-week, handling duplicate, late and corrected rows."""
    workspace = Workspace.fresh(spark, "stream_upsert_activity")
    return activity.upsert_activity(
        _read_table_stream(spark, data_dir, "rider_weeks"), workspace
    ).drain()


def stream_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain activity totals per city and week to help detect incomplete or missing exports."""
    workspace = Workspace.fresh(spark, "stream_weekly_activity")
    return (
        activity.aggregate_weekly_activity(
            _read_table_stream(spark, data_dir, "rider_weeks"), workspace
        )
        .drain()
        .drop("n_values")
    )


def stream_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update churn events as activity arrives, retracting those invalidated by late data."""
    workspace = Workspace.fresh(spark, "stream_churn_events")
    lookup_df = read_table(spark, data_dir, "rider_first_orders")
    return activity.track_churn_events(
        _read_table_stream(spark, data_dir, "rider_weeks"), lookup_df, workspace
    ).drain()


@scratch_scope()
def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming scores and track weekly alerts, scoring failures and misclassifications per model."""
    workspace = Workspace.fresh(spark, "stream_score_monitor")
    thresholds_df = workspace.store(
        "thresholds", lambda: backtests.youden_threshold(spark, data_dir)
    )
    return monitor_scores(
        _read_table_stream(spark, data_dir, "scored_weeks"), thresholds_df, workspace
    ).drain()
