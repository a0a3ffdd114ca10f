"""Queries that read from CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import ingest, monitoring
from ebbline.jobs.incremental import ActivityStore
from ebbline.jobs.scoring import unfitted_panel
from ebbline.jobs.study import run_study
from ebbline.plans import inputs
from ebbline.sources.csv_folder import ACTIVITY_LAYOUT, audit_csv_folder
from ebbline.sources.inference import profile_csv_columns
from ebbline.sources.tables import read_table
from ebbline.storage.scratch import scratch_scope
from ebbline.storage.workspace import Workspace


def read_activity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the activity exports into one typed table and quarantine the invalid ones."""
    folder = inputs.extract_archive(spark, data_dir, "activity_files")
    return ingest.read_activity_files(
        folder, Workspace.fresh(spark, "read_activity_files")
    )


def read_first_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rider lookup exports. Invalid dates become null; lines without a rider ID are quarantined."""
    folder = inputs.extract_archive(spark, data_dir, "first_order_files")
    return ingest.read_first_order_files(
        folder, Workspace.fresh(spark, "read_first_order_files")
    )


def activity_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each activity export's valid and invalid line counts, and its missing and extra columns."""
    return audit_csv_folder(
        spark,
        inputs.extract_archive(spark, data_dir, "activity_files"),
        ACTIVITY_LAYOUT,
    )


def activity_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in the activity exports, including undeclared ones, and infer its type."""
    return profile_csv_columns(
        spark, inputs.extract_archive(spark, data_dir, "activity_files")
    )


@scratch_scope()
def load_extract_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the exported rows for riders in the lookup table, with rider IDs pseudonymized."""
    workspace = Workspace.fresh(spark, "load_extract_folder")
    return ingest.store_loaded_activity(
        ingest.read_exports(
            *inputs.extract_export_archives(spark, data_dir), workspace
        ),
        workspace,
    )


@scratch_scope()
def merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into the stored activity and return each rider-week with its merge action."""
    store = ActivityStore(Workspace.fresh(spark, "merge_extracts"))
    store.upsert(read_table(spark, data_dir, "rider_weeks"), "stored")
    return store.merge_files(
        inputs.extract_archive(spark, data_dir, "activity_files"), "exports"
    )


@scratch_scope()
def files_to_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the feature panel using only the exports."""
    workspace = Workspace.fresh(spark, "files_to_feature_panel")
    return ingest.files_to_feature_panel(
        *inputs.extract_export_archives(spark, data_dir), workspace
    )


@scratch_scope()
def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-feature drift metrics for the exports' panel against the typed activity table's panel."""
    panel = unfitted_panel(inputs.activity(spark, data_dir))
    workspace = Workspace.fresh(spark, "feature_drift_report")
    return monitoring.report_drift(
        panel, *inputs.extract_export_archives(spark, data_dir), workspace
    )


@scratch_scope()
def churn_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole study on the exports, and return each model's AUC or concordance per split."""
    return run_study(
        spark,
        *inputs.extract_export_archives(spark, data_dir),
        Workspace.fresh(spark, "churn_study_run").folder
    )
