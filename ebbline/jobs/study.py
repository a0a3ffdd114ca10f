"""End-to-end study pipeline, from folders of CSV exports to a scorecard of all models."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.jobs.classifiers import compare_classifiers
from ebbline.jobs.design import store_design
from ebbline.jobs.exploration import explore_churn, explore_features
from ebbline.jobs.ingest import read_exports
from ebbline.jobs.panel import (
    build_history_panel,
    store_training_panel,
    with_rider_odds,
)
from ebbline.jobs.survival import run_survival_analysis
from ebbline.operators.loading import pseudonymize_riders
from ebbline.operators.sampling import select_balanced_entities
from ebbline.session import run_concurrently
from ebbline.settings import StudySettings
from ebbline.sources.text_files import TextFiles
from ebbline.storage.scratch import scratch_scope
from ebbline.storage.workspace import Workspace


def compute_run_id(
    spark: SparkSession, folders: Sequence[str], settings: object = None
) -> str:
    """Return a deterministic run id from the settings and the folders' file metadata, without opening any file."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([str(path) for path in folders])
    )
    fingerprint = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    hidden_files = [
        file for folder in folders for file in TextFiles.below(spark, folder).hidden
    ]
    return hashlib.sha256(
        repr((*fingerprint, *hidden_files, settings)).encode()
    ).hexdigest()[:12]


def run_study(
    spark: SparkSession,
    activity_folder: str,
    lookup_folder: str,
    output_folder: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Store the panels, the exploration tables and every model under `output_folder`, and return the `scorecard`.

    A rerun with the same input files and settings builds only the missing tables.
    If either has changed, all tables are rebuilt.
    """
    workspace = Workspace(
        spark,
        output_folder,
        compute_run_id(spark, [activity_folder, lookup_folder], settings),
    )
    rules = settings.panel

    def build_labelled_panel() -> DataFrame:
        return pseudonymize_riders(
            read_exports(activity_folder, lookup_folder, workspace, rules).labelled()
        )

    def build_scorecard() -> DataFrame:
        labelled = workspace.store("labelled_panel", build_labelled_panel)
        features, training_panel = store_training_panel(
            lambda: with_rider_odds(
                build_history_panel(labelled, "rider_key", rules, keep_previous=True),
                "rider_key",
            ),
            workspace,
            validate=True,
        )
        exploration_workspace = workspace.child("exploration")
        classifier_workspace = workspace.child("classifiers")

        def run_classifiers() -> DataFrame:
            design = store_design(
                training_panel, classifier_workspace, settings.classifiers
            )
            return compare_classifiers(
                design, classifier_workspace, settings.classifiers
            )

        tasks = [
            run_classifiers,
            lambda: run_survival_analysis(
                _filter_survival_panel(features, settings),
                workspace.child("survival"),
                settings.survival,
            ),
            lambda: explore_churn(labelled, exploration_workspace, rules),
            lambda: explore_features(features, exploration_workspace),
        ]
        classifier_report, survival_report, *_ = run_concurrently(spark, tasks)
        return _select_metric(classifier_report, "auc").unionByName(
            _select_metric(survival_report, "concordance")
        )

    with scratch_scope():
        return workspace.store("scorecard", build_scorecard)


def _filter_survival_panel(features: DataFrame, settings: StudySettings) -> DataFrame:
    if not settings.survival_of_balanced_riders:
        return features
    balanced_riders = select_balanced_entities(
        features, "rider_key", settings.classifiers.odds_quantile
    )
    return features.join(balanced_riders, "rider_key", "left_semi")


def _select_metric(report: DataFrame, metric: str) -> DataFrame:
    return report.select(
        "model",
        "split",
        F.lit(metric).alias("metric"),
        "riders",
        F.col(metric).alias("value"),
    )
