"""Command-line interface. Run `python -m ebbline <command>`, or pass `ebbline/__main__.py` to spark-submit."""

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import monitoring
from ebbline.jobs.classifiers import Classifier, list_riders_at_risk, tune_boosted_model
from ebbline.jobs.design import Design
from ebbline.jobs.incremental import ActivityStore
from ebbline.jobs.ingest import files_to_feature_panel, read_exports
from ebbline.jobs.scoring import saved_preparation, score_exports, walk_forward
from ebbline.jobs.selection import compare_selected_features
from ebbline.jobs.study import compute_run_id, run_study
from ebbline.jobs.survival import forecast_current_riders
from ebbline.operators.forecast_accuracy import forecast_accuracy
from ebbline.session import session_builder
from ebbline.settings import StudySettings, apply_overrides
from ebbline.sources.csv_folder import ACTIVITY_LAYOUT, audit_csv_folder
from ebbline.storage.table import Table
from ebbline.storage.workspace import Workspace

_PATH_ARG_HELP = {
    "activity": "folder of weekly activity CSV files",
    "lookup": "folder of first-order CSV files, or one such file",
    "output": "folder that receives the tables",
    "study": "output folder of a finished study",
    "table": "folder of one stored table",
}


def _run_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run or resume the whole study"""
    return run_study(
        spark, args.activity, args.lookup, args.output, args.settings
    ).orderBy("model", "split")


def _run_panel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """build only the feature panel"""
    rules = args.settings.panel
    workspace = Workspace(
        spark, args.output, compute_run_id(spark, [args.activity, args.lookup], rules)
    )
    return files_to_feature_panel(args.activity, args.lookup, workspace, rules)


def _run_search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """search the boosted model's settings on a study's train rows"""
    return tune_boosted_model(
        *_load_design_and_output(spark, args), args.settings.classifiers
    ).orderBy("position")


def _run_select(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """refit a study's classifiers on the features that the forest selects"""
    report = compare_selected_features(
        *_load_design_and_output(spark, args), args.settings.classifiers
    )
    return report.orderBy("model", "split")


def _load_design_and_output(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Design, Workspace]:
    classifiers_workspace = Workspace(spark, args.study).child("classifiers")
    run_id = compute_run_id(
        spark,
        [classifiers_workspace.table("matrices").folder],
        args.settings.classifiers,
    )
    return Design.load(classifiers_workspace), Workspace(spark, args.output, run_id)


def _get_model_workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    return Workspace(spark, args.model or f"{args.study}/classifiers/boosted")


def _load_classifier(spark: SparkSession, args: argparse.Namespace) -> Classifier:
    return Classifier.load(_get_model_workspace(spark, args))


def _run_at_risk(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """rank the latest week's riders with a study's saved boosted model"""
    features = Workspace(spark, args.study).read("feature_panel")
    ranked = list_riders_at_risk(
        features, _load_classifier(spark, args), Workspace(spark, args.output)
    )
    return ranked.orderBy("position", "city_id")


def _run_explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """show what raises and lowers the boosted score of each rider of the latest week"""
    study = Workspace(spark, args.study)
    artifacts = Design.load(study.child("classifiers")), _load_classifier(spark, args)
    explanations = monitoring.explain_riders_at_risk(
        study.read("feature_panel"), *artifacts, Workspace(spark, args.output)
    )
    return explanations.orderBy(explanations.score.desc(), "rider_key", "position")


def _run_calibrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """turn a trained classifier's scores into probabilities that match its train rows"""
    scored = (
        _get_model_workspace(spark, args)
        .read("scored_rows")
        .selectExpr("*", "'classifier' as model")
    )
    workspace = Workspace(spark, args.output)
    monitoring.calibrate_scores(scored, workspace)
    return workspace.read("calibration").orderBy("low")


def _run_drift(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """compare the features of new exports with those of a study's panel"""
    panel = Workspace(spark, args.study).read("feature_panel")
    output = Workspace(spark, args.output)
    report = monitoring.report_drift(
        panel, args.activity, args.lookup, output, args.settings.panel
    )
    return report.orderBy(report.psi.desc())


def _run_ledger(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """account for each city's riders week by week"""
    labelled = Workspace(spark, args.study).read("labelled_panel")
    ledger = monitoring.store_rider_ledger(
        labelled, "rider_key", Workspace(spark, args.output)
    )
    return ledger.orderBy("city_id", "year", "week")


def _run_diagnose(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """test a study's Cox models: whether hazards are proportional, and whether forecasts come true"""
    survival = Workspace(spark, args.study).child("survival")
    output = Workspace(spark, args.output)
    risks = survival.read("cox_tuned/risks").selectExpr("*", "'cox_tuned' as model")
    output.store(
        "forecast_accuracy",
        lambda: forecast_accuracy(risks, ["model"], args.settings.survival.curve_weeks),
    )
    return monitoring.check_proportional_hazards(
        survival.read("survival_table"), output
    ).orderBy("p_value")


def _run_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """score new exports with a study's saved feature preparation and boosted model"""
    artifacts = saved_preparation(Workspace(spark, args.study)), _load_classifier(
        spark, args
    )
    return score_exports(
        args.activity,
        args.lookup,
        *artifacts,
        Workspace(spark, args.output),
        args.settings.panel,
    )


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """forecast with a study's saved tuned Cox model whether its current riders stay"""
    study = Workspace(spark, args.study)
    output = Workspace(spark, args.output)
    model_workspace = study.child("survival").child("cox_tuned")
    return forecast_current_riders(
        study.read("feature_panel"), model_workspace, output, args.settings.survival
    )


def _run_backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """retrain each half-year on what was known then, and judge the models on the weeks that followed"""
    workspace = Workspace(
        spark,
        args.output,
        compute_run_id(spark, [args.activity, args.lookup], args.settings),
    )
    activity = read_exports(args.activity, args.lookup, workspace, args.settings.panel)
    walk_forward(activity, workspace, args.settings.classifiers)
    return workspace.read("auc_by_cutoff").orderBy("cutoff", "model")


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """check each activity file's columns and lines"""
    workspace = Workspace(spark, args.output)
    audit = workspace.store(
        "file_audit", lambda: audit_csv_folder(spark, args.activity, ACTIVITY_LAYOUT)
    )
    return audit.orderBy("valid", "file_name")


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """upsert activity files into a stored table of latest versions"""
    store = ActivityStore(Workspace(spark, args.output))
    return (
        store.merge_files(args.activity, compute_run_id(spark, [args.activity]))
        .groupBy("action")
        .count()
    )


def _run_show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """print a stored table"""
    return Table(spark, args.table).read()


_COMMANDS = {
    "study": (_run_study, ["activity", "lookup", "output"]),
    "panel": (_run_panel, ["activity", "lookup", "output"]),
    "search": (_run_search, ["study", "output"]),
    "select": (_run_select, ["study", "output"]),
    "backtest": (_run_backtest, ["activity", "lookup", "output"]),
    "at-risk": (_run_at_risk, ["study", "output"]),
    "score": (_run_score, ["study", "activity", "lookup", "output"]),
    "explain": (_run_explain, ["study", "output"]),
    "calibrate": (_run_calibrate, ["study", "output"]),
    "drift": (_run_drift, ["study", "activity", "lookup", "output"]),
    "forecast": (_run_forecast, ["study", "output"]),
    "diagnose": (_run_diagnose, ["study", "output"]),
    "ledger": (_run_ledger, ["study", "output"]),
    "audit": (_run_audit, ["activity", "output"]),
    "merge": (_run_merge, ["activity", "output"]),
    "show": (_run_show, ["table"]),
}


def _load_settings(path: str) -> StudySettings:
    try:
        return apply_overrides(StudySettings(), json.loads(Path(path).read_text()))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ebbline", description="Churn and survival analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, path_args) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        if handler in (_run_at_risk, _run_explain, _run_calibrate, _run_score):
            subparser.add_argument(
                "--model",
                help="folder of another trained classifier, such as a search's output",
            )
        if handler not in (
            _run_at_risk,
            _run_explain,
            _run_calibrate,
            _run_ledger,
            _run_audit,
            _run_merge,
            _run_show,
        ):
            subparser.add_argument(
                "--settings",
                type=_load_settings,
                help="JSON file of settings to change",
            )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows of the result to print (default 20)",
        )
        subparser.set_defaults(run=handler, settings=StudySettings())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(session_builder().getOrCreate(), args).show(args.rows, truncate=False)
