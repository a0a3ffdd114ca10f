"""End-to-end CLI tests of the study, using fewer trees and penalty values than the defaults."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from ebbline.cli import main
from ebbline.jobs.study import compute_run_id
from ebbline.plans import files_sql, panels_sql
from ebbline.schemas import ROW_KEY
from ebbline.settings import StudySettings, apply_overrides
from ebbline.storage.table import Table
from ebbline.storage.workspace import Workspace
from tests import brute_force
from tests.support import assert_same_table, rows, run_sql

FAST_SETTINGS = {
    "classifiers": {
        "train_share": 0.7,
        "boosting": {"trees": 5},
        "search": {"candidates": 2},
    },
    "survival": {"base_path": {"steps": 10}, "tuned_path": {"steps": 10}},
}

CLASSIFIER_TABLES = (
    "model/kind model/features train_roc auc threshold scored_rows evaluation"
)
TABLES = {
    "": "scorecard labelled_panel feature_panel principal_components feature_preparation activity_quarantine",
    "exploration/": (
        "churn_shares weekly_churn_odds measure_box_stats measure_scatter feature_shares churn_odds_by_tenure"
        " tenure_box_stats tenure_histogram log_feature_density variation_density feature_scatter"
    ),
    "classifiers/": "rider_split features matrices split_summary classifier_report",
    "classifiers/logistic/": f"{CLASSIFIER_TABLES} model/coefficients",
    "classifiers/forest/": f"{CLASSIFIER_TABLES} model/forest feature_importance selected_features",
    "classifiers/boosted/": f"{CLASSIFIER_TABLES} model/nodes",
    "survival/": "survival_table retention_curve retention_by_quartile kaplan_meier survival_report",
    "survival/cox/": "summary model risks concordance statistics",
    "survival/cox_base/": "split_table penalty_path model risks concordance baseline_hazard example_curves",
    "survival/cox_tuned/": (
        "split_table cross_validation penalty_path model risks concordance baseline_hazard survival_curves"
        " weekly_auc mean_auc"
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, medium_tables) -> Path:
    root = tmp_path_factory.mktemp("study")
    for name, source_table in (
        ("activity", "activity_files"),
        ("lookup", "first_order_files"),
    ):
        (root / name).mkdir()
        for file in pq.read_table(
            f"{medium_tables}/{source_table}.parquet"
        ).to_pylist():
            partition_dir = (
                root
                / name
                / f"exported_at={file['exported_at'].isoformat().replace(':', '%3A')}"
            )
            partition_dir.mkdir(exist_ok=True)
            (partition_dir / file["file_name"]).write_bytes(file["content"].encode())
    (root / "settings.json").write_text(json.dumps(FAST_SETTINGS))
    return root


def run(folder: Path, command: str, *subdirs: str) -> None:
    main(
        [
            command,
            *(str(folder / subdir) for subdir in subdirs),
            "--settings",
            str(folder / "settings.json"),
        ]
    )


@pytest.fixture(scope="module")
def study(spark, folder) -> Workspace:
    run(folder, "study", "activity", "lookup", "unbroken")
    return Workspace(spark, str(folder / "unbroken"))


def test_feature_panel_matches_source_files(study, medium_tables):
    expected = run_sql(
        panels_sql.build_tenure_panel_sql(
            panels_sql.build_labelled_sql(files_sql.LOADED_EXPORTS)
        ),
        medium_tables,
    )
    assert_same_table(
        study.read("feature_panel").select(expected.column_names), expected
    )


def test_scorecard_matches_stored_scores_and_risks(study):
    scorecard = rows(study.read("scorecard"))
    assert len(scorecard) == 11
    for model, split, metric, n_riders, value in scorecard:
        table_name = (
            f"classifiers/{model}/scored_rows"
            if metric == "auc"
            else f"survival/{model}/risks"
        )
        stored = study.read(table_name).where(f"split = '{split}'").toPandas()
        assert n_riders == stored.rider_key.nunique()
        if metric == "auc":
            assert (
                0.55
                < value
                == pytest.approx(brute_force.auc(stored.label, stored.score), abs=1e-9)
            )
        else:
            assert (
                0.55
                < value
                == pytest.approx(
                    brute_force.concordance(stored.duration, stored.event, stored.risk)
                )
            )


def test_classifier_report_matches_scored_rows(study):
    report = (
        study.read("classifiers/classifier_report")
        .toPandas()
        .set_index(["model", "split"])
    )
    for (model, split), row in report.iterrows():
        scored = study.read(f"classifiers/{model}/scored_rows").toPandas()
        train, split_rows = (
            scored[scored.split == "train"],
            scored[scored.split == split],
        )
        churned, retained = (
            train.score[train.label == label].to_numpy() for label in (1, 0)
        )
        youden_j = {
            t: (churned >= t).sum() * len(retained)
            - (retained >= t).sum() * len(churned)
            for t in train.score
        }
        assert row.threshold == max(youden_j, key=lambda t: (youden_j[t], t))
        assert (split_rows.predicted == (split_rows.score > row.threshold)).all()
        assert [row.tn, row.fp, row.fn, row.tp] == np.bincount(
            2 * split_rows.label + split_rows.predicted, minlength=4
        ).tolist()
        assert (row.n_rows, row.churn_share) == (
            len(split_rows),
            pytest.approx(split_rows.label.mean()),
        )
        assert row.auc_gain == pytest.approx(row.auc - report.auc["logistic", split])


def test_interrupted_study_resumes_to_same_result_without_rewriting_tables(
    spark, study, folder, monkeypatch
):
    original_write = Table._write

    def fail_selected_writes(table, *args):
        if table.folder.endswith(
            (
                "boosted/auc",
                "forest/scored_rows",
                "cox_tuned/risks",
                "cox/model",
                "tenure_histogram",
            )
        ):
            raise InterruptedError
        return original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", fail_selected_writes)
        run(folder, "study", "activity", "lookup", "resumed")
    run(folder, "study", "activity", "lookup", "resumed")

    resumed = Workspace(spark, str(folder / "resumed"))
    for name in (
        "scorecard",
        "classifiers/classifier_report",
        "survival/survival_report",
    ):
        assert_same_table(resumed.read(name), study.read(name))
    write_counts = Counter(
        path.parent for path in (folder / "resumed").rglob("*-full-*")
    )
    assert len(write_counts) > 60 and set(write_counts.values()) == {1}


def test_saved_model_ranks_riders_in_latest_week(spark, study, folder):
    main(["at-risk", study.folder, str(folder / "retention")])
    at_risk = (
        Workspace(spark, str(folder / "retention")).read("riders_at_risk").toPandas()
    )
    panel = study.read("feature_panel").toPandas()
    assert sorted(at_risk.rider_key) == sorted(
        panel.rider_key[panel.week_start == panel.week_start.max()]
    )
    ranked = at_risk.sort_values(["score", "rider_key"], ascending=[False, True])
    assert (ranked.position == ranked.groupby("city_id").cumcount() + 1).all()
    assert (
        at_risk.flagged
        == (
            at_risk.score
            > study.read("classifiers/boosted/threshold").first().threshold
        )
    ).all()


def test_hyperparameter_search_saves_best_candidate(spark, study, folder):
    run(folder, "search", "unbroken", "search")
    search = Workspace(spark, str(folder / "search"))
    assert search.read("best_settings").first().mean_auc == max(
        row.mean_auc for row in search.read("candidates").collect()
    )
    assert search.read("model/nodes").select("tree").distinct().count() == 5
    assert all(auc > 0.55 for (auc,) in rows(search.read("evaluation"), "auc"))

    main(["at-risk", study.folder, str(folder / "searched"), "--model", search.folder])
    at_risk = (
        Workspace(spark, str(folder / "searched")).read("riders_at_risk").toPandas()
    )
    joined = at_risk.merge(search.read("scored_rows").toPandas(), on=list(ROW_KEY))
    assert (
        len(joined)
        and (joined.score_x == joined.score_y).all()
        and (joined.flagged == joined.predicted).all()
    )


def test_all_study_tables_are_readable_and_non_empty(study):
    table_names = [
        f"{folder}{name}" for folder, names in TABLES.items() for name in names.split()
    ]
    assert [name for name in table_names if study.read(name).isEmpty()] == []


def test_reported_mean_auc_matches_pairwise_reference(study):
    risks = study.read("survival/cox_tuned/risks").toPandas()
    train, test = (risks[risks.split == split] for split in ("train", "test"))
    (reported,) = (
        study.read("survival/survival_report").where("mean_auc is not null").collect()
    )
    assert (reported.model, reported.split) == ("cox_tuned", "test")
    assert reported.mean_auc == pytest.approx(
        brute_force.mean_dynamic_auc(train, test, range(1, 119)), abs=1e-9
    )


def test_rescoring_same_exports_reproduces_stored_features_and_scores(
    spark, study, folder
):
    run(folder, "score", "unbroken", "activity", "lookup", "scored")
    scored = Workspace(spark, str(folder / "scored")).read("scored_exports")
    features = scored.drop("unknown_levels", "score", "predicted")
    assert_same_table(features, study.read("feature_panel").select(features.columns))
    stored = study.read("classifiers/boosted/scored_rows").drop("split")
    assert_same_table(
        scored.join(stored, list(ROW_KEY), "left_semi").select(stored.columns), stored
    )


def test_forecasts_match_saved_risks_and_baseline_hazard(spark, study, folder):
    run(folder, "forecast", "unbroken", "forecast")
    forecasts = Workspace(spark, str(folder / "forecast")).read("forecasts").toPandas()
    latest_rows = (
        study.read("feature_panel")
        .toPandas()
        .sort_values(["year", "week"])
        .groupby("rider_key")
        .last()
    )
    active_riders = latest_rows[latest_rows.label == 0]
    assert len(forecasts) == 4 * len(active_riders) and set(forecasts.weeks_ahead) == {
        4,
        13,
        26,
        52,
    }
    rider_cols = ["city_id", "tenure"]
    assert (
        active_riders.loc[forecasts.rider_key, rider_cols].to_numpy()
        == forecasts[rider_cols].to_numpy()
    ).all()
    joined = forecasts.merge(
        study.read("survival/cox_tuned/risks").toPandas(), on="rider_key"
    )
    np.testing.assert_allclose(joined.risk_x, joined.risk_y, atol=1e-9)

    hazard = dict(
        rows(
            study.read("survival/cox_tuned/baseline_hazard"),
            "duration",
            "cumulative_hazard",
        )
    )

    def get_hazard_before(week: int) -> float:
        return (
            max([0, *(hazard[time] for time in hazard if time < week)])
            if week <= max(hazard)
            else np.nan
        )

    delta = (forecasts.tenure + forecasts.weeks_ahead).map(
        get_hazard_before
    ) - forecasts.tenure.map(get_hazard_before)
    np.testing.assert_allclose(
        forecasts.survival, np.exp(-delta * np.exp(forecasts.risk)), atol=1e-12
    )
    assert 0 < forecasts.survival.isna().mean() < 0.9


def test_reduced_models_use_only_selected_features(spark, study, folder):
    run(folder, "select", "unbroken", "selection")
    output = Workspace(spark, str(folder / "selection"))
    selected = rows(output.read("selected_features"), "feature")
    report = output.read("selected_feature_report")
    assert report.count() == 4
    for row in report.collect():
        assert (
            rows(output.read(f"selected/{row.model}/model/features"), "feature")
            == selected
        )
        assert (
            row.n_selected == len(selected) and row.auc_change == row.auc - row.full_auc
        )
        for feature_set, auc in (("selected", row.auc), ("full", row.full_auc)):
            scored = (
                output.read(f"{feature_set}/{row.model}/scored_rows")
                .where(f"split = '{row.split}'")
                .toPandas()
            )
            assert (len(scored), auc) == (
                row.n_rows,
                pytest.approx(brute_force.auc(scored.label, scored.score)),
            )


def test_monitoring_commands_produce_expected_tables(spark, study, folder):
    output = Workspace(spark, str(folder / "monitoring"))
    for command in ("at-risk", "explain", "calibrate", "diagnose", "ledger"):
        main([command, study.folder, output.folder])
    main(
        [
            "drift",
            study.folder,
            str(folder / "activity"),
            str(folder / "lookup"),
            output.folder,
        ]
    )

    reasons = (
        output.read("risk_reasons").toPandas().sort_values(["rider_key", "position"])
    )
    riders = reasons.groupby("rider_key").agg(
        {"score": "max", "base_value": "max", "contribution": "sum"}
    )
    assert list(riders.score.items()) == rows(
        output.read("riders_at_risk"), "rider_key", "score"
    )
    np.testing.assert_allclose(
        riders.base_value + riders.contribution,
        np.log(riders.score / (1 - riders.score)),
    )
    ranked = reasons.sort_values(
        ["rider_key", "contribution", "factor"], ascending=[True, False, True]
    )
    assert list(ranked.position) == list(range(1, 27)) * len(riders)

    train = output.read("calibrated_rows").where("split = 'train'").toPandas()
    assert train.probability.sum() == pytest.approx(train.label.sum())
    assert rows(output.read("feature_drift"), "psi", "unseen_rows") == [(0, 0)] * 20
    assert (
        output.read("rider_ledger").groupBy().sum("active").first()[0]
        == study.read("labelled_panel").count()
    )
    assert (
        output.read("proportional_hazards").dropna().count() == 9
        and output.read("forecast_accuracy").count() == 119
    )


def test_audit_merge_and_show_commands_print_results(spark, folder, capsys):
    main(["audit", str(folder / "activity"), str(folder / "store")])
    main(["merge", str(folder / "activity"), str(folder / "store")])
    main(["show", str(folder / "store" / "activity_quarantine"), "--rows", "1000"])
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("missing_columns", "inserted", "field_count")
    )


def test_run_id_changes_with_new_files_or_settings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("year,week\n")
    initial_run_id = compute_run_id(spark, [str(tmp_path)], StudySettings())
    assert compute_run_id(spark, [str(tmp_path)], StudySettings()) == initial_run_id
    assert (
        compute_run_id(
            spark, [str(tmp_path)], apply_overrides(StudySettings(), FAST_SETTINGS)
        )
        != initial_run_id
    )
    (tmp_path / "b.csv").write_text("year,week\n")
    assert compute_run_id(spark, [str(tmp_path)], StudySettings()) != initial_run_id


def test_unknown_setting_raises_value_error():
    with pytest.raises(ValueError, match="PanelRules has no setting named gap"):
        apply_overrides(StudySettings(), {"panel": {"gap": 3}})
