"""Tests for extra columns, applying fitted features to new rows, and preventing temporal data leakage."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbline.jobs.classifiers import Classifier, train_classifier
from ebbline.jobs.design import store_design
from ebbline.jobs.panel import Activity, fit_components, with_fitted_features
from ebbline.operators import cleaning
from ebbline.operators.extras import extra_feature
from ebbline.operators.joins import union_by_name
from ebbline.operators.sampling import select_balanced_entities
from ebbline.operators.scaling import PrincipalComponents
from ebbline.plans import inputs
from ebbline.schemas import COMPONENT_INPUTS, COMPONENT_SCORES, ROW_KEY
from ebbline.settings import BoostingSettings, ClassifierSettings, PanelRules
from tests.support import NAN, lookup, rows, table, week

FAST_SETTINGS = ClassifierSettings(boosting=BoostingSettings(trees=3))


@pytest.mark.parametrize(
    "rows_per_rider", [0, cleaning.MAX_ROWS_PER_RIDER], ids=["crowded", "usual"]
)
def test_deduplication_preserves_extra_columns_and_uses_them_as_final_tiebreaker(
    spark, monkeypatch, rows_per_rider
):
    monkeypatch.setattr(cleaning, "MAX_ROWS_PER_RIDER", rows_per_rider)
    versions = [
        (1, 9, 9.0, 9),
        (1, 10, 1.0, 7),
        (1, 10, 2.0, 3),
        (1, 10, 2.0, 4),
        (2, 10, NAN, None),
        (3, 10, 0.0, 0),
    ]
    weeks_df = union_by_name(
        *[
            table(
                spark,
                "rider_weeks",
                [week(1, 2021, week_number, completed_deliveries=deliveries)],
            ).select(
                "*",
                F.lit(first_extra).alias("label"),
                F.lit(second_extra).cast("int").alias("a.b `c`"),
            )
            for week_number, deliveries, first_extra, second_extra in versions
        ]
    )
    rules = PanelRules(extra_columns=("label", "a.b `c`"))
    panel_df = Activity(weeks_df, lookup(spark, 1), rules).with_history()
    assert rows(
        panel_df, "week", "label", *map(extra_feature, rules.extra_columns)
    ) == [(1, 0, 2, 4), (2, 0, 0, 0)]


def test_saved_statistics_scale_new_rows_without_clipping(spark):
    def make_panel(first_id: int, last_id: int):
        values = {
            name: "5" if name == "working_hours" else "id" for name in COMPONENT_INPUTS
        }
        return spark.range(first_id, last_id + 1).selectExpr(
            *(f"{value} as {name}" for name, value in values.items())
        )

    def fit_and_apply(train_df):
        pca = PrincipalComponents.from_frame(fit_components(train_df).to_frame(spark))
        return rows(
            with_fitted_features(make_panel(9, 9), pca),
            "pca_1",
            "minmax_deliveries",
            "minmax_working_hours",
        )

    assert fit_and_apply(make_panel(1, 5)) == [
        pytest.approx((6 / 2**0.5 * 11**0.5, 2, 0))
    ]
    assert fit_and_apply(make_panel(1, 0)) == [(None, None, None)]


@pytest.mark.parametrize("kind", ["logistic", "boosted"])
def test_classifier_trains_on_single_one_hot_feature(
    spark, small_tables, workspace, kind
):
    features = inputs.features(spark, small_tables)
    train_classifier(
        kind,
        store_design(features, workspace).only({"batch_number_2"}),
        workspace,
        FAST_SETTINGS,
    )
    scored = (
        Classifier.load(workspace)
        .classify(features)
        .selectExpr("batch_number = 2", "unknown_levels", "score")
    )
    assert [row[:2] for row in rows(scored.distinct())] == [(False, 1), (True, 0)]
