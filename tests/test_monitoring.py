"""Test calibration, feature drift and forecast accuracy against hand-computed or brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from ebbline.operators import calibration
from ebbline.operators.drift import feature_drift
from ebbline.operators.forecast_accuracy import forecast_accuracy
from ebbline.session import create_local_df
from tests import brute_force
from tests.support import executed_plans, rows


def test_blockwise_calibration_matches_brute_force_isotonic_regression(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(calibration, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(0)
    model = rng.integers(3, size=4000)
    score = rng.random(4000).round(3)
    label = (
        rng.random(4000)
        < np.choose(model, [score**2, 1 - score, np.sin(9 * score) ** 2])
    ).astype(int)
    df = spark.createDataFrame(
        pa.table({"model": model, "score": score, "label": label})
    )
    calibrated = calibration.apply_calibration(
        df, calibration.fit_calibration(df, ["model"]), ["model"]
    ).toPandas()
    for _, model_rows in calibrated.groupby("model"):
        expected = np.interp(
            model_rows.score,
            *brute_force.fit_isotonic_regression(model_rows.score, model_rows.label),
        )
        np.testing.assert_allclose(model_rows.probability, expected, atol=1e-12)
        assert model_rows.probability.sum() == pytest.approx(model_rows.label.sum())


def test_feature_drift_matches_hand_computed_values(spark, at_both_scales):
    def make_df(values, cities):
        return create_local_df(
            spark, zip(values, cities, strict=True), "x double, city string"
        )

    old_df = make_df([1.0] * 5 + [2.0] * 5, "aaaaaaaabb")
    new_df = make_df([0.5, 1.0000001, 1.5, 7.0], "aAbb")
    city_drift, x_drift = rows(feature_drift(old_df, new_df, ["x"], ["city"]))

    def psi(*proportions):
        return sum((q - p) * math.log(q / p) for p, q in proportions)

    assert x_drift == (
        "x",
        10,
        4,
        pytest.approx(psi((0.5, 0.5), (0.5, 0.25), (0.0001, 0.25))),
        0.25,
        2,
    )
    assert city_drift == (
        "city",
        10,
        4,
        pytest.approx(psi((0.8, 0.25), (0.2, 0.5), (0.0001, 0.25))),
        None,
        1,
    )
    assert rows(feature_drift(old_df, old_df, ["x"], [])) == [("x", 10, 10, 0, 0, 0)]
    assert rows(feature_drift(old_df, new_df.limit(0), ["x"], [])) == [
        ("x", 10, 0, None, None, None)
    ]


def test_forecast_accuracy_matches_hand_computed_values(spark):
    train = [
        ("train", 1, True),
        ("train", 1, False),
        ("train", 2, True),
        ("train", 3, False),
    ]
    test = [("test", 1, True), ("test", 1, False), ("test", 9, False)]
    df = create_local_df(
        spark, train + test, "split string, duration int, event boolean"
    ).selectExpr("*", "0D as risk")
    week_1, _, week_3 = rows(
        forecast_accuracy(df.withColumn("model", F.lit("m")), ["model"], range(1, 4))
    )
    # After week 1, the training set has cumulative hazard 1/4, survival 3/4, and a 2/3 probability of being uncensored.
    brier, baseline = (
        (s**2 + (1 - s) ** 2) / (2 / 3) / 3 for s in (math.exp(-1 / 4), 3 / 4)
    )
    assert week_1[1:] == pytest.approx(
        (1, 3, math.exp(-1 / 4), 2 / 3, brier, baseline, 1 - brier / baseline)
    )
    assert week_3[1:] == pytest.approx(
        (3, 3, math.exp(-3 / 4), 2 / 3, None, None, None)
    )


def test_drift_rounding_expression_count_is_independent_of_feature_count(spark):
    def count_rounding_exprs(num_features: int) -> int:
        df = spark.range(20).selectExpr(
            *[f"id / {i + 3} as x{i}" for i in range(num_features)]
        )
        with executed_plans(spark) as plans:
            feature_drift(df, df.where("x0 > 1"), df.columns, [])
        return "".join(plans).count("rint(")

    assert count_rounding_exprs(17) == count_rounding_exprs(2) > 0
