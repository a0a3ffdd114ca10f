"""Test classification and survival metrics against hand-computed values and brute-force pair counts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.operators import concordance, curves, roc
from ebbline.operators.dynamic_auc import compute_dynamic_auc, compute_mean_dynamic_auc
from ebbline.session import create_local_df
from tests import brute_force
from tests.support import NAN, assert_same_table, rows


def near(*values):
    return pytest.approx(values, abs=1e-6)


@pytest.fixture
def scored(spark):
    scores = [0.9, 0.8, 0.7, 0.7, 0.4, 0.3, 0.2, 0.1, NAN, 0.5]
    labels = [1, 1, 0, 1, 0, 0, 1, 0, 1, None]
    return create_local_df(spark, zip(scores, labels), "score double, label int")


@pytest.fixture
def riders(spark):
    durations = [1, 2, 2, 2, 3, 4, 5, 6]
    events = [1, 1, 1, 0, 1, 0, 1, 0]
    risks = [3, 1, 2, 2, 0, 1, 2, 0]
    records = zip(range(8), durations, map(bool, events), map(float, risks))
    return create_local_df(
        spark, records, "id int, duration int, event boolean, risk double"
    )


def test_auc_threshold_and_confusion_matrix(scored, at_both_scales):
    ranked_df = roc.rank_scores(scored, [])
    assert rows(roc.roc_auc(ranked_df, [])) == [(4, 4, 0.78125)]
    youden_df = roc.find_youden_threshold(ranked_df, [])
    assert rows(youden_df) == [(0.8, 0.5, 0, 0.5)]
    assert rows(
        roc.confusion_matrix(roc.apply_thresholds(scored, youden_df, []), [])
    ) == [(4, 0, 3, 1, 8, 0.625, 0.5)]
    inclusive_df = roc.apply_thresholds(scored, youden_df, [], inclusive=True)
    assert rows(roc.confusion_matrix(inclusive_df, []), "fn", "tp") == [(2, 2)]


def test_single_class_has_no_auc_or_threshold(scored):
    ranked_df = roc.rank_scores(scored.where("label = 1"), [])
    assert rows(roc.roc_auc(ranked_df, [])) == [(4, 0, None)]
    assert roc.find_youden_threshold(ranked_df, []).isEmpty()


def test_retention_and_kaplan_meier(riders):
    assert [
        row[1]
        for row in rows(curves.compute_retention_curve(riders), "duration", "retention")
    ] == [1, 0.875, 0.5, 0.375, 0.25, 0.125]
    assert rows(curves.fit_kaplan_meier(riders)) == [
        near(1, 8, 1, 0, 0.875, 0.387000, 0.981393),
        near(2, 7, 2, 1, 0.625, 0.229333, 0.860698),
        near(3, 4, 1, 0, 0.46875, 0.119929, 0.762856),
        near(4, 3, 0, 1, 0.46875, 0.119929, 0.762856),
        near(5, 2, 1, 0, 0.234375, 0.013015, 0.615806),
        near(6, 1, 0, 1, 0.234375, 0.013015, 0.615806),
    ]


def test_baseline_hazard_and_survival_curves(spark, riders):
    baseline = curves.estimate_baseline_hazard(
        riders.selectExpr("duration", "event", "risk * 0.706024D as risk"), []
    )
    hazards = [0.037481, 0.146385, 0.269382, 0.269382, 0.465293, 0.465293]
    assert tuple(
        row[1] for row in rows(baseline, "duration", "cumulative_hazard")
    ) == near(*hazards)
    new_riders_df = create_local_df(
        spark, [(1, 0.0), (2, 1000.0), (3, NAN)], "id int, risk double"
    )
    hazard_by_week = {0: 0, 4: hazards[3], 8: hazards[5]}
    assert rows(
        curves.survival_curves(new_riders_df, baseline, [], "id", range(0, 9, 4))
    ) == [
        *(near(1, week, np.exp(-hazard)) for week, hazard in hazard_by_week.items()),
        (2, 0, 1),
        (2, 4, 0),
        (2, 8, 0),
    ]


def test_concordance(riders, at_both_scales):
    assert rows(concordance.concordance_index(riders, [])) == [(8, 21, 13, 4, 15 / 21)]
    assert rows(concordance.concordance_index(riders.where("not event"), [])) == [
        (3, 0, 0, 0, None)
    ]


def test_weekly_and_mean_dynamic_auc(riders, at_both_scales):
    auc_df = compute_dynamic_auc(
        riders.selectExpr("*", "explode(array('train', 'test')) as split"),
        [],
        range(1, 5),
    )
    assert rows(auc_df, "week", "cases", "controls", "auc") == [
        near(1, 1, 7, 1),
        near(2, 3, 4, 0.821429),
        near(3, 4, 3, 0.605263),
        near(4, 4, 2, 0.605263),
    ]
    assert rows(compute_mean_dynamic_auc(auc_df, [])) == [near(4, 0.799867)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-3, 40), st.booleans(), st.integers(-3, 3), st.integers(1, 3)
        ),
        min_size=1,
        unique_by=lambda row: row[:3],
    )
)
def test_pair_counts_match_brute_force(weighted_rows):
    durations, events, risks, weights = map(np.array, zip(*weighted_rows))
    expected = brute_force.count_concordance_pairs(
        *(column.repeat(weights) for column in (durations, events, risks))
    )
    assert concordance.count_pairs(2 * durations + ~events, risks, weights) == expected


def test_concordance_counts_ties_across_blocks_and_partitions(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(concordance, "BLOCK_ROWS", 40)
    columns = (
        "int(rand(1) * 9) as duration",
        "rand(2) < 0.6 as event",
        "if(id % 3 = 0, 0, round(randn(3), 1)) as risk",
    )
    risks_df = spark.range(0, 1500, 1, 5).selectExpr(
        "if(id % 2 = 0, 'even', null) as model", *columns
    )
    for model, _, *counts, _ in rows(
        concordance.concordance_index(risks_df, ["model"])
    ):
        model_rows = [row[1:] for row in rows(risks_df) if row[0] == model]
        assert tuple(map(int, counts)) == brute_force.count_concordance_pairs(
            *zip(*model_rows)
        )


def test_pair_count_cast_raises_on_bigint_overflow(spark):
    counts_df = spark.range(1).selectExpr(f"cast({10**24} as decimal(38, 0)) as tied")
    with pytest.raises(Exception, match="tied pairs exceed 64 bits"):
        counts_df.select(concordance.as_bigint("tied")).collect()


def test_pair_counts_do_not_overflow():
    counts = concordance.count_pairs(
        np.array([0, 1]), np.array([1.0, 0.0]), np.array([10**12, 10**12 + 1])
    )
    assert counts == (10**24 + 10**12, 10**24 + 10**12, 0)


@pytest.fixture
def shaped_scores(spark):
    """Return monotonic transforms of the same scores, ranging from easy to hard to bin in a histogram."""
    transforms = "'spread', x, 'near_zero', exp(5 * x - 60), 'near_one', 1 + x * 1e-4, 'tied', rint(x), 'constant', 0D"
    random_df = spark.range(0, 4000, 1, 2).selectExpr(
        "randn(1) as x", "randn(2) as noise", "rand(3) < 0.7 as event"
    )
    return random_df.selectExpr(
        f"explode(map({transforms})) as (model, score)",
        "int(x + noise > 1.5) as label",
        "int(20 * exp(noise - x) % 130) as duration",
        "event",
    )


def test_approximate_auc_is_within_tolerance_across_score_scales(shaped_scores):
    exact_df = roc.roc_auc(roc.rank_scores(shaped_scores, ["model"]), ["model"])
    assert_same_table(
        roc.approx_roc_auc(shaped_scores, ["model"]), exact_df, tolerance=0.001
    )


def test_approximate_concordance_is_within_tolerance_across_score_scales(shaped_scores):
    risks_df = shaped_scores.withColumnRenamed("score", "risk")
    approx_df = concordance.approx_concordance(risks_df, ["model"])
    exact_df = concordance.concordance_index(risks_df, ["model"]).select(
        "model", "riders", "concordance"
    )
    assert_same_table(approx_df.drop("events"), exact_df, tolerance=0.001)
    assert rows(approx_df, "model", "events") == rows(
        risks_df.where("event").groupBy("model").count()
    )


def test_concordance_is_independent_of_range_bounds(spark):
    risks_df = spark.range(0, 3000, 1, 5).selectExpr(
        "int(id % 2) as group_number",
        "int(rand(1) * 9) as duration",
        "id % 7 > 1 as event",
        "round(randn(3)) as risk",
    )
    df = risks_df.selectExpr(
        "*",
        "if(group_number = 0, array(-1D, 0, 0, 0, 0.5, 9), array_repeat(1D, 6)) as bounds",
    )
    actual_df = concordance.compute_concordance_in_ranges(
        df, ["group_number"], groups=2, ranges=7
    )
    assert_same_table(
        actual_df, concordance.concordance_index(risks_df, ["group_number"])
    )
    assert (
        "rangepartitioning"
        not in actual_df._jdf.queryExecution().executedPlan().toString()
    )
