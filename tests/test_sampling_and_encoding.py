import pytest
from pyspark.sql import functions as F

from ebbline.operators import encoding, sampling
from ebbline.operators.encoding import (
    FeatureLayout,
    FeatureTable,
    index_category_levels,
)
from ebbline.session import create_local_df
from tests.support import assert_same_table, rows


def labelled(spark, *label_counts):
    data = [
        (rider, label)
        for rider, (n_pos, n_neg) in enumerate(label_counts)
        for label in [1] * n_pos + [0] * n_neg
    ]
    return create_local_df(spark, data, "rider int, label int")


def test_balancing_drops_non_churners_and_lowest_odds(spark):
    panel = labelled(spark, (0, 5), (1, 9), (1, 4), (1, 2), (2, 2), (1, 0))
    assert rows(
        sampling.select_balanced_entities(panel, "rider", 0.2), "rider", "odds"
    ) == [(2, 0.25), (3, 0.5), (4, 1), (5, 1)]


def test_balancing_returns_no_rows_when_all_odds_are_equal(spark):
    assert sampling.select_balanced_entities(
        labelled(spark, (1, 3), (2, 6), (3, 9)), "rider", 0.2
    ).isEmpty()


@pytest.mark.parametrize(
    "size, train", [(1, 1), (10, 10), (30, 28), (50, 48), (101, 96)]
)
def test_split_by_train_share_rounds_half_to_even(spark, size, train):
    split_df = sampling.split_by_train_share(spark.range(size), ["id"], 0.95, 777)
    assert (
        rows(split_df, "split") == [("test",)] * (size - train) + [("train",)] * train
    )


@pytest.mark.parametrize("size, test", [(1, 1), (10, 3), (11, 4)])
def test_split_by_test_share_uses_exact_ceiling(spark, size, test):
    split_df = sampling.split_by_test_share(spark.range(size), ["id"], 0.3, 5)
    assert rows(split_df, "split") == [("test",)] * test + [("train",)] * (size - test)


def test_split_depends_only_on_seed(spark, request):
    def get_test_ids(df, seed):
        return {
            row.id
            for row in sampling.split_by_test_share(df, ["id"], 0.3, seed)
            .where("split = 'test'")
            .collect()
        }

    baseline_ids = get_test_ids(spark.range(10_000), 5)
    assert len(baseline_ids & get_test_ids(spark.range(10_000), 37)) == pytest.approx(
        900, abs=90
    )
    assert sum(key < 5000 for key in baseline_ids) == pytest.approx(1500, abs=100)
    request.getfixturevalue("as_on_a_cluster")
    assert (
        get_test_ids(
            spark.range(10_000).repartition(5).sortWithinPartitions(F.desc("id")), 5
        )
        == baseline_ids
    )


def test_fold_sizes_are_balanced_within_each_stratum(spark, at_both_scales):
    df = spark.range(1000).selectExpr("id", "int(id < 100) as label")
    sizes = (
        sampling.with_folds(df, ["id"], 3, 777, ["label"])
        .groupBy("label", "fold")
        .count()
    )
    assert rows(sizes) == [
        (0, 0, 300),
        (0, 1, 300),
        (0, 2, 300),
        (1, 0, 34),
        (1, 1, 33),
        (1, 2, 33),
    ]


@pytest.fixture
def categorised(spark):
    data = [(1.5, "xa", 9), (2.5, "XA", 10), (3.5, "🛵", 9), (4.5, "ｘ", 9)]
    return create_local_df(spark, data, "x double, country_code string, city_id bigint")


def test_levels_are_ordered_by_category_and_code_point(spark, categorised, workspace):
    layout = FeatureLayout.fit(categorised, ["x"], ["country_code", "city_id"])
    levels = [
        "country_code_XA",
        "country_code_xa",
        "country_code_ｘ",
        "country_code_🛵",
        "city_id_10",
        "city_id_9",
    ]
    assert layout.names == ["x", *levels]
    assert rows(
        index_category_levels(categorised, layout.categories), "slot", "name"
    ) == list(enumerate(levels))
    assert (
        FeatureLayout.from_frame(
            workspace.store("features", lambda: layout.to_frame(spark))
        )
        == layout
    )
    assert_same_table(workspace.read("features"), layout.to_frame(spark))


def test_unseen_level_is_encoded_as_all_zeros(spark, categorised):
    layout = FeatureLayout.fit(categorised, ["x"], ["country_code", "city_id"])
    new_df = create_local_df(
        spark,
        [(7.0, "🛵", 11), (8.0, "zz", 9)],
        "x double, country_code string, city_id bigint",
    )
    vectors = sorted(
        row.features.toArray().tolist()
        for row in layout.with_vector(layout.encode(new_df)).collect()
    )
    assert vectors == [[7, 0, 0, 0, 1, 0, 0], [8, 0, 0, 0, 0, 0, 1]]


def test_high_cardinality_encoding_does_not_collect_all_levels(
    spark, workspace, monkeypatch, as_on_a_cluster
):
    collect = type(spark.range(0)).collect
    collected = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "collect",
        lambda df: collected.append(collect(df)) or collected[-1],
    )
    panel = spark.range(400_000).selectExpr(
        "if(id < 250000, id + 100000, 100000) as city_id", "id % 3 as batch_number"
    )
    fitted = FeatureTable.fit(panel, ["x"], ["city_id", "batch_number"])
    table = FeatureTable.from_frame(workspace.store("features", lambda: fitted.frame))
    valid_df = table.encode(panel).where(
        "city_slot = city_id - 100000 and batch_slot = 250000 + batch_number"
    )
    assert (table.numbers, table.width, fitted.width, valid_df.count()) == (
        ("x",),
        250_004,
        250_004,
        400_000,
    )
    assert max(map(len, collected)) == encoding.FEW_LEVELS + 1


def test_high_and_low_cardinality_paths_assign_same_indices(spark, monkeypatch):
    panel = spark.range(300).selectExpr(
        "id % 120 as city_id", "array('b', 'B', 'é', null)[id % 4] as country_code"
    )
    expected = FeatureLayout.fit(panel, ["x"], ["country_code", "city_id"])
    monkeypatch.setattr(encoding, "FEW_LEVELS", 5)
    assert FeatureLayout.fit(panel, ["x"], ["country_code", "city_id"]) == expected
