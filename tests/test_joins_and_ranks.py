import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbline.operators import quantiles, ranking
from ebbline.operators.joins import join_lookup, repeat_rows
from ebbline.operators.loading import match_lookup
from ebbline.operators.ranking import (
    BLOCK_COLUMN,
    assign_ordered_blocks,
    with_running_totals,
    with_position,
)
from ebbline.session import create_local_df
from tests.support import assert_same_table, lookup, rows, table, week


@pytest.fixture(scope="module")
def grouped_values():
    rng = random.Random(5)
    sizes = {"hot": 900, "ninety_one": 91, "pair": 2, "single": 1, None: 11}
    return {
        group: [rng.choice([7, rng.randrange(-50, 500)]) for _ in range(size)]
        for group, size in sizes.items()
    }


@pytest.fixture
def values(spark, grouped_values):
    records = [
        (group, value) for group, samples in grouped_values.items() for value in samples
    ]
    return create_local_df(
        spark,
        [(index, *row) for index, row in enumerate(records)],
        "id int, g string, x bigint",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_null_safe_and_preserves_duplicates(
    spark, values, at_both_scales, how
):
    names = {"hot": "H", None: "N", "unused": "U"}
    joined_df = join_lookup(
        values,
        create_local_df(spark, names.items(), "g string, name string"),
        ["g"],
        how,
    )
    expected = [
        (*row, names.get(row[1]))
        for row in rows(values)
        if how == "left" or row[1] in names
    ]
    assert rows(joined_df) == expected


def test_lookup_join_spreads_hot_key_duplicates_across_partitions(
    spark, as_on_a_cluster
):
    skewed_df = spark.range(0, 80_000, 1, 16).selectExpr(
        "if(id % 10 < 9, 0, id) as key"
    )
    joined_df = join_lookup(
        skewed_df, spark.range(80_000).selectExpr("id as key", "id as value"), ["key"]
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) < 80_000 / 3


@pytest.mark.parametrize("spread", [False, True])
def test_repeat_rows_handles_zero_and_large_counts(spark, spread):
    df = create_local_df(
        spark,
        [("none", 0), ("one", 1), ("even", 4096), ("many", 10_000)],
        "name string, n bigint",
    )
    repeated_df = repeat_rows(df, "n", spread)
    assert rows(repeated_df.groupBy(*repeated_df.columns).count()) == [
        ("even", 4096),
        ("many", 10_000),
        ("one", 1),
    ]


def test_skewed_group_is_split_into_multiple_blocks(values, as_on_a_cluster):
    block_sizes_df = (
        assign_ordered_blocks(values, ["g"], ["x", "id"]).groupBy(BLOCK_COLUMN).count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < values.count() / 4


def test_block_size_is_capped_with_too_few_shuffle_partitions(
    values, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_BLOCK_ROWS", 50)
    block_sizes_df = (
        assign_ordered_blocks(values, ["g"], ["x", "id"]).groupBy(BLOCK_COLUMN).count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 50


def test_fan_out_from_duplicate_lookup_keys_is_spread_across_partitions(spark):
    matched_df = match_lookup(
        table(spark, "rider_weeks", [week(1, 2021, 1)]), lookup(spark, *[1] * 60_000)
    )
    partition_sizes = [
        row[1] for row in matched_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 3


@pytest.mark.parametrize("by", [["g"], []])
def test_running_totals_and_positions_match_window_functions(
    values, at_both_scales, by
):
    order_by = [F.desc("x"), "id"]
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(*order_by)
    sum_cols = {
        "running_x": F.sum("x").over(ordered_window),
        "total_x": F.sum("x").over(group_window),
    }
    assert_same_table(
        with_running_totals(values, by, order_by, ["x"]), values.withColumns(sum_cols)
    )
    rank_cols = {
        "position": F.count("*").over(ordered_window),
        "group_size": F.count("*").over(group_window),
    }
    assert_same_table(
        with_position(values, by, order_by), values.withColumns(rank_cols)
    )


def test_exact_quantiles_match_numpy(values, grouped_values, at_both_scales):
    probs = [0, 0.1, 0.25, 1 / 3, 0.7, 1]
    actual = quantiles.exact_quantiles(
        values, "x", {f"q{index}": p for index, p in enumerate(probs)}, ["g"]
    ).collect()
    assert len(actual) == len(grouped_values)
    for group, size, *quantile_values in actual:
        assert size == len(grouped_values[group])
        assert quantile_values == pytest.approx(
            np.quantile(grouped_values[group], probs)
        )


def test_quantile_buckets_match_exact_arithmetic_bounds(
    values, grouped_values, at_both_scales
):
    def get_decile(samples, k):
        index, weight = divmod(Fraction(k * (len(samples) - 1), 10), 1)
        return samples[index] + weight * (
            samples[min(index + 1, len(samples) - 1)] - samples[index]
        )

    bounds = {
        key: [get_decile(sorted(samples), k) for k in range(1, 10)]
        for key, samples in grouped_values.items()
    }
    expected = [
        (*row, 1 + sum(bound < row[2] for bound in bounds[row[1]]))
        for row in rows(values)
    ]
    assert (
        rows(quantiles.with_quantile_bucket(values, "x", 10, "decile", ["g"]))
        == expected
    )


def test_equal_values_share_a_decile(spark):
    df = create_local_df(
        spark, [(x,) for x in (1, 1, 1, 1, 2, 3, 5, 8, 13, 40)], "x int"
    )
    deciles = rows(quantiles.with_quantile_bucket(df, "x", 10, "decile"))
    assert [decile for _, decile in deciles] == [1, 1, 1, 1, 5, 6, 7, 8, 9, 10]


def test_approximate_buckets_stay_within_rank_error(spark):
    size = 50_000
    df = spark.range(0, size, 1, 8).selectExpr(
        "'city' as g", f"id * 7919 % {size} as x"
    )
    max_df = (
        quantiles.with_approx_quantile_bucket(df, "x", 10, "decile", ["g"])
        .groupBy("decile")
        .max("x")
    )
    assert [x + 1 for _, x in rows(max_df)] == pytest.approx(
        [size * k / 10 for k in range(1, 11)], abs=size / 1000
    )
