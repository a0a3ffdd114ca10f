import csv
import hashlib
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbline.functions import calendar, identity, numeric
from ebbline.session import create_local_df
from tests.support import INF, NAN


def evaluate(spark, values, data_type, expression):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_week_start_is_nth_sunday_of_year(spark):
    weeks = [(year, week) for year in range(2015, 2030) for week in range(1, 54)]
    expected = [
        datetime.strptime(f"{year} {week} Sun", "%Y %U %a").date()
        for year, week in weeks
    ]
    actual = (
        create_local_df(spark, weeks, "year int, week int")
        .select(calendar.week_start())
        .collect()
    )
    assert (
        [row[0] for row in actual]
        == [calendar.start_of_week(*week) for week in weeks]
        == expected
    )


def test_partial_week_counts_as_full_week(spark):
    days = [date(2021, 1, day) for day in (3, 4, 10, 11)]
    assert evaluate(
        spark, days, "date", calendar.weeks_between("x", F.lit(days[0]))
    ) == [0, 1, 1, 2]
    assert evaluate(spark, days, "date", calendar.truncate_to_sunday(F.col("x"))) == [
        days[0],
        days[0],
        days[2],
        days[2],
    ]


def test_duration_rounds_up_to_next_grid_week(spark):
    grid_index = calendar.duration_to_grid_index(F.col("x"), range(10, 31, 10))
    assert evaluate(
        spark, [-(2**31), 10, 11, 30, 31, 2**31 - 1], "int", grid_index
    ) == [0, 0, 1, 2, 3, 3]


@pytest.mark.parametrize("salt", ["", "pepper"])
def test_pseudonymize_hashes_id_as_decimal_string(spark, salt):
    ids = [12, -7, 7_000_000_263_944]
    expected = [
        hashlib.sha256(f"{salt}{rider_id}".encode()).hexdigest() for rider_id in ids
    ]
    assert evaluate(
        spark, [*ids, None], "bigint", identity.pseudonymize(F.col("x"), salt)
    ) == [*expected, None]


def test_non_finite_values_are_replaced(spark):
    values = [1.5, None, NAN, INF, -INF]
    assert evaluate(spark, values, "double", numeric.fill_non_finite("x")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, values, "double", numeric.fill_non_finite("x", 999)) == [
        1.5,
        999,
        999,
        999,
        999,
    ]


def test_round_half_up_rounds_ties_away_from_zero(spark):
    values = [0.125, -0.125, 0.1249, 0.375, 1e308]
    assert evaluate(spark, values, "double", numeric.round_half_up("x", 2)) == [
        0.13,
        -0.13,
        0.12,
        0.38,
        1e308,
    ]


def test_logarithmic_bins_preserve_order(spark):
    values = [-1e308, -2.0, -1.0, -5e-324, 0.0, 5e-324, 1e-9, 1.01e-9, 1.0, 1e308]
    bins = evaluate(spark, values, "double", numeric.logarithmic_bin("x", 128))
    assert bins == sorted(set(bins))
