import numpy as np
import pytest

from ebbline.operators import distributions, profiling
from ebbline.operators.scaling import PrincipalComponents, Scaling
from ebbline.session import create_local_df
from tests.support import INF, NAN, rows

VALUES = [1, 1, 1, 1, 2, 3, 5, 8, 13, 40]


def make_grouped_df(spark, **groups):
    return create_local_df(
        spark,
        [(name, float(x)) for name, values in groups.items() for x in values],
        "g string, x double",
    )


def test_box_stats(spark):
    stats_df = distributions.compute_box_stats(
        make_grouped_df(spark, a=VALUES, b=[5], c=[0, 100, 100, 100]), "x", ["g"]
    )
    assert rows(stats_df) == [
        ("a", 10, 1, 2.5, 7.25, 1, 13, 1),
        ("b", 1, 5, 5, 5, 5, 5, 0),
        ("c", 4, 75, 100, 100, 75, 100, 1),
    ]


def test_histogram_keeps_empty_bins_and_expands_zero_width_range(spark):
    bins_df = distributions.compute_histogram(
        make_grouped_df(spark, a=VALUES, b=[5, 5]), "x", ["g"], 3, "median"
    )
    assert rows(
        bins_df.where("g = 'a'"), "bin_low", "bin_high", "n_rows", "median"
    ) == [
        (1, 14, 9, 2.5),
        (14, 27, 0, 2.5),
        (27, 40, 1, 2.5),
    ]
    assert rows(bins_df.where("g = 'b'"), "bin", "n_rows", "density") == [
        (0, 0, 0),
        (1, 2, 3),
        (2, 0, 0),
    ]


def test_kernel_density_matches_brute_force_at_any_scale(spark):
    rng = np.random.default_rng(1)
    groups = {
        "usual": rng.normal(size=3000),
        "tiny": rng.random(50) * 1e-6,
        "wild": [-1e6, *rng.random(900)],
    }
    actual = distributions.estimate_kernel_density(
        make_grouped_df(spark, constant=[2, 2], **groups), "x", ["g"]
    ).toPandas()
    assert set(actual.g) == set(groups)
    for name, curve in actual.sort_values("point").groupby("g"):
        values = np.array(groups[name])
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(curve.x, grid, rtol=1e-9)
        np.testing.assert_allclose(
            curve.density, kernels.mean(axis=1), rtol=1e-9, atol=1e-15
        )


def test_scatter_grid_floors_coordinates(spark):
    points_df = create_local_df(
        spark, [(-0.5, 2), (-1.0, 2), (0.0, 3), (1e12, -1)], "x double, y int"
    )
    assert rows(
        distributions.compute_scatter_grid(points_df, {"xy": ("x", "y")}, [])
    ) == [
        ("xy", -1, 2, 2),
        ("xy", 0, 3, 1),
        ("xy", 10**12, -1, 1),
    ]


def test_approx_quantiles_are_within_rank_error(spark):
    size = 200_000
    values_df = spark.range(0, size, 1, 8).selectExpr(
        f"double(id * 7919 % {size} + 1) as x", "double(null) as y"
    )
    non_finite_df = create_local_df(
        spark, [(NAN, NAN), (INF, -INF)], "x double, y double"
    )
    actual = rows(
        profiling.approx_quantiles(
            values_df.union(non_finite_df), ["x", "y"], [1, 50, 99]
        )
    )
    assert actual[:3] == [
        ("x", p, size, pytest.approx(size * p / 100, abs=size / 1000))
        for p in (1, 50, 99)
    ]
    assert actual[3:] == [("y", p, 0, None) for p in (1, 50, 99)]


def test_approx_distinct_counts_are_within_five_percent(spark):
    df = spark.range(1, 300_000).selectExpr(
        "length(string(id)) as digits", "id * 1000003 as key"
    )
    for digits, n_rows, n_distinct in profiling.approx_distinct(
        df.union(df), "key", ["digits"], "n", "d"
    ).collect():
        assert n_distinct == pytest.approx(n_rows / 2, rel=0.05), digits


def test_scaling_applies_training_statistics_to_new_rows(spark):
    train_df = create_local_df(
        spark, [(x, 0.1) for x in VALUES], "x int, constant double"
    )
    scaling = Scaling.fit(train_df, ["x", "constant"])
    assert list(scaling.deviation) == [pytest.approx(11.456439), 0]
    test_df = create_local_df(spark, [(79, 5.0)], "x int, constant double")
    scaled_df = scaling.minmax(
        scaling.standardize(test_df, {"z": "x", "z0": "constant"}),
        {"m": "x", "m0": "constant"},
    )
    assert rows(scaled_df, "z", "z0", "m", "m0") == [
        (pytest.approx(71.5 / 11.456439), 0, 2, 0)
    ]


def test_principal_components_match_svd(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 4)) @ rng.normal(size=(4, 4)) * [1, 10, 1e4, 1e-3] + 1e3
    df = create_local_df(
        spark,
        [(index, *row, 7.0) for index, row in enumerate(x)],
        "id int, a double, b double, c double, d double, e double",
    )
    pca = PrincipalComponents.fit(df, Scaling.fit(df, list("abcde")))

    z = (x - x.mean(axis=0)) / x.std(axis=0)
    _, singular_values, vectors = np.linalg.svd(z, full_matrices=False)
    vectors = np.array(
        [vector * np.sign(max(vector, key=abs)) for vector in vectors[:3]]
    )
    np.testing.assert_allclose(
        pca.loadings, np.pad(vectors, [(0, 0), (0, 1)]), atol=1e-8
    )
    np.testing.assert_allclose(
        pca.variance_shares, singular_values[:3] ** 2 / (singular_values**2).sum()
    )
    scores = np.array(rows(pca.project(df, ["p", "q", "r"]), "id", "p", "q", "r"))[
        :, 1:
    ]
    np.testing.assert_allclose(scores, z @ vectors.T, atol=1e-7)


def test_principal_components_are_zero_for_constant_inputs(spark):
    df = create_local_df(spark, [(1, 2, 3)] * 3, "a int, b int, c int")
    summary_df = PrincipalComponents.fit(df, Scaling.fit(df, list("abc"))).summary(
        spark
    )
    assert (
        rows(summary_df, "loading", "variance_share", "total_share") == [(0, 0, 0)] * 9
    )
