import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbline.llm import queries
from ebbline.llm.quality_rules import drop_low_quality, judge_quality
from ebbline.llm.robust_covariance import RobustCovariance, chi_square_quantile
from ebbline.llm.text_statistics import text_statistics
from ebbline.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    prose,
    read_texts,
)
from tests.support import rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_base_rule_results(texts):
    counts = ((doc_id, *brute_force.text_counts(text)) for doc_id, text, *_ in texts)
    return sort_rows(
        (*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in counts
    )


def assert_verdicts_equal_brute_force(docs_df, verdicts_df):
    passing_rows = [
        row
        for row in rows(docs_df, "doc_id", "text", "lang", "source")
        if not expected_base_rule_results([row])[0][-1]
    ]
    x, variances = map(
        np.array,
        zip(*(brute_force.quality_features(text) for _, text, *_ in passing_rows)),
    )
    distances = brute_force.robust_distances(
        x, variances, [row[2:] for row in passing_rows]
    )
    expected = sort_rows(
        (row[0], distance, distance <= 29.8775)
        for row, distance in zip(passing_rows, distances.tolist())
    )
    actual = rows(
        verdicts_df.where("not base_failed"), "doc_id", "squared_distance", "kept"
    )
    assert actual == [
        (doc_id, pytest.approx(distance, abs=1e-6), is_inlier)
        for doc_id, distance, is_inlier in expected
    ]
    assert verdicts_df.where(
        "base_failed and (kept or squared_distance is not null)"
    ).isEmpty()


def test_statistics_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(0)
    fragments, weights = [
        "a ",
        "b ",
        "\n",
        "\r\n",
        "#é ",
        "\u00a0",
        "<\U0001f600>\t",
    ], [30, 8, 3, 1, 1, 1, 1]
    texts = list(
        enumerate(
            "".join(rng.choices(fragments, weights, k=rng.randrange(60)))
            for _ in range(400)
        )
    )
    stats_df = make_documents_df(spark, texts).select(
        "doc_id", text_statistics(F.col("text")).alias("all")
    )
    assert rows(stats_df.select("doc_id", "all.*"), "doc_id", *COUNT_COLUMNS) == [
        row[:-1] for row in expected_base_rule_results(texts)
    ]


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(*args)
        for args in ((0.95, 1), (0.5, 2), (0.975, 6), (0.999, 7))
    ]
    assert actual == pytest.approx([3.841, 1.386, 14.449, 24.322], abs=1e-3)


def test_robust_covariance_resists_masking_by_clustered_outliers(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(0)
    inliers = {
        1: rng.multivariate_normal(
            [1, 2, 3], [[1, 0.8, 0], [0.8, 1, 0], [0, 0, 2]], 3000
        ),
        2: rng.multivariate_normal(
            [-5, 0, 5], [[2, -1, 0], [-1, 1, 0.3], [0, 0.3, 1]], 3000
        ),
    }
    points = [
        (group, *point)
        for group, samples in inliers.items()
        for point in (*samples, *rng.normal(12, 0.8, (1200, 3)))
    ]
    estimator = RobustCovariance({"x": 0.01, "y": 0.01, "z": 0.01})
    points_df = create_local_df(spark, points, "band int, x double, y double, z double")
    estimates_df = estimator.fit(points_df, "band")
    for row in estimates_df.collect():
        covariance = np.reshape(row.scatter, (3, 3))
        assert row.mean == pytest.approx(inliers[row.band].mean(axis=0), abs=0.03)
        np.testing.assert_allclose(
            covariance, np.cov(inliers[row.band].T), rtol=0.1, atol=0.03
        )
    assert (
        estimator.with_squared_distance(points_df.join(estimates_df, "band"))
        .where("squared_distance > 30")
        .count()
        == 2400
    )


def test_outliers_are_detected_per_language_and_source(spark):
    normal_docs = [(n, prose(n), "en", "news") for n in range(40)]
    uppercase_docs = [(n, prose(n).upper(), "en", None) for n in range(40, 72)]
    outliers = [
        (100, prose(100).upper(), "en", "news"),
        (101, prose(101), "en", None),
        (102, prose(102).replace(" ", " | "), "en", "news"),
        (103, prose(103).replace(" ", "### "), "xx", "tiny"),
    ]
    filtered_df = drop_low_quality(
        make_documents_df(
            spark,
            [*normal_docs, *uppercase_docs, *outliers, (72, prose(72), "xx", "tiny")],
        )
    )
    assert rows(filtered_df, "doc_id") == [(n,) for n in range(73)]


def test_sources_with_29_and_30_documents_get_similar_distances(spark):
    normal_docs = [(n, prose(n), "en", "news") for n in range(200)]
    uppercase_docs = [
        (1000 * size + n, prose(n).upper(), "en", f"loud{size}")
        for size in (5, 29, 30)
        for n in range(size)
    ]
    docs_df = make_documents_df(spark, normal_docs + uppercase_docs)
    verdicts_df = judge_quality(docs_df)
    assert_verdicts_equal_brute_force(docs_df, verdicts_df)
    distances = dict(rows(verdicts_df.where("kept"), "doc_id", "squared_distance"))
    assert len(distances) == len(normal_docs + uppercase_docs)
    assert (
        max(abs(distances[29_000 + n] - distances[30_000 + n]) for n in range(29)) < 0.3
    )


def test_rejects_correlation_outliers(spark):
    def make_text(seed, uppercase_ratio, symbol_ratio):
        words = [
            word + "#" * (i < 1000 * symbol_ratio)
            for i, word in enumerate(prose(seed, 1000).split())
        ]
        return " ".join(
            word.upper() if i < 1000 * uppercase_ratio else word
            for i, word in enumerate(words)
        )

    correlated_docs = [
        (n, make_text(n, ratio, ratio))
        for n, ratio in enumerate(np.linspace(0.1, 0.7, 150).tolist())
    ]
    outliers = [(200, make_text(200, 0.25, 0.55)), (201, make_text(201, 0.55, 0.25))]
    assert rows(
        judge_quality(make_documents_df(spark, correlated_docs + outliers)).where(
            "not kept"
        ),
        "doc_id",
    ) == [(200,), (201,)]


def test_edge_case_rows_match_brute_force(odd_docs):
    verdicts_df = judge_quality(odd_docs)
    assert rows(
        verdicts_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == expected_base_rule_results(EDGE_CASE_ROWS)
    assert_verdicts_equal_brute_force(odd_docs, verdicts_df)
    assert rows(drop_low_quality(odd_docs)) == [
        row for row in rows(odd_docs) if len(brute_force.words(row[1])) >= 20
    ]


def test_keeps_group_of_identical_texts(spark):
    assert (
        rows(judge_quality(make_documents_df(spark, [(1, prose(1))] * 40)), "kept")
        == [(True,)] * 40
    )


def test_empty_input(no_docs):
    assert drop_low_quality(no_docs).isEmpty()


def test_query_separates_low_quality_from_clean_text(spark, medium_tables):
    verdicts_df = queries.quality_outliers(spark, medium_tables)
    assert rows(
        verdicts_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == expected_base_rule_results(read_texts(medium_tables).items())
    assert_verdicts_equal_brute_force(
        queries.read_corpus_table(spark, medium_tables), verdicts_df
    )
    labels_df = queries.read_corpus_table(spark, medium_tables, "labels")
    labelled_df = verdicts_df.where("not base_failed").join(labels_df, "doc_id")
    retention_rates = dict(
        rows(labelled_df.groupBy("quality").agg(F.expr("avg(int(kept))")))
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05
