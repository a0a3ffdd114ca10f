import math
from collections import Counter

import pytest

from ebbline.llm import mixing, queries
from ebbline.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, read_texts
from tests.support import rows


def compute_cyclic_rates(docs_df):
    sizes_df = mixing.source_sizes(docs_df)
    return mixing.repetition_rates(
        sizes_df, mixing.cycling_weights(sizes_df, (1, 2, 3))
    )


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    return brute_force.redistribute_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )


def test_targets_are_redistributed_until_within_caps(spark, at_both_scales):
    sizes = {
        "b": 9000,
        "B": 1,
        "é": 300,
        "\U0001f600": 0,
        "\uffff": 700,
        None: 40,
        "a10": 5000,
        "a9": 950,
    }
    rates_df = compute_cyclic_rates(
        make_documents_df(
            spark, [(size, "w " * size, "en", source) for source, size in sizes.items()]
        )
    )
    assert dict(rows(rates_df, "source", "target")) == pytest.approx(
        expected_targets(sizes)
    )


def test_unweighted_sources_get_zero_rate_and_caps_override_budget(spark):
    sizes_df = create_local_df(
        spark,
        [("a", 10), ("b", 100), ("c", 100), ("d", 100)],
        "source string, source_size long",
    )
    weights_df = create_local_df(
        spark,
        [("a", 1.0), ("b", 0.0), ("c", None), ("z", 5.0)],
        "source string, weight double",
    )
    assert rows(mixing.repetition_rates(sizes_df, weights_df), "source", "rate") == [
        ("a", 3),
        ("b", 0),
        ("c", 0),
        ("d", 0),
    ]


def test_sampling_matches_rates_regardless_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, "w", "en", "abc"[doc_id % 3]) for doc_id in range(9000)]
    )
    rates_df = create_local_df(
        spark, [("a", 0.25), ("b", 2.5), ("c", 3.0)], "source string, rate double"
    )
    mixed_rows = rows(mixing.mix_sources(docs_df, rates_df), "source", "doc_id")
    assert Counter(source for source, _ in mixed_rows) == pytest.approx(
        {"a": 750, "b": 7500, "c": 9000}, abs=100
    )
    copy_counts = {
        (source, count) for (source, _), count in Counter(mixed_rows).items()
    }
    assert copy_counts == {("a", 1), ("b", 2), ("b", 3), ("c", 3)}
    assert (
        rows(mixing.mix_sources(docs_df.repartition(5), rates_df), "source", "doc_id")
        == mixed_rows
    )
    assert (
        rows(mixing.mix_sources(docs_df, rates_df, seed=1), "source", "doc_id")
        != mixed_rows
    )


def test_edge_case_rows_pass_through_unchanged(odd_docs, as_on_a_cluster):
    rates_df = compute_cyclic_rates(odd_docs)
    sizes = Counter()
    for _, text, _, source in EDGE_CASE_ROWS:
        sizes[source] += len(brute_force.words(text))
    assert dict(rows(rates_df, "source", "target")) == pytest.approx(
        expected_targets(sizes)
    )
    mixed_df = mixing.mix_sources(odd_docs, rates_df)
    copy_counts = Counter(rows(mixed_df))
    assert mixed_df.columns == odd_docs.columns and set(copy_counts) <= set(
        rows(odd_docs)
    )
    assert sorted(
        count for row, count in copy_counts.items() if row[3] in ("b", "B", None)
    ) == [3, 3, 3, 3, 6]


def test_selects_seed_with_lowest_target_error_per_source(spark):
    docs_df = make_documents_df(
        spark,
        [(n, "w " * (n**2 % 97), "en", ("a", "b", None)[n % 3]) for n in range(90)],
    )
    rates_df = compute_cyclic_rates(docs_df)
    seeds = (11, 5, 8, 2)
    targets = dict(rows(rates_df, "source", "target"))

    def compute_target_errors(mixed_df):
        sampled_words = Counter()
        for source, text in rows(mixed_df, "source", "text"):
            sampled_words[source] += len(brute_force.words(text))
        return {
            source: abs(sampled_words[source] - target)
            for source, target in targets.items()
        }

    errors_per_seed = [
        compute_target_errors(mixing.mix_sources(docs_df, rates_df, seed))
        for seed in seeds
    ]
    best_errors = compute_target_errors(
        mixing.mix_sources(
            docs_df,
            mixing.with_best_seeds(
                rates_df, mixing.compute_document_stats(docs_df), seeds
            ),
        )
    )
    assert best_errors == {
        source: min(errors[source] for errors in errors_per_seed) for source in targets
    }


def test_edge_case_stats_and_documents_are_sampled_identically(
    odd_docs, as_on_a_cluster
):
    stats_df = mixing.compute_document_stats(odd_docs)
    plan_df = queries.plan_mix(stats_df)
    mixed_df = mixing.mix_sources(odd_docs, plan_df)
    assert mixed_df.columns == odd_docs.columns
    assert rows(plan_df, "source") == rows(odd_docs.select("source").distinct())
    assert rows(mixed_df, "doc_id", "source") == rows(
        mixing.mix_sources(stats_df, plan_df), "doc_id", "source"
    )


def test_empty_input_returns_no_rows(no_docs):
    assert mixing.mix_sources(no_docs, compute_cyclic_rates(no_docs)).isEmpty()
    assert mixing.mix_sources(
        no_docs, queries.plan_mix(mixing.compute_document_stats(no_docs))
    ).isEmpty()


def test_source_mix_query_reports_every_document(spark, small_tables):
    report = queries.source_mix(spark, small_tables).collect()
    texts = read_texts(small_tables)
    assert sorted((row.doc_id, row.size) for row in report) == [
        (n, len(brute_force.words(texts[n]))) for n in texts
    ]
    targets = expected_targets({row.source: row.source_size for row in report})
    for row in report:
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.taken
            in (row.size * math.floor(row.rate), row.size * math.ceil(row.rate))
            and row.rate <= 3
        )
