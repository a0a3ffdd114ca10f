import numpy as np
import pytest

from ebbline.llm import near_duplicates, queries
from ebbline.llm.minhash import MinHash
from ebbline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ebbline.llm.ragged import Ragged
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, replace_random_words, prose, read_texts
from tests.support import rows

TRIGRAMS = MinHash(shingle_words=3, threshold=0.85)


def assert_matches_brute_force(result_df, texts, shingle_size, threshold_pct):
    expected = brute_force.duplicate_groups(texts, shingle_size, threshold_pct)
    assert rows(result_df, "doc_id", "n_shingles", "component_id", "kept") == [
        (doc_id, n_shingles, root, root == doc_id)
        for doc_id, (n_shingles, root) in sorted(expected.items())
    ]


def make_overlapping_texts() -> dict[int, str]:
    """Generate texts with several overlap patterns.

    Includes a large cluster of variants around the similarity threshold, a chain of successive edits, texts that
    share a passage, and near-duplicate pairs among those.
    """
    base, passage = prose(0, 200), prose(1, 150)
    cluster = [replace_random_words(base, seed % 9, seed) for seed in range(90)]
    cluster_variants = [
        replace_random_words(text, 1, 100 + seed)
        for seed, text in enumerate(cluster[::4])
    ]
    chain = [prose(2, 200)]
    for seed in range(200, 215):
        chain.append(replace_random_words(chain[-1], 4, seed))
    passage_texts = [
        f"{passage} {prose(seed, 10 + seed % 40)}" for seed in range(300, 360)
    ]
    passage_variants = [
        replace_random_words(text, 1, 400 + seed)
        for seed, text in enumerate(passage_texts[::5])
    ]
    trimmed = [" ".join(base.split()[start : start + 150]) for start in range(0, 50, 7)]
    texts = [
        *cluster,
        *cluster_variants,
        *chain,
        *passage_texts,
        *passage_variants,
        *trimmed,
    ]
    return dict(
        zip(
            np.random.default_rng(0).permutation(len(texts)).tolist(),
            texts,
            strict=True,
        )
    )


@pytest.mark.parametrize(
    "block_nodes",
    [8, near_duplicates.BLOCK_NODES],
    ids=["crowded_stars", "whole_stars"],
)
def test_duplicate_groups_match_brute_force(spark, monkeypatch, block_nodes):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block_nodes)
    texts = make_overlapping_texts()
    assert_matches_brute_force(
        find_near_duplicates(make_documents_df(spark, texts.items()), TRIGRAMS),
        texts,
        3,
        85,
    )


def test_threshold_is_exact_and_case_folding_is_ascii_only(spark, as_on_a_cluster):
    words = [f"w{n}" for n in range(104)]
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        "É b",
        "é b",
        "é\tB\n",
        "b é",
    ]
    result_df = find_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert [
        component_id for _, component_id in rows(result_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 4, 4, 6]


def test_lsh_half_keys_achieve_expected_recall():
    minhash = MinHash(threshold=0.8, miss_rate=0.05)
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, (5000, 100))
    shingle_sets = [
        Ragged.of_sizes(part.ravel(), [90] * 5000)
        for part in (hashes[:, :90], hashes[:, 10:])
    ]
    left_keys, right_keys = map(minhash.half_keys, shingle_sets)
    matches = (left_keys == right_keys).reshape(5000, 2, minhash.halves)
    assert matches.mean() == pytest.approx(0.8**3, abs=0.01)
    assert matches.any(axis=2).all(axis=1).mean() == pytest.approx(
        (1 - (1 - 0.8**3) ** minhash.halves) ** 2, abs=0.01
    )


def test_handles_edge_case_rows(odd_docs):
    assert rows(
        find_near_duplicates(odd_docs), "doc_id", "n_shingles", "component_id", "kept"
    ) == [
        (None, 0, None, True),
        (None, 96, None, True),
        (-(2**63), 1, -(2**63), True),
        *[(n, 0, n, True) for n in (1, 2, 3)],
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 119_996, 7, True),
        *[(n, 96, n, True) for n in (8, 8, 9, 9)],
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert rows(deduplicated_df) == [
        row for row in dict.fromkeys(rows(odd_docs)) if row[0] != 5
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark, medium_tables):
    assert_matches_brute_force(
        queries.near_duplicates(spark, medium_tables), read_texts(medium_tables), 3, 85
    )
