import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm import selection, words
from ebbline.llm.components import connected_components
from ebbline.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows
from tests.support import rows

TEXTS = st.lists(
    st.text("ab É.\t\n\x0b\x1c\x85\u00a0\U0001f600", max_size=30), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_splits_on_ascii_whitespace_only(texts):
    token_ids, vocab = words.split_words(pa.array(["skipped", *texts])[1:])
    assert [
        vocab.take(token_ids[i]).to_pylist() for i in range(len(token_ids))
    ] == list(map(brute_force.words, texts))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_ngrams_do_not_cross_document_boundaries(texts, width):
    hashes = words.hash_tokens(*words.split_words(pa.array(texts, pa.string())))
    ngram_sets = words.ngrams(hashes, width, whole_if_short=True).distinct()
    expected = [brute_force.shingles(text, width) for text in texts]
    assert ngram_sets.sizes.tolist() == list(map(len, expected))
    assert len(np.unique(ngram_sets.values)) == len(frozenset().union(*expected))


def test_split_terms_returns_lowercase_alphanumeric_tokens():
    for punctuation, expected in ((False, "été x2 it s"), (True, "été ,( x2 ) it ' s")):
        term_ids, vocab = words.split_terms(pa.array(["ÉTÉ,(x2) it's"]), punctuation)
        assert vocab.take(term_ids[0]).to_pylist() == expected.split()


def test_text_slices_preserve_all_rows_in_order(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    texts = ["", "abc", "x" * 50, "", "defghijk", "lm", "n"]
    batch = pa.record_batch({"text": texts})
    slices = [
        part["text"].to_pylist() for part in words.text_slices([batch, batch[:0]])
    ]
    assert sum(slices, []) == texts and len(slices) == 3


@pytest.mark.parametrize(
    "slots", [1, selection.SIEVE_SLOTS], ids=["full_sieve", "roomy_sieve"]
)
def test_semi_and_anti_joins_are_exact_regardless_of_prefilter_saturation(
    spark, odd_docs, slots, monkeypatch
):
    monkeypatch.setattr(selection, "SIEVE_SLOTS", slots)
    matching_keys_df = odd_docs.where("text is null or source in ('a', 'B')").select(
        "doc_id", selection.row_hash()
    )
    keys_df = matching_keys_df.union(
        spark.range(1000, 2000).selectExpr("id", "xxhash64(id)")
    )
    expected_matches = [
        row for row in EDGE_CASE_ROWS if row[1] is None or row[3] in ("a", "B")
    ]
    semi_df = selection.semi_join_documents(odd_docs, keys_df)
    anti_df = selection.anti_join_documents(odd_docs, keys_df)
    assert semi_df.columns == anti_df.columns == odd_docs.columns
    assert rows(semi_df, *semi_df.columns[:4]) == sort_rows(expected_matches)
    assert rows(anti_df, *semi_df.columns[:4]) == sort_rows(
        row for row in EDGE_CASE_ROWS if row not in expected_matches
    )


def test_connected_components_on_path_star_and_random_graphs(spark, as_on_a_cluster):
    rng = random.Random(0)
    shuffled = rng.sample(range(100, 160), 60)
    edges = (
        [(n, n + 1) for n in range(60)]
        + list(zip(shuffled, shuffled[1:]))
        + [(999, n) for n in range(200, 500)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ] + [(7, 7), (1, 0)]
    expected = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_local_df(spark, edges, "node long, other long")
    )
    assert rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
