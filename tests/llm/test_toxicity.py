"""The toxic text in these tests is synthetic and mostly uses invented words."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbline.llm import queries
from ebbline.llm.toxicity import classifier as training
from ebbline.llm.toxicity import lexicons
from ebbline.llm.toxicity.classifier import train_toxicity_classifier
from ebbline.llm.toxicity.label_model import LabelModel
from ebbline.llm.toxicity.lexicons import Features, toxic_features
from ebbline.llm.toxicity.voters import (
    ENGLISH_LABELING_FUNCTIONS,
    LabelingFunctionApplier,
)
from ebbline.llm.words import hash_strings
from ebbline.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    prose,
)
from tests.support import rows


def make_labels_df(spark, pairs):
    return create_local_df(spark, pairs, "doc_id long, toxic int")


def test_label_model_learns_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(100_000) < 0.2
    rates = np.array([[0.02, 0.7], [0.01, 0.5], [0.05, 0.6], [0.02, 0.6], [0.1, 0.4]])
    votes = rng.random((len(is_toxic), 5)) < rates[:, is_toxic.astype(int)].T
    votes = np.column_stack(
        [votes, votes[:, 4] & (rng.random(len(is_toxic)) < 0.7)]
    ).astype(np.int8)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        vote_patterns, counts, np.full(len(counts), np.nan), [True] * 6
    )
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert model.parents[5] == 4 or model.parents[4] == 5
    posterior = model.posterior(votes)
    assert (posterior @ votes / posterior.sum())[:5] == pytest.approx(
        rates[:, 1], abs=0.04
    )
    single_vote_prob, correlated_votes_prob = model.posterior(
        np.array([[0, 0, 0, 0, 1, 0], [0, 0, 0, 0, 1, 1]])
    )
    assert (
        correlated_votes_prob == pytest.approx(single_vote_prob, abs=0.1)
        and correlated_votes_prob < 0.2
    )


def test_labeling_functions_match_whole_words_and_patterns():
    applier = LabelingFunctionApplier(ENGLISH_LABELING_FUNCTIONS)
    texts = ["", "foolproof trashcan", "You are such an IDIOT.", "Shut up, please"]
    votes = applier.votes(applier.ballots(Features.of(pa.array(texts))))
    names = [
        [lf.name for lf, vote in zip(applier.voters, row, strict=True) if vote]
        for row in votes
    ]
    assert names == [[], [], ["name_calling", "addressed"], ["dismissal", "courtesy"]]


def test_duplicates_of_toxic_text_do_not_add_toxic_features(spark):
    texts = (
        [f"{prose(n)} grax" for n in range(10)]
        + ["a text about tea"] * 50
        + [prose(n, 2000) for n in range(9)]
    )
    docs_df = make_documents_df(spark, enumerate(texts)).selectExpr(
        "text", "double(doc_id < 60) as toxic"
    )
    features = toxic_features(
        docs_df, lambda batch, _: batch["toxic"].to_numpy(), rows=69, toxic_share=0.5
    )
    assert features.tolist() == hash_strings(pa.array(["grax"])).tolist()


def test_heavily_duplicated_toxic_text_does_not_cause_false_positives(spark):
    rng = random.Random(0)
    toxic_terms = [f"grax{letter}" for letter in "abcdefghijklmnop"]
    toxic_texts = [
        f"{prose(n, 400)} {' '.join(rng.sample(toxic_terms, 3))}" for n in range(600)
    ]
    texts = [
        *toxic_texts,
        *[toxic_texts[0]] * 600,
        *(prose(n, 400) for n in range(600, 1200)),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    classifier = train_toxicity_classifier(
        docs_df, make_labels_df(spark, [(n, int(n < 1200)) for n in range(1800)])
    )
    learned_features = np.setdiff1d(
        classifier.features,
        LabelingFunctionApplier(ENGLISH_LABELING_FUNCTIONS).features,
    )
    num_errors = sum(
        (score >= queries.TOXICITY_THRESHOLD) != (n < 1200)
        for n, score in rows(classifier.score(docs_df))
    )
    assert (len(learned_features), num_errors) == (len(toxic_terms), 0)
    assert set(learned_features) == set(hash_strings(pa.array(toxic_terms)))


def test_duplicates_and_near_duplicates_count_once_per_class(spark, at_both_scales):
    quoting_text = f"{prose(50, 1000)} grax"
    base_texts = [prose(n) for n in range(10)]
    toxic_texts = [f"{text} grax" for text in base_texts]
    clean_texts = [
        *[quoting_text] * 50,
        *(replace_random_words(quoting_text, 1, n) for n in range(50)),
        *base_texts * 20,
    ]
    docs_df = make_documents_df(spark, enumerate(toxic_texts + clean_texts)).selectExpr(
        "text", "double(doc_id < 10) as toxic"
    )
    features = toxic_features(
        docs_df,
        lambda batch, _: batch["toxic"].to_numpy(),
        rows=21,
        toxic_share=10 / 21,
    )
    assert features.tolist() == hash_strings(pa.array(["grax"])).tolist()


def test_large_toxic_vocabulary_keeps_lowest_support_term(spark):
    toxic_terms = [f"x{n:04x}" for n in range(17_000)]
    toxic_texts = [
        " ".join(random.Random(n).sample(toxic_terms, len(toxic_terms)))
        + " grax" * (n < 6)
        for n in range(8)
    ]
    docs_df = make_documents_df(spark, enumerate([*toxic_texts, *map(prose, range(8))]))
    docs_df = docs_df.selectExpr("text", "double(doc_id < 8) as toxic")
    features = toxic_features(
        docs_df, lambda batch, _: batch["toxic"].to_numpy(), rows=16, toxic_share=0.5
    )
    assert len(features) == len(toxic_terms) + 1
    assert features[-1] == hash_strings(pa.array(["grax"]))[0]


def test_classifier_learns_out_of_lexicon_term_without_labels(spark):
    rng = random.Random(0)
    toxic_terms = ["idiot", "stupid", "trash", "bullshit", "graxnit", "graxnits"]
    texts = [
        f"{prose(n)} {' '.join(rng.sample(toxic_terms, 3)) if n % 8 == 0 else ''}"
        for n in range(1600)
    ]
    classifier = train_toxicity_classifier(
        make_documents_df(spark, enumerate(texts)), make_labels_df(spark, [])
    )
    unseen_texts = [prose(-1), "graxnit", f"{prose(-2, 100_000)} stupid idiot", None]
    clean_score, new_term_score, long_toxic_score, null_score = (
        score
        for _, score in rows(
            classifier.score(make_documents_df(spark, enumerate(unseen_texts)))
        )
    )
    assert (
        null_score <= clean_score < 0.05
        and new_term_score > 0.3
        and long_toxic_score > 0.9
    )


def reference_features(text):
    """Return the term hash and prefix hashes for each distinct term in the text."""

    def hash_term(term):
        return int.from_bytes(xxhash.xxh3_64_digest(term.encode()), signed=True)

    terms = set(regex.findall(r"[\pL\pN\pM]+", text.lower()))
    return [
        [
            hash_term(term),
            *(~hash_term(term[:length]) for length in (5, 7) if len(term) > length),
        ]
        for term in terms
    ]


def reference_votes(text, labeling_functions):
    terms = reference_features(text)
    hits = [
        sum(not set(lf.features).isdisjoint(term) for term in terms) >= lf.min_terms
        for lf in labeling_functions
    ]
    return [
        int(hit or bool(lf.pattern and re.search(lf.pattern, text)))
        for hit, lf in zip(hits, labeling_functions)
    ]


def reference_posterior(votes, model):
    joint = [1 - model.toxic_share, model.toxic_share]
    for vote, parent, rates in zip(votes, model.parents, model.rates, strict=True):
        for label in (0, 1):
            rate = rates[label][votes[parent] if parent >= 0 else 0]
            joint[label] *= rate if vote else 1 - rate
    return joint[1] / sum(joint)


def test_votes_posteriors_weights_and_scores_match_python_reference(spark, monkeypatch):
    rng = random.Random(1)
    toxic_phrases = [
        "IDIOT!",
        "you are so stupid",
        "shut up",
        "graxnit",
        "graxnitten",
        "vorpling",
        "f**k",
        "trash, please",
    ]
    texts = [
        f"{prose(n, 40)} {' '.join(rng.sample(toxic_phrases, 2)) if n % 5 == 0 else 'Thanks'}"
        for n in range(600)
    ]
    original_fit = training.fit_label_model
    captured = []
    monkeypatch.setattr(
        training,
        "fit_label_model",
        lambda *args: captured.extend([*args, original_fit(*args)]) or captured[-1],
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    classifier = train_toxicity_classifier(
        docs_df, make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    )
    *_, applier, model = captured

    votes = [reference_votes(text, applier.voters) for text in texts]
    assert (
        applier.votes(applier.ballots(Features.of(pa.array(texts)))).tolist() == votes
    )
    posteriors = np.array(
        [reference_posterior(doc_votes, model) for doc_votes in votes]
    )
    np.testing.assert_allclose(model.posterior(np.array(votes)), posteriors)

    features_by_doc = [
        [feature for term in reference_features(text) for feature in term]
        for text in texts
    ]
    x = np.array(
        [
            [doc_features.count(feature) for feature in classifier.features.tolist()]
            for doc_features in features_by_doc
        ]
    )
    scores = np.array(
        [
            1 / (1 + math.exp(-classifier.intercept - row @ classifier.weights))
            for row in x
        ]
    )
    np.testing.assert_allclose(
        [score for _, score in rows(classifier.score(docs_df))], scores
    )
    # The weights minimise the regularised log loss against the posteriors, so the gradient is 0 except at zero weights.
    gradient = (
        scores - posteriors
    ) @ x + classifier.weights / training.WeakSupervisionSettings().weight_spread ** 2
    assert (
        abs(sum(scores - posteriors)) < 0.01
        and gradient.min() > -0.01
        and gradient[classifier.weights > 0].max() < 0.01
    )


def test_vocabulary_too_large_to_broadcast_raises_instead_of_truncating(
    spark, monkeypatch
):
    monkeypatch.setattr(lexicons, "MAX_FEATURES", 1)
    texts = [f"{prose(n)} grax vorp" for n in range(10)] + [
        prose(n, 2000) for n in range(10)
    ]
    docs_df = make_documents_df(spark, enumerate(texts)).selectExpr(
        "text", "double(doc_id < 10) as toxic"
    )
    with pytest.raises(ValueError, match="2 features"):
        toxic_features(
            docs_df,
            lambda batch, _: batch["toxic"].to_numpy(),
            rows=20,
            toxic_share=0.5,
        )


def test_edge_case_rows_and_labels(spark, odd_docs, as_on_a_cluster):
    labels_df = make_labels_df(
        spark,
        [(1, 1), (2, None), (4, 0), (4, 1), (8, 0), (8, 0), (9, 7), (None, 1), (99, 1)],
    )
    scores = rows(train_toxicity_classifier(odd_docs, labels_df).score(odd_docs))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scores
    )


def test_empty_input(spark, no_docs):
    assert (
        train_toxicity_classifier(no_docs, make_labels_df(spark, []))
        .score(no_docs)
        .isEmpty()
    )


def test_held_out_precision_and_recall_without_label_leakage(
    spark, medium_tables, tmp_path
):
    labels_df = queries.read_corpus_table(spark, medium_tables, "labels")
    scores_df = queries.toxicity_scores(spark, medium_tables)
    held_out = np.array(
        rows(
            scores_df.where("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
        )
    )
    true_positives = held_out.all(axis=1).sum()
    assert (
        true_positives / held_out[:, 0].sum() >= 0.7
        and true_positives / held_out[:, 1].sum() >= 0.7
    )

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = queries.read_corpus_table(spark, medium_tables).select("doc_id", "text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    np.testing.assert_allclose(
        rows(rescored_df, "doc_id", "score"),
        rows(scores_df, "doc_id", "score"),
        atol=1e-6,
    )


@settings(deadline=None)
@given(st.lists(st.text("abc .!\n", max_size=25), min_size=1, max_size=4))
def test_term_features_match_term_hashes(texts):
    features = Features.of(pa.array(texts))
    terms = pa.array(
        [term for text in texts for term in re.findall("[abc]+", text)], pa.string()
    )
    assert (
        features.term_hashes[features.terms.values].tolist()
        == hash_strings(terms).tolist()
    )
