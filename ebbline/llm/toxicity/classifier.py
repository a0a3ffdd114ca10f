"""Train a linear toxicity classifier on the label model's posteriors and use it to score texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.mixing import uniform_draw
from ebbline.llm.selection import null_safe_hash, join_labels
from ebbline.llm.toxicity.label_model import LabelModel
from ebbline.llm.toxicity.lexicons import (
    FeatureThresholds,
    Features,
    assign_duplicate_groups,
    toxic_features,
    count_independent_texts,
)
from ebbline.llm.toxicity.voters import (
    ENGLISH_LABELING_FUNCTIONS,
    LabelingFunctionApplier,
    Voter,
    build_lexicon_labeling_functions,
)
from ebbline.llm.words import map_texts, clean_text
from ebbline.session import broadcast_function
from ebbline.storage.scratch import materialize, scratch_scope

# Approximate number of distinct examples per task in each training pass.
_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class WeakSupervisionSettings:
    voters: tuple[Voter, ...] = ENGLISH_LABELING_FUNCTIONS
    # Number of additional lexicon labeling functions to mine from labelled texts.
    found_voters: int = 8
    # Feature selection thresholds for mined lexicons (on labelled texts) and the classifier (on corpus posteriors).
    evidence: FeatureThresholds = FeatureThresholds()
    # Approximate cap on the hash sample used to fit the classifier. All other statistics use every row.
    max_training_rows: int = 1_000_000
    # Standard deviation of the normal prior on the classifier's weights.
    weight_spread: float = 5.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model of toxicity log odds: the intercept plus the feature weights of each distinct term in a text."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a `score` from 0 to 1 that depends only on its full text.

        Weights are non-negative, so surrounding an insult with non-toxic text cannot mask it. Null or empty text
        gets the lowest possible score.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            feature_indices = Features.of(texts).among(self.features)
            log_odds = self.intercept + feature_indices.holding(
                self.weights[feature_indices.values]
            ).reduce(np.add)
            return [np.exp(-np.logaddexp(0, -log_odds))]

        return map_texts(
            docs,
            ["doc_id"],
            broadcast_function(docs.sparkSession, score_batch),
            "score double",
        )


@scratch_scope()
def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: WeakSupervisionSettings = WeakSupervisionSettings(),
) -> ToxicityClassifier:
    """Train a classifier on all documents, using `labels` (`doc_id`, `toxic` 0 or 1) where available.

    Null, conflicting and unmatched labels are ignored. With no labels, only the predefined labeling functions are
    used. With no documents, every score equals the prior probability of toxicity.
    """
    mean_labels = (
        labels.where("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("known"))
    )
    known = materialize(mean_labels.where("known in (0, 1)"))
    texts = docs.select("doc_id", clean_text().alias("text"))
    labelled = join_labels(texts, known).select("text", "known")
    duplicate_groups = assign_duplicate_groups(labelled, _get_known_labels)
    mined_features = toxic_features(
        labelled,
        _get_known_labels,
        *count_independent_texts(duplicate_groups),
        settings.evidence,
        duplicate_groups,
    )
    applier = LabelingFunctionApplier(
        [
            *settings.voters,
            *build_lexicon_labeling_functions(mined_features, settings.found_voters),
        ]
    )
    votes_df = _apply_labeling_functions(texts, applier)
    label_model = fit_label_model(votes_df, known, applier)

    spark = docs.sparkSession
    predict_from_votes = broadcast_function(
        spark, lambda patterns: label_model.posterior(applier.votes(patterns))
    )
    predict_from_features = broadcast_function(
        spark,
        lambda features: label_model.posterior(
            applier.votes(applier.ballots(features))
        ),
    )

    @F.arrow_udf("double")
    def posterior_udf(patterns: pa.Array) -> pa.Array:
        return pa.array(predict_from_votes(patterns.to_numpy()))

    duplicate_groups = materialize(
        votes_df.select("key", "family", posterior_udf("ballot").alias("toxic"))
    )
    base_rate = count_independent_texts(duplicate_groups)
    corpus_features = toxic_features(
        texts.select("text"),
        lambda _, features: predict_from_features(features),
        *base_rate,
        settings.evidence,
        duplicate_groups,
    )
    vocabulary = np.union1d(corpus_features, applier.features)
    get_feature_indices = broadcast_function(
        spark, lambda features: features.among(vocabulary).to_arrow()
    )

    def build_examples(texts: pa.Array) -> list:
        features = Features.of(texts)
        return [get_feature_indices(features), predict_from_features(features)]

    sample = texts.where(
        uniform_draw(settings.seed) * docs.count() <= settings.max_training_rows
    )
    examples = map_texts(
        sample, [], build_examples, "slots array<int>, posterior double"
    )
    if len(vocabulary) == 0 or sample.isEmpty():
        prior_odds = label_model.toxic_share / (1 - label_model.toxic_share)
        return ToxicityClassifier(
            vocabulary, np.zeros(len(vocabulary)), np.log(prior_odds)
        )
    return ToxicityClassifier(
        vocabulary, *_fit_logistic(examples, len(vocabulary), settings.weight_spread)
    )


def fit_label_model(
    ballots: DataFrame, known: DataFrame, panel: LabelingFunctionApplier
) -> LabelModel:
    """Fit the label model on all documents' vote patterns, anchored by the `known` labels joined on `doc_id`."""
    pattern_counts = (
        ballots.join(known, "doc_id", "left")
        .groupBy("ballot", "known")
        .count()
        .toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("known", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    return LabelModel.fit(
        panel.votes(patterns), counts, labels, [lf.says_toxic for lf in panel.voters]
    )


def _get_known_labels(batch: pa.RecordBatch, _: Features) -> np.ndarray:
    return batch["known"].to_numpy()


def _apply_labeling_functions(
    texts: DataFrame, panel: LabelingFunctionApplier
) -> DataFrame:
    """Return each `doc_id` with its vote pattern (`ballot`), text hash (`key`) and duplicate group (`family`).

    `key` and `family` match what `assign_duplicate_groups` computes from the text alone.
    """

    def label_batch(texts: pa.Array) -> list[np.ndarray]:
        features = Features.of(texts)
        return [features.families, panel.ballots(features)]

    keyed_texts = texts.withColumn("key", null_safe_hash("text"))
    label_batch_fn = broadcast_function(texts.sparkSession, label_batch)
    return materialize(
        map_texts(
            keyed_texts, ["doc_id", "key"], label_batch_fn, "family long, ballot long"
        )
    )


def _fit_logistic(
    examples: DataFrame, width: int, spread: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its weights and intercept.

    Each text has weight `posterior` as a toxic example and `1 - posterior` as a non-toxic one.
    """
    # Sum as decimals so the result is order-independent, and clip posteriors so neither class gets zero weight.
    toxic_weight = F.expr(
        "double(sum(cast(least(greatest(posterior, 1e-6), 1 - 1e-6) as decimal(12, 7)))) as toxic"
    )
    grouped = examples.groupBy(F.sort_array("slots").alias("slots"))
    distinct_examples = materialize(
        grouped.agg(F.count("*").alias("texts"), toxic_weight)
    )
    n_examples, n_texts = distinct_examples.agg(F.count("*"), F.sum("texts")).first()
    weighted_examples = distinct_examples.coalesce(
        n_examples // _EXAMPLES_PER_TASK + 1
    ).selectExpr(
        "cast(slots as array<string>)",
        "stack(2, 1D, toxic, 0D, texts - toxic) as (label, weight)",
    )
    vectors = CountVectorizerModel.from_vocabulary(
        list(map(str, range(width))), "slots", "features"
    ).transform(weighted_examples)
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (spread**2 * n_texts),
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(1, width, np.zeros(width)),
    ).fit(vectors)
    return model.coefficients.toArray(), model.intercept
