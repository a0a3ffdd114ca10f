"""Text feature extraction and selection of features that occur almost exclusively in toxic texts."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.ragged import Ragged
from ebbline.llm.selection import null_safe_hash, prefilter_by_keys
from ebbline.llm.words import families, hash_strings, split_terms, text_slices
from ebbline.operators.joins import join_lookup, union_by_name
from ebbline.storage.scratch import materialize, scratch_scope

# Prefix lengths for stemming. Prefixes of longer terms are separate features, shared by inflected and compound forms.
STEM_LENGTHS = (5, 7)

# The model contains every toxic feature and is sent to every task, so a corpus that exceeds this limit is rejected.
MAX_FEATURES = 1_000_000

# A task flushes its buffered counts once they exceed this many rows.
_MAX_BUFFERED_COUNTS = 1 << 20


@dataclass(frozen=True)
class Features:
    """A batch of texts and their features: term hashes and stem hashes."""

    texts: pa.Array
    # Each text's terms in order, as row indices into `of_term`. Each row there has a term hash, then its stem hashes.
    terms: Ragged
    of_term: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        terms, vocabulary = split_terms(texts)
        lengths = pc.utf8_length(vocabulary).to_numpy()
        columns = [hash_strings(vocabulary)]
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
            columns.append(~hash_strings(stems.dictionary)[stems.indices.to_numpy()])
        mask = lengths[:, None] > [-1, *STEM_LENGTHS]
        return cls(
            texts,
            terms,
            Ragged.of_sizes(np.column_stack(columns)[mask], mask.sum(axis=1)),
        )

    @property
    def term_hashes(self) -> np.ndarray:
        return self.of_term.values[self.of_term.offsets[:-1]]

    @property
    def families(self) -> np.ndarray:
        return families(self.terms.holding(self.term_hashes[self.terms.values]))

    def matching(self, vocabulary: np.ndarray) -> tuple[Ragged, Ragged]:
        """Return each text's distinct terms with features in `vocabulary`, and each term's vocabulary indices."""
        indices = (
            pc.index_in(self.of_term.values, pa.array(vocabulary, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        matches = self.of_term.holding(indices).where(indices >= 0)
        return (
            self.terms.where((matches.sizes > 0)[self.terms.values]).distinct(),
            matches,
        )

    def among(self, vocabulary: np.ndarray) -> Ragged:
        """Return each text's features as vocabulary indices, repeated for each distinct term that has them."""
        terms, feature_indices = self.matching(vocabulary)
        return terms.expand(feature_indices)


@dataclass(frozen=True)
class FeatureThresholds:
    """Thresholds a feature must meet to be selected as toxic."""

    # Minimum independent toxic texts with the feature. Exact and near duplicates count once; stems count once per term.
    min_support: float = 2.5
    # Minimum toxic fraction of the independent texts that contain the feature.
    min_precision: float = 0.75


# Returns the toxicity probability of each row in a batch.
ToxicityScorer = Callable[[pa.RecordBatch, Features], np.ndarray]


def assign_duplicate_groups(docs: DataFrame, toxicity: ToxicityScorer) -> DataFrame:
    """Return each row's hash over all columns (`key`), duplicate group (`family`) and toxicity score (`toxic`)."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features = Features.of(batch["text"])
            scores = toxicity(batch, features).astype(np.float64)
            yield pa.record_batch(
                [batch["key"], features.families, scores],
                names=["key", "family", "toxic"],
            )

    return materialize(
        _with_row_key(docs).mapInArrow(
            score_batches, "key long, family long, toxic double"
        )
    )


def count_independent_texts(members: DataFrame) -> tuple[int, float]:
    """Return the number of independent texts in the output of `assign_duplicate_groups`, and their toxic fraction."""
    groups_df = (
        _with_predicted_class(members)
        .groupBy("family", "side")
        .agg(F.avg("toxic").alias("toxic"))
    )
    return tuple(groups_df.selectExpr("count(*)", "coalesce(avg(toxic), 0)").first())


@scratch_scope()
def toxic_features(
    docs: DataFrame,
    toxicity: ToxicityScorer,
    rows: int,
    toxic_share: float,
    evidence: FeatureThresholds = FeatureThresholds(),
    members: DataFrame | None = None,
) -> np.ndarray:
    """Return all toxic features found in the `text` column, sorted by descending support.

    Within a group of exact and near duplicates, the toxic rows have a total weight of one, as do the non-toxic rows.
    Pass the output of `assign_duplicate_groups` for `docs` as `members`, if available, to save a scan.
    As the number of independent `rows` grows, more rare words appear in toxic texts by chance. To correct for this,
    the likelihood ratio of a feature's counts under its own precision versus the base rate `toxic_share` must also
    be at least `rows`.
    Features are counted before being collected and never truncated: exceeding `MAX_FEATURES` raises a ValueError.
    """

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in text_slices(batches):
            features = Features.of(batch["text"])
            buffer.append(
                _count_slice(
                    features, toxicity(batch, features), 1 / batch["copies"].to_numpy()
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from _merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    weighted_df = _with_duplicate_counts(
        docs, assign_duplicate_groups(docs, toxicity) if members is None else members
    )
    counts = weighted_df.mapInArrow(
        count_features, "feature long, texts double, toxic double"
    ).groupBy("feature")
    totals_df = counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    stats_df = totals_df.selectExpr(
        "feature", "round(toxic, 6) as support", "round(texts - toxic, 6) as harmless"
    )
    base_rate = min(max(toxic_share, 0.01), 0.5)
    precision = F.expr("try_divide(support, support + harmless)")
    non_toxic_llr = F.coalesce(
        F.col("harmless") * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    is_significant = F.col("support") * F.log(
        precision / base_rate
    ) + non_toxic_llr >= math.log(max(rows, 1))
    meets_thresholds = (F.col("support") >= evidence.min_support) & (
        precision >= evidence.min_precision
    )
    selected_df = materialize(
        stats_df.where(meets_thresholds & is_significant).select("feature", "support")
    )
    if (size := selected_df.count()) > MAX_FEATURES:
        raise ValueError(
            f"{size} features are toxic, and a model holds {MAX_FEATURES}; ask for more `Evidence`"
        )
    return (
        selected_df.toArrow()
        .sort_by([("support", "descending"), ("feature", "ascending")])["feature"]
        .to_numpy()
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("key", null_safe_hash(*docs.columns))


def _with_predicted_class(members: DataFrame) -> DataFrame:
    return members.withColumn("side", F.col("toxic") > 0.5)


def _with_duplicate_counts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Add `copies`, the row count per duplicate group and predicted class. Unique rows are not shuffled."""
    labeled_df = _with_predicted_class(members)
    group_keys = ["family", "side"]
    group_sizes_df = materialize(
        labeled_df.groupBy(*group_keys)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates_df = materialize(
        join_lookup(labeled_df, group_sizes_df, group_keys)
        .select("key", "copies")
        .distinct()
    )
    candidates_df, unique_df = prefilter_by_keys(
        _with_row_key(docs), duplicates_df, "key"
    )
    return union_by_name(
        unique_df, join_lookup(candidates_df, duplicates_df, ["key"], "left")
    ).fillna(1, ["copies"])


def _count_slice(
    features: Features, toxicity: np.ndarray, weights: np.ndarray
) -> pa.Table:
    """Compute the weighted total and toxic document frequencies of each term, also adding them to its stems."""
    terms = features.terms.distinct()
    term_counts = {
        name: np.bincount(
            terms.values, np.repeat(values, terms.sizes), len(features.of_term)
        ).astype(np.float64)
        for name, values in (("texts", weights), ("toxic", weights * toxicity))
    }
    feature_counts = {
        name: np.repeat(values, features.of_term.sizes)
        for name, values in term_counts.items()
    }
    return _merge_counts(
        [pa.table({"feature": features.of_term.values, **feature_counts})]
    )


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    counts = pa.concat_tables(tables)
    encoded = counts["feature"].combine_chunks().dictionary_encode()
    columns = {"feature": encoded.dictionary}
    for name in ("texts", "toxic"):
        columns[name] = np.zeros(len(encoded.dictionary))
        np.add.at(columns[name], encoded.indices.to_numpy(), counts[name].to_numpy())
    return pa.table(columns)
