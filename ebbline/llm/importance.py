"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

A document's importance weight is its likelihood ratio under two bag-of-n-grams models, one for the target corpus and
one for the raw corpus. Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement, in proportion to their weights.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.mixing import uniform_draw
from ebbline.llm.ragged import Ragged
from ebbline.llm.selection import KEY, row_hash
from ebbline.llm.words import (
    hash_tokens,
    map_texts,
    ngrams,
    split_terms,
    text_slices,
    clean_text,
)
from ebbline.operators.ranking import with_position
from ebbline.storage.scratch import keeps_only_result, materialize


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-raw log probability ratios for each bucket of hashed unigrams and bigrams."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        raw_docs: DataFrame,
        target_docs: DataFrame,
        num_buckets: int = 1 << 16,
        smoothing: float = 20.0,
    ) -> "ImportanceModel":
        """Fit the model on all n-grams in both corpora. It has `num_buckets` parameters regardless of corpus size.

        `smoothing` is added to each bucket's observed target count and to the count expected from the raw corpus.
        This down-weights rare n-grams and makes all weights equal when the target is empty.
        """
        raw_counts = _bucket_counts(raw_docs, num_buckets)
        target_counts = _bucket_counts(target_docs, num_buckets)
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        return cls(np.log((target_counts + smoothing) / (expected_counts + smoothing)))

    def weigh(self, docs: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return `keep_cols` plus each document's `n_grams` and `log_weight`. Both are 0 for null or empty text."""
        broadcast_ratios = docs.sparkSession.sparkContext.broadcast(self.log_ratios)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            ngram_buckets = _hash_ngrams_to_buckets(texts, len(broadcast_ratios.value))
            log_weights = sum(
                buckets.holding(broadcast_ratios.value[buckets.values]).reduce(np.add)
                for buckets in ngram_buckets
            )
            return [sum(buckets.sizes for buckets in ngram_buckets), log_weights]

        return map_texts(
            docs, keep_cols, score_batch, "n_grams long, log_weight double"
        )


@keeps_only_result
def resample(
    docs: DataFrame, model: ImportanceModel, count: int, seed: int = 0
) -> DataFrame:
    """Return each row's `doc_id`, `n_grams`, `log_weight`, rank (`position`), `kept` (top `count`) and `row_hash`.

    Documents without words rank last. The noise is a hash of the ID, so reruns are deterministic. Duplicate rows tie
    and get consecutive positions. Ranking is distributed, so `count` can cover most of a large corpus.
    Use `selection.semi_join_documents` to retrieve the full documents for the kept rows.
    """
    with_noise = docs.select(
        "doc_id",
        "text",
        row_hash(),
        (-F.log(-F.log(uniform_draw(seed)))).alias("gumbel"),
    )
    scored = materialize(model.weigh(with_noise, [*KEY, "gumbel"]))
    order_by = [
        F.col("n_grams") == 0,
        (F.col("log_weight") + F.col("gumbel")).desc(),
        *KEY,
        "serial",
    ]
    ranked = with_position(
        scored.withColumn("serial", F.monotonically_increasing_id()), [], order_by
    )
    is_selected = (F.col("position") <= count).alias("kept")
    return ranked.select(
        "doc_id", "n_grams", "log_weight", "position", is_selected, "row_hash"
    )


def _hash_ngrams_to_buckets(texts: pa.Array, num_buckets: int) -> list[Ragged]:
    """Return the bucket indices of each text's unigrams and bigrams. Runs of punctuation count as tokens."""
    tokens = hash_tokens(*split_terms(texts, punctuation=True))
    return [
        hashes.holding((hashes.values & 0xFFFFFFFF) * num_buckets >> 32)
        for hashes in (tokens, ngrams(tokens, 2))
    ]


def _bucket_counts(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in text_slices(batches):
            for buckets in _hash_ngrams_to_buckets(batch["text"], num_buckets):
                counts += np.bincount(buckets.values, minlength=num_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "grams": counts[counts > 0]}
        )

    partial_counts = docs.select(clean_text().alias("text")).mapInArrow(
        count_partition, "bucket long, grams long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("grams").alias("grams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["grams"].to_numpy(), num_buckets
    )
