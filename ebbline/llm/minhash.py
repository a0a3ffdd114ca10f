"""MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Standard banding computes k minhashes for each of L hash tables. Tensoring uses two collections of sqrt(L) half keys
with k / 2 minhashes each, and every (left, right) pair of half keys forms the key of one table. This needs only
k * sqrt(L) minhashes. Two sets collide in some table if and only if they match on both a left and a right half key.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ebbline.functions.numeric import to_exact_fraction
from ebbline.llm.components import merge_labels
from ebbline.llm.ragged import Ragged
from ebbline.llm.words import combine_hashes, hash_tokens, ngrams, split_words


@dataclass(frozen=True)
class MinHash:
    shingle_words: int = 5
    # Minimum Jaccard similarity for two sets to be linked.
    threshold: float = 0.8
    minhashes_per_half: int = 3
    # False negative rate for two sets exactly at the threshold. It drops sharply as similarity increases.
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def halves(self) -> int:
        """The number of half keys in each collection. Its square is the number of hash tables."""
        mismatch_prob = 1 - self.threshold**self.minhashes_per_half
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing."""
        word_hashes = hash_tokens(*split_words(pc.ascii_lower(texts)))
        return ngrams(word_hashes, self.shingle_words, whole_if_short=True).distinct()

    def half_keys(self, shingle_sets: Ragged) -> np.ndarray:
        """Return one row of half keys per set, left then right. Multiplying by an odd number permutes the hashes."""
        shape = (2 * self.halves, self.minhashes_per_half)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 63, size=shape, dtype=np.uint64
            )
            * 2
            + 1
        )
        hashes = shingle_sets.values.view(np.uint64)
        minhashes = [
            [
                shingle_sets.holding(hashes * multiplier).reduce(np.minimum)
                for multiplier in half
            ]
            for half in multipliers
        ]
        positions = np.arange(1, len(multipliers) + 1)
        return combine_hashes(
            [positions, *np.array(minhashes).view(np.int64).transpose(1, 2, 0)]
        )

    def link(
        self, shingle_sets: Ragged, half_keys: np.ndarray, labels: np.ndarray
    ) -> None:
        """Merge `labels` in place for sets that collide in a table and whose exact similarity meets the threshold.

        Pairs that already share a label are skipped, so a cluster of near duplicates takes roughly linear time.
        Pairs with too many unique shingles to reach the threshold are also pruned.
        """
        numerator, denominator = to_exact_fraction(self.threshold).as_integer_ratio()
        _, shingle_ids, doc_freqs = np.unique(
            shingle_sets.values, return_inverse=True, return_counts=True
        )
        shared_shingles = shingle_sets.holding(shingle_ids).where(
            doc_freqs[shingle_ids] > 1
        )
        sizes = shingle_sets.sizes
        max_overlaps = shared_shingles.sizes
        keys_by_side = half_keys.reshape(len(shingle_sets), 2, -1)
        in_current_set = np.zeros(len(doc_freqs), bool)

        def filter_by_jaccard(
            overlaps: np.ndarray, row: int, candidates: np.ndarray
        ) -> np.ndarray:
            return candidates[
                denominator * overlaps
                >= numerator * (sizes[row] + sizes[candidates] - overlaps)
            ]

        for row in range(len(shingle_sets) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            candidates = filter_by_jaccard(
                np.minimum(max_overlaps[row], max_overlaps[candidates]), row, candidates
            )
            candidates = candidates[
                (keys_by_side[candidates] == keys_by_side[row]).any(axis=2).all(axis=1)
            ]
            if len(candidates):
                in_current_set[shared_shingles[row]] = True
                candidate_sets = shared_shingles.take(candidates)
                merge_labels(
                    labels,
                    row,
                    filter_by_jaccard(
                        candidate_sets.holding(
                            in_current_set[candidate_sets.values]
                        ).reduce(np.add),
                        row,
                        candidates,
                    ),
                )
                in_current_set[shared_shingles[row]] = False


def set_digests(shingle_sets: Ragged) -> pa.Array:
    """Return a 128-bit digest of each sorted set."""
    return pa.array(
        [
            xxhash.xxh3_128_digest(shingle_sets[row].tobytes())
            for row in range(len(shingle_sets))
        ],
        pa.binary(),
    )
