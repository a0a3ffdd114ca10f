"""A pivot-permutation index for cosine similarity (Chávez et al., 2008; Amato and Savino, 2008).

Similar vectors rank a set of reference points, the pivots, in a similar order. A vector's signature is its ordered
nearest pivots in each of two sets. Each inverted list is keyed by a pair of pivots, one from each set, and a vector
is added to the lists with the highest combined scores. Two sets of sqrt(L) pivots therefore give L lists, which
keeps lists short as the number of vectors grows.

Pivots are seeded Gaussian points, scored by inner product. The probability of finding a pair therefore depends
only on its cosine, in any dimension, and a large cluster of duplicates cannot bias the pivots.

Embeddings often share a common direction, which would map them all to the same pivots. To avoid this, pivots are
centred on a sample mean. Centring widens the angles between pairs, and the number of lists is tuned to those angles.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

# Keeps pivot ids within 16 bits. Beyond a few billion vectors, lists grow longer instead.
MAX_PIVOTS = 1 << 14
# Centring is skipped when the mean pairwise cosine is below this value.
MIN_SHARED_COSINE = 0.02
# Near the centre, a pair at the threshold can fall below this cosine after centring. Such vectors are called "inner".
_MIN_OBSERVED_COSINE = 0.6
_SCORES_PER_BATCH = 1 << 20
_TRIALS = 2000


@dataclass(frozen=True)
class PivotSettings:
    # Minimum cosine similarity for two vectors to be linked.
    threshold: float = 0.95
    # Target recall for pairs exactly at the threshold. More similar pairs have higher recall.
    recall: float = 0.998
    # Soft cap on lists per vector, exceeded only to reach `min_recall`. If that takes too many, lists grow instead.
    usual_lists: int = 40
    min_recall: float = 0.95
    # Approximate number of distinct vectors sampled for centring and tuning. All vectors are indexed.
    sample_size: int = 2000
    # Number of pivots per set in a vector's signature. Also the minimum number of lists per vector.
    nearest: int = 16
    # Approximate mean length of an inverted list, which determines the number of pivots.
    list_length: int = 96
    seed: int = 0

    def index_for(
        self, num_vectors: int, sample: np.ndarray | None = None
    ) -> "PivotIndex":
        """Build an index sized for `num_vectors`, tuned to the target recall on random pairs at the threshold.

        If `sample` is given, the index is centred and the pairs lie as far from the centre as its outer vectors.
        """
        index = PivotIndex(
            self, 0, 0, 0, _estimate_mean_direction(sample, self.threshold)
        )
        cosines = np.array([self.threshold])
        if index.centre.size and not index.is_inner(sample).all():
            cosines = np.minimum(
                index.seen_cosines(sample[~index.is_inner(sample)]), self.threshold
            )
        pairs = sample_pairs_at_cosine(
            np.resize(cosines, _TRIALS), _TRIALS, self.seed + 1
        )

        def get_pivot_count(lists_per_vector: int) -> int:
            required = math.ceil(
                math.sqrt(num_vectors * lists_per_vector / self.list_length)
            )
            return min(max(required, 4 * self.nearest), MAX_PIVOTS)

        index, max_recall = self._tuned(index, get_pivot_count(self.nearest), pairs)
        if get_pivot_count(index.lists_per_vector) > index.pivots:
            index, max_recall = self._tuned(
                index, get_pivot_count(index.lists_per_vector), pairs
            )
        while max_recall < self.min_recall and index.pivots >= 2 * self.nearest:
            index, max_recall = self._tuned(index, index.pivots // 2, pairs)
        return index

    def _tuned(
        self, index: "PivotIndex", num_pivots: int, pairs: tuple[np.ndarray, ...]
    ) -> tuple["PivotIndex", float]:
        """Return an index with `num_pivots` and the fewest lists needed to find `pairs`, and its achievable recall."""
        trial = replace(index, pivots=num_pivots, lists_per_vector=4 * self.nearest)
        (left_pivots, left_lists), (right_pivots, right_lists) = map(
            replace(trial, centre=np.empty(0)).describe, pairs
        )
        ranks = np.arange(1, left_lists.shape[1] + 1, dtype=np.int16)
        matches = left_lists[:, :, None] == right_lists[:, None, :]
        depth = np.where(matches, np.maximum.outer(ranks, ranks), ranks[-1])
        target_lists, min_lists = np.quantile(
            depth.min(axis=(1, 2)), [self.recall, self.min_recall]
        )
        num_lists = math.ceil(
            max(min(target_lists, self.usual_lists), min_lists, self.nearest)
        )
        min_overlap = (
            (left_pivots[:, :, None] == right_pivots[:, None, :]).sum(axis=(1, 2)).min()
        )
        tuned = replace(
            trial, lists_per_vector=num_lists, min_shared=int(min_overlap) - 1
        )
        return tuned, matches.any(axis=(1, 2)).mean()


@dataclass(frozen=True)
class PivotIndex:
    settings: PivotSettings
    # Number of pivots in each of the two sets.
    pivots: int
    lists_per_vector: int
    # Two vectors in a list are a candidate pair if their signatures share at least this many pivots.
    min_shared: int
    # Subtracted from unit vectors of the same dimension. Vectors of any other dimension are not centred.
    centre: np.ndarray

    def seen_cosines(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's centred cosine with a neighbour at the threshold and equally far from the centre."""
        squared_norms = (self._offsets(vectors) ** 2).sum(axis=1)
        return 1 - (1 - self.settings.threshold) / np.maximum(squared_norms, 1e-12)

    def is_inner(self, vectors: np.ndarray) -> np.ndarray:
        """Flag vectors near the centre. Pairs of these are not found reliably and need an uncentred index."""
        return (self.seen_cosines(vectors) < _MIN_OBSERVED_COSINE) & (
            vectors.shape[1] == len(self.centre)
        )

    def describe(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's signature (its ordered nearest pivots in both sets) and its inverted list ids."""
        shape = (2 * self.pivots, vectors.shape[1])
        pivots = np.random.default_rng(self.settings.seed).standard_normal(
            shape, np.float32
        )
        centred = self._offsets(vectors).astype(np.float32)
        batches = np.array_split(
            centred, math.ceil(len(vectors) * len(pivots) / _SCORES_PER_BATCH)
        )
        results = [
            self._describe((batch @ pivots.T).reshape(len(batch), 2, self.pivots))
            for batch in batches
        ]
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def candidates(
        self, signatures: np.ndarray, lists: np.ndarray, list_id: int
    ) -> np.ndarray:
        """Return a mask of pairs in a list that share enough pivots and, to avoid duplicates, no earlier list."""
        mask = (
            _pairwise_overlap_counts(signatures, np.ones(signatures.shape, bool))
            >= self.min_shared
        )
        np.fill_diagonal(mask, False)
        return (
            mask & (_pairwise_overlap_counts(lists, lists < list_id) == 0)
            if mask.any()
            else mask
        )

    def _offsets(self, vectors: np.ndarray) -> np.ndarray:
        return _normalize_rows(vectors) - (
            self.centre if vectors.shape[1] == len(self.centre) else 0
        )

    def _describe(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k, num_pivots = self.settings.nearest, self.pivots
        top_k = np.argpartition(-scores, k - 1)[..., :k]
        top_k = np.take_along_axis(
            top_k, np.argsort(-np.take_along_axis(scores, top_k, 2)), 2
        )
        top_scores = np.take_along_axis(scores, top_k, 2)
        pair_scores = (top_scores[:, 0, :, None] + top_scores[:, 1, None, :]).reshape(
            len(scores), k**2
        )
        first, second = np.divmod(
            np.argsort(-pair_scores)[:, : self.lists_per_vector], k
        )
        lists = np.take_along_axis(
            top_k[:, 0], first, 1
        ) * num_pivots + np.take_along_axis(top_k[:, 1], second, 1)
        return np.hstack([top_k[:, 0], top_k[:, 1] + num_pivots]).astype(
            np.int16
        ), lists.astype(np.int32)


def sample_pairs_at_cosine(
    cosine: float | np.ndarray, count: int, seed: int, dimensions: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    """Sample pairs of random unit vectors with exactly the given `cosine`, either a scalar or one value per pair."""
    planes, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((count, dimensions, 2))
    )
    cosine = np.reshape(cosine, (-1, 1))
    return planes[..., 0], planes[..., 0] * cosine + planes[..., 1] * np.sqrt(
        1 - cosine**2
    )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row losslessly by a power of two so that its squares stay in range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def pairwise_cosines(vectors: np.ndarray) -> np.ndarray:
    """Return the cosine similarity matrix of the rows, in double precision."""
    vectors = rescale_vectors(vectors)
    products = vectors @ vectors.T
    return products / np.sqrt(np.outer(products.diagonal(), products.diagonal()))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _estimate_mean_direction(sample: np.ndarray | None, threshold: float) -> np.ndarray:
    """Return the mean of the unit vectors after dropping near-duplicates, or an empty array if it is negligible."""
    if sample is None:
        return np.empty(0)
    deduplicated = _normalize_rows(
        sample[~np.tril(pairwise_cosines(sample) >= threshold, -1).any(axis=1)]
    )
    mean = deduplicated.mean(axis=0)
    # The mean of n independent random unit vectors has an expected squared norm of 1 / n.
    return (
        mean
        if mean @ mean - 1 / len(deduplicated) >= MIN_SHARED_COSINE
        else np.empty(0)
    )


def _pairwise_overlap_counts(items: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Count the items shared by each pair of rows, considering only those selected by `mask`."""
    distinct, columns = np.unique(items[mask], return_inverse=True)
    incidence = np.zeros((len(items), len(distinct)), np.float32)
    incidence[np.nonzero(mask)[0], columns] = 1
    incidence = incidence[:, incidence.sum(axis=0) > 1]
    return incidence @ incidence.T
