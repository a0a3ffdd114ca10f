"""Brute-force reference implementations of the corpus operators, written directly from their definitions."""

import hashlib
import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words covered by repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _passes_luhn(digits: str) -> bool:
    doubled = [
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text: str | None, shingle_size: int) -> frozenset:
    tokens = words((text or "").translate(_LOWER))
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    return frozenset(" ".join(tokens[start : start + shingle_size]) for start in starts)


def smallest_reachable(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in node_ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def duplicate_groups(
    texts: Mapping[int, str | None], shingle_size: int, threshold_pct: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the minimum ID in its component, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_similar(left: frozenset, right: frozenset) -> bool:
        sizes_compatible = (
            0
            < threshold_pct * max(len(left), len(right))
            <= 100 * min(len(left), len(right))
        )
        return sizes_compatible and (100 + threshold_pct) * len(
            left & right
        ) >= threshold_pct * (len(left) + len(right))

    roots = smallest_reachable(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    }


def vector_groups(
    vectors: np.ndarray, threshold: float = 0.95
) -> dict[int, tuple[int, int]]:
    """Return each row's degree and the minimum row index in its component, using all-pairs cosine similarity."""
    normalized = vectors.astype(np.float64)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= threshold) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = smallest_reachable(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return {
        row: (int(degree), roots[row])
        for row, degree in enumerate(adjacency.sum(axis=1))
    }


def redistribute_targets(sizes: Mapping, weights: Mapping, max_rate: float = 3) -> dict:
    """Allocate the total size by weight, redistributing any excess until no source exceeds its cap."""
    targets, remaining = {}, dict(weights)
    while remaining:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining.values()
        )
        capped = [
            source
            for source, weight in remaining.items()
            if size_per_weight * weight > max_rate * sizes[source]
        ]
        for source in capped or list(remaining):
            targets[source] = min(
                size_per_weight * remaining.pop(source), max_rate * sizes[source]
            )
    return targets


def validate_and_count_sequences(
    placements: Iterable[tuple[int, int, int]], capacity: int
) -> int:
    """Count the sequences in (sequence, offset, length) placements, asserting each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence] and offset + length <= capacity
        end_offsets[sequence] += length
    return len(end_offsets)


def ordered_turns(rows: Iterable[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into an ordered list of (role, text) per conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
        if conv_id is not None
    }


def trie_nodes(conversations: Mapping[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build the trie report rows by enumerating the conversations that share each prefix."""
    ids_by_prefix = defaultdict(list)
    child_counts = Counter()
    leaf_counts = Counter()
    words_saved = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for prefix, conv_ids in sorted(
        ids_by_prefix.items(), key=lambda node: -len(node[0])
    ):
        leaf_counts[prefix] += not child_counts[prefix]
        if prefix:
            words_saved[prefix] += (len(conv_ids) - 1) * len(words(prefix[-1][1]))
            child_counts[prefix[:-1]] += 1
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            words_saved[prefix[:-1]] += words_saved[prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        node_key = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        totals = (
            len(conv_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            words_saved[prefix],
        )
        nodes.append(
            (*node_key, *totals, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
    return sorted(nodes, key=lambda node: node[:2])


def product_quantize(
    vectors: list[list[float]], parts: int = 8, n_centroids: int = 16, n_iter: int = 6
) -> tuple[list, list]:
    """Return the codebooks and each vector's code and quantization error, using exhaustive centroid search.

    Centroids are initialised from the first `n_centroids` vectors.
    """

    def find_nearest_centroid(
        point: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), i)
            for i, centroid in enumerate(codebook)
        )

    sub_dim = len(vectors[0]) // parts
    codebooks = []
    assignments = []
    for part in range(parts):
        points = [
            [
                math.floor(4096 * x)
                for x in vector[part * sub_dim : (part + 1) * sub_dim]
            ]
            for vector in vectors
        ]
        codebook = points[:n_centroids]
        for _ in range(n_iter):
            clusters = defaultdict(list)
            for point in points:
                clusters[find_nearest_centroid(point, codebook)[1]].append(point)
            for i, cluster in clusters.items():
                codebook[i] = [sum(column) // len(cluster) for column in zip(*cluster)]
        codebooks.append(codebook)
        assignments.append([find_nearest_centroid(point, codebook) for point in points])
    return codebooks, [
        (bytes(i for _, i in row), sum(error for error, _ in row))
        for row in zip(*assignments)
    ]


def term_disclosure_scores(docs: list[tuple]) -> dict[str, float]:
    """Return each term's maximum disclosure score, if at least 0.95, over all co-occurring entity-term pairs.

    Each document is (groups, family, terms, entities), where `entities` maps each entity to its nearby terms.
    """
    doc_freq = Counter(term for *_, terms, _ in docs for term in terms)
    group_sizes = list(map(Counter, zip(*(doc[0] for doc in docs))))
    docs_by_entity = defaultdict(list)
    scores = defaultdict(float)
    for doc in docs:
        for entity in doc[3]:
            docs_by_entity[entity].append(doc)
    for entity, entity_docs in docs_by_entity.items():
        counts = zip(
            map(Counter, zip(*(doc[0] for doc in entity_docs))),
            group_sizes,
            strict=True,
        )
        baseline = max(
            sum(n**2 / (sizes[group] + 1) for group, n in mentions.items())
            for mentions, sizes in counts
        ) / len(entity_docs)
        entity_support = len({family for _, family, *_ in entity_docs})
        for term in {term for *_, terms, _ in entity_docs for term in terms}:
            pair_docs = [doc for doc in entity_docs if term in doc[2]]
            support = len({family for _, family, *_ in pair_docs})
            confidence = support / (support + doc_freq[term] - len(pair_docs))
            is_exclusive = (
                confidence == 1
                and 4 * len(pair_docs) >= len(entity_docs)
                and any(term in doc[3][entity] for doc in entity_docs)
            )
            if (
                is_exclusive or support >= max(3, entity_support / 4)
            ) and confidence >= 2 * baseline:
                scores[term] = max(
                    scores[term],
                    1
                    - math.log(confidence) / math.log(entity_support / (len(docs) + 1)),
                )
    return {term: score for term, score in scores.items() if score >= 0.95}


def quality_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's transformed quality statistics and their sampling variances."""
    n_words, n_chars, n_symbols, repeated_lines, repeated_words = text_counts(text)
    tokens = words(text)
    n_lines = sum(bool(words(line)) for line in text.split("\n"))
    category_counts = Counter(map(unicodedata.category, "".join(tokens)))
    n_nonletters = sum(
        count for category, count in category_counts.items() if category[0] not in "LM"
    )
    adjacent_repeats = sum(
        token == next_token for token, next_token in zip(tokens, tokens[1:])
    )
    counts = (
        n_symbols,
        category_counts["Lu"],
        n_nonletters,
        repeated_lines,
        repeated_words,
        adjacent_repeats,
    )
    ratios = np.divide(counts, [n_chars, n_chars, n_chars, n_lines, n_words, n_words])
    trials = np.array([n_words] * 4 + [n_lines, n_words / 8, n_words])
    return (
        np.append(np.log(n_chars / n_words), np.arcsin(np.sqrt(ratios))),
        0.25 / trials,
    )


def robust_distances(
    x: np.ndarray, variances: np.ndarray, groups: list[tuple]
) -> np.ndarray:
    """Return each 7-dimensional point's squared Mahalanobis distance from its group's hierarchical robust estimate."""
    # Consistency factors for the inner 50% and 97.5%, and the 97.5% chi-squared quantile (7 degrees of freedom).
    raw_factor = 1.694174129
    reweighted_factor = 1.044585608
    cutoff = 16.012764275
    noise = np.sqrt(variances.mean(axis=0)).round(6)

    def compute_moments(points, weights, scale=1.0):
        if not weights.any():
            return 0, 0, 0
        covariance = np.cov(points.T, aweights=weights, bias=True)
        return (
            weights.sum(),
            np.average(points, axis=0, weights=weights),
            scale * covariance,
        )

    def squared_mahalanobis(points, estimate, noise_var=noise**2):
        offsets = points - estimate[1]
        return (
            offsets @ np.linalg.inv(estimate[2] + np.diag(noise_var)) * offsets
        ).sum(axis=-1)

    def fit_min_cov_det(points):
        median_estimate = (
            0,
            np.median(np.rint(points / (noise / 10)), axis=0) * (noise / 10),
            0,
        )
        candidates = []
        for estimate in (
            compute_moments(points, np.ones(len(points))),
            median_estimate,
        ):
            prev_log_det, log_det = np.inf, 1e9
            while log_det < prev_log_det - 0.01:
                bins = np.floor(
                    100 * np.log(squared_mahalanobis(points, estimate) + 1e-3)
                )
                n_closer = (bins < bins[:, None]).sum(axis=1)
                n_tied = (bins == bins[:, None]).sum(axis=1)
                weights = np.clip(
                    (math.ceil(len(points) / 2) - n_closer) / n_tied, 0, 1
                )
                estimate = compute_moments(points, weights)
                prev_log_det = log_det
                log_det = np.linalg.slogdet(estimate[2] + np.diag(noise**2))[1]
                candidates.append((log_det, len(candidates), weights))
        return compute_moments(points, min(candidates)[2], raw_factor)

    def shrink_to_parent(estimate, parent):
        if parent is None:
            return estimate
        count = estimate[0]
        offset = estimate[1] - parent[1]
        scatter = (
            count * estimate[2]
            + 100 * parent[2]
            + 2 * count / (count + 2) * np.outer(offset, offset)
        )
        return count, parent[1] + count / (count + 2) * offset, scatter / (count + 100)

    raw, reweighted = {}, {}
    for group_key in sorted(
        {group[:level] for group in groups for level in range(len(group) + 1)}, key=len
    ):
        points = x[[group[: len(group_key)] == group_key for group in groups]]
        parent_raw = raw.get(group_key[:-1])
        parent_reweighted = reweighted.get(group_key[:-1])
        raw[group_key] = shrink_to_parent(fit_min_cov_det(points), parent_raw)
        reweighted[group_key] = shrink_to_parent(
            compute_moments(
                points,
                1.0 * (squared_mahalanobis(points, raw[group_key]) <= cutoff),
                reweighted_factor,
            ),
            parent_reweighted,
        )
    samples = zip(x, groups, np.maximum(variances, noise**2), strict=True)
    return np.array(
        [
            squared_mahalanobis(point, reweighted[group], noise_var)
            for point, group, noise_var in samples
        ]
    )
