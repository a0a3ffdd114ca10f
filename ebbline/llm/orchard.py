"""Orchard's algorithm for exact nearest neighbor search in a codebook (Orchard, 1991).

If a point is at distance r from an entry, the triangle inequality rules out all entries more than 2r from that entry.
Each entry therefore stores its neighbors sorted by distance. A search scans the current best entry's list, switches
to the list of any closer entry, skips visited entries, and stops once the neighbor distance exceeds 2r.
"""

from typing import NamedTuple

import numpy as np


class NearestNeighbors(NamedTuple):
    """Each point's nearest `entry`, squared `distance` to it, and number of distance computations (`measured`)."""

    entry: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


class OrchardIndex:
    """Sorted neighbor lists for a codebook of integer vectors. Searches are vectorized across query points."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        pairwise_distances = _squared_norms(entries[:, None] - entries)
        np.fill_diagonal(pairwise_distances, np.iinfo(np.int64).max)
        # Each entry sorts last in its own list, with a sentinel distance that terminates the search.
        self._neighbours = np.argsort(pairwise_distances, axis=1, kind="stable").ravel()
        self._between = np.sort(pairwise_distances, axis=1).ravel()

    def nearest(self, points: np.ndarray) -> NearestNeighbors:
        """Find the nearest entry to each point, breaking ties by lowest index."""
        num_entries = len(self._entries)
        best_entry = self._first_guess(points)
        best_distance = _squared_norms(points - self._entries[best_entry])
        visited = np.arange(num_entries) == best_entry[:, None]
        # Track each point's offset into the flattened neighbor lists.
        cursors = best_entry * num_entries
        active = np.arange(len(points))
        while len(
            active := active[
                self._between[cursors[active]] <= 4 * best_distance[active]
            ]
        ):
            candidates = self._neighbours[cursors[active]]
            cursors[active] += 1
            unvisited = ~visited[active, candidates]
            rows = active[unvisited]
            candidates = candidates[unvisited]
            visited[rows, candidates] = True
            distances = _squared_norms(
                points.take(rows, axis=0) - self._entries.take(candidates, axis=0)
            )
            is_better = distances < best_distance[rows] + (
                candidates < best_entry[rows]
            )
            rows = rows[is_better]
            candidates = candidates[is_better]
            best_entry[rows], best_distance[rows], cursors[rows] = (
                candidates,
                distances[is_better],
                candidates * num_entries,
            )
        return NearestNeighbors(best_entry, best_distance, visited.sum(axis=1))

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Return each point's nearest entry along the codebook's highest-variance axis."""
        if not self._entries.size:
            return np.zeros(len(points), np.int64)
        axis = self._entries.var(axis=0).argmax()
        order = np.argsort(self._entries[:, axis], kind="stable")
        sorted_coords = self._entries[order, axis]
        return order[
            np.searchsorted(sorted_coords[:-1] + sorted_coords[1:], 2 * points[:, axis])
        ]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
