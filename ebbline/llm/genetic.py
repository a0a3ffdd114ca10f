"""Operators for one island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin index. Genes are whole bins rather than individual items.
"""

from bisect import bisect_left, insort

import numpy as np

# Unassigned items are placed largest first, after perturbing their sizes by one of these noise levels, chosen at random.
# Without noise, reinsertion would mostly reproduce the previous packing.
ORDER_NOISE = (0.0, 0.03, 0.3, 1.0)
# Maximum bins injected per crossover, and maximum bins of each kind (emptiest, random) removed per mutation.
INJECTED_BINS = 12
DISSOLVED_BINS = 4


class Island:
    """Evolves packings of the given item sizes into bins of equal capacity."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        # Lower bound on the bin count: ceil(total size / capacity), or the number of items larger than half a bin.
        self.fewest_bins = int(
            max(-(-self.sizes.sum() // capacity), (2 * self.sizes > capacity).sum())
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus randomized variants unless it is already optimal."""
        unassigned = np.full(len(self.sizes), -1, np.int32)
        best_fit = self._completed(unassigned)
        num_variants = 0 if self.is_optimal(best_fit) else population_size - 1
        return [
            best_fit,
            *(
                self._completed(unassigned, noise)
                for noise in self.random.choice(ORDER_NOISE[1:], num_variants)
            ),
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, max_offspring: int
    ) -> list[np.ndarray]:
        """Evolve the population and return it best first. Each child replaces the worst packing if it is better."""
        population = dict(
            sorted({self.cost(packing): packing for packing in packings}.items())[
                :population_size
            ]
        )
        for _ in range(max_offspring):
            if self.is_optimal(population[min(population)]):
                break
            costs = sorted(population)
            donor, receiver = (
                population[costs[rank]]
                for rank in self.random.integers(len(costs), size=(2, 2)).min(1)
            )
            child = self._completed(
                self.mutate(self.cross(donor, receiver)),
                self.random.choice(ORDER_NOISE),
            )
            population[self.cost(child)] = child
            if len(population) > population_size:
                del population[max(population)]
        return [population[cost] for cost in sorted(population)]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favors fewer bins, then uneven loads, since nearly empty bins are easier to eliminate."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        return bool(packing.max() < self.fewest_bins)

    def cross(self, donor: np.ndarray, receiver: np.ndarray) -> np.ndarray:
        """Inject some of the donor's fuller bins. Items left in overlapping receiver bins become unassigned (-1)."""
        loads = self._loads(donor)
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.isin(
            donor,
            self.random.choice(
                well_filled_bins, self.random.integers(1, INJECTED_BINS + 1)
            ),
        )
        child = np.where(np.isin(receiver, receiver[is_injected]), -1, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the emptiest bins and a few random ones so that their items can be repacked."""
        loads = self._loads(packing)
        used_bins = np.flatnonzero(loads)
        num_emptiest, num_random = self.random.integers(DISSOLVED_BINS + 1, size=2)
        removed_bins = [
            *used_bins[np.argsort(loads[used_bins], kind="stable")[:num_emptiest]],
            *self.random.choice(used_bins, num_random),
        ]
        return np.where(np.isin(packing, removed_bins), -1, packing)

    def _completed(self, partial_packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Place the unassigned items using best-fit decreasing, then renumber the bins."""
        unassigned = np.flatnonzero(partial_packing < 0)
        noisy_sizes = self.sizes[unassigned] * self.random.lognormal(
            0, noise, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-noisy_sizes, kind="stable")]
        loads = self._loads(partial_packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        free_slots = sorted(
            zip(
                (self.capacity - loads[open_bins]).tolist(),
                open_bins.tolist(),
                strict=True,
            )
        )
        assignments, next_bin_id = [], len(loads)
        for size in self.sizes[unassigned].tolist():
            if (best_fit_idx := bisect_left(free_slots, (size,))) < len(free_slots):
                free_space, bin_id = free_slots.pop(best_fit_idx)
            else:
                free_space = self.capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            if free_space > size:
                insort(free_slots, (free_space - size, bin_id))
            assignments.append(bin_id)
        packing = partial_packing.copy()
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)
