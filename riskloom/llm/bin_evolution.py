"""Bin packing with a grouping genetic algorithm (Falkenauer 1996), where each gene is a whole bin.

A packing is an array that maps each item to its bin index. Bin indices are contiguous and start at 0.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np

_INJECTED_BINS = 12
_DISSOLVED_BINS = 4
_ORDER_NOISE = 0.02


class GeneticBinPacker:
    """Generates, recombines and ranks packings for a list of item lengths, each between 1 and ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self.lower_bound = self._fewest_bins_possible()

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._lengths).astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio. Ties favour uneven fills, which are easier to improve."""
        fill_ratios = self.loads(packing) / self._capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() + 1 <= self.lower_bound

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing and, unless that is optimal, best fit on perturbed orders."""
        unassigned = np.full(len(self._lengths), -1)
        population = [self._best_fit(unassigned, 0.0)]
        while len(population) < population_size and not self.is_optimal(population[0]):
            population.append(self._best_fit(unassigned, _ORDER_NOISE))
        return population

    def evolve(
        self, population: Iterable[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve and return the top ``population_size`` packings, best first. Parents compete with their offspring."""
        packings_by_cost = self._survivors(
            {self.cost(packing): packing for packing in population}, population_size
        )
        for _ in range(generations):
            parents = list(packings_by_cost.values())
            if self.is_optimal(parents[0]):
                break
            for first_idx, second_idx, donor_idx in self._random.integers(
                len(parents), size=(population_size, 3)
            ):
                child = self.cross(
                    parents[min(first_idx, second_idx)], parents[donor_idx]
                )
                packings_by_cost[self.cost(child)] = child
            packings_by_cost = self._survivors(packings_by_cost, population_size)
        return list(packings_by_cost.values())

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, remove overlapping receiver bins and repack displaced items.

        Donor bins are eligible if they contain an item that the receiver places in a less full bin. As a
        mutation, a few random receiver bins are also removed, with emptier bins more likely to be chosen.
        """
        donor_loads = self.loads(donor)
        receiver_loads = self.loads(receiver)
        is_well_filled = donor_loads[donor] >= np.median(donor_loads)
        candidate_bins = np.unique(
            donor[is_well_filled & (donor_loads[donor] > receiver_loads[receiver])]
        )
        is_injected = np.isin(
            donor,
            self._random.permutation(candidate_bins)[
                : self._random.integers(_INJECTED_BINS + 1)
            ],
        )

        is_removed = np.zeros(len(receiver_loads), bool)
        is_removed[receiver[is_injected]] = True
        removal_priority = (
            self._capacity + 1 - receiver_loads
        ) / self._random.exponential(size=len(receiver_loads))
        is_removed[np.argsort(-removal_priority)[:_DISSOLVED_BINS]] = True
        child = np.where(
            is_injected,
            len(receiver_loads) + donor,
            np.where(is_removed[receiver], -1, receiver),
        )
        return self._best_fit(child, self._random.choice([0.0, 10 * _ORDER_NOISE]))

    def _best_fit(self, partial_packing: np.ndarray, noise: float) -> np.ndarray:
        """Pack unassigned items (bin -1) using best-fit decreasing, with the sort order perturbed by ``noise``."""
        is_assigned = partial_packing >= 0
        items = np.flatnonzero(partial_packing < 0)
        items = items[
            np.argsort(
                -self._lengths[items] * self._random.lognormal(0, noise, len(items)),
                kind="stable",
            )
        ]
        loads = np.bincount(
            partial_packing[is_assigned], self._lengths[is_assigned]
        ).astype(np.int64)
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self._capacity))
        # Encode each open bin as remaining capacity * stride + bin index, so binary search finds the tightest fit.
        next_bin = len(loads)
        stride = len(loads) + len(items)
        open_bin_keys = np.sort(
            (self._capacity - loads[open_bin_ids]) * stride + open_bin_ids
        ).tolist()
        assignments = []
        for scaled_length in (self._lengths[items] * stride).tolist():
            idx = bisect_left(open_bin_keys, scaled_length)
            if idx < len(open_bin_keys):
                bin_key = open_bin_keys.pop(idx) - scaled_length
            else:
                bin_key = self._capacity * stride + next_bin - scaled_length
                next_bin = next_bin + 1
            assignments.append(bin_key % stride)
            if bin_key >= stride:
                insort(open_bin_keys, bin_key)
        packing = partial_packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _fewest_bins_possible(self) -> int:
        """Return the Martello-Toth L2 lower bound: items of length >= ``k`` cannot share a bin with one > ``capacity - k``."""
        lengths = np.sort(self._lengths)
        thresholds = np.arange(self._capacity // 2 + 1)
        prefix_sums = np.concatenate([[0], np.cumsum(lengths)])
        start = np.searchsorted(lengths, thresholds)
        end = np.searchsorted(lengths, self._capacity - thresholds, "right")
        volume_bounds = (
            len(lengths)
            - end
            - (prefix_sums[start] - prefix_sums[end]) // self._capacity
        )
        return int(max(volume_bounds.max(), np.sum(2 * lengths > self._capacity)))

    @staticmethod
    def _survivors(
        packings_by_cost: dict[float, np.ndarray], population_size: int
    ) -> dict[float, np.ndarray]:
        return {
            cost: packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        }
