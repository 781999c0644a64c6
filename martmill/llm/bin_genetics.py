"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A genome maps each item to a bin, with bins numbered consecutively from 0. Genes are whole bins: a
well-packed bin is worth inheriting intact, whereas an individual item's bin number is arbitrary.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNASSIGNED = -1
_BIN_BITS = 32
_MAX_INJECTED_BINS = 24
_NUM_ELIMINATED_BINS = 4
_MUTATION_RATE = 0.5
_ORDER_NOISE = 0.15


class Island:
    """Evolves a population of packings for items with `lengths` between 1 and `capacity`."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self.lengths, self.capacity = lengths, capacity
        self.fewest_possible = max(
            -(-lengths.sum() // capacity), (2 * lengths > capacity).sum()
        )
        self._random = np.random.default_rng(seed)

    def evolve(
        self, genomes: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the population, sorted best first.

        The population is first filled to `population_size` with best-fit packings. Each generation
        then adds one child and evicts the worst member. If a genome reaches the lower bound on the
        bin count, evolution stops early and only that genome is returned.
        """
        population = {self.cost(genome): genome for genome in genomes}
        num_init_steps = max(population_size - len(genomes), 0)
        for step in range(num_init_steps + generations):
            if population and min(population)[0] == self.fewest_possible:
                break
            if step < num_init_steps:
                child = self.founder(_ORDER_NOISE if population else 0.0)
            else:
                child = self.cross(self._pick(population), self._pick(population))
                if self._random.random() < _MUTATION_RATE:
                    child = self.mutate(child)
            population[self.cost(child)] = child
            while len(population) > population_size:
                del population[max(population)]
        ranked = [population[cost] for cost in sorted(population)]
        return ranked[:1] if min(population)[0] == self.fewest_possible else ranked

    def cost(self, genome: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared bin loads. Lower is better.

        Ties on bin count favor uneven loads, which make the emptiest bin easier to eliminate.
        """
        loads = self._fills(genome)
        return len(loads), -int(loads @ loads)

    def founder(self, noise: float) -> np.ndarray:
        """Create an initial genome by best-fit decreasing, with `noise` perturbing the order."""
        return self._best_fit(np.full(len(self.lengths), _UNASSIGNED, np.int32), noise)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's well-filled bins into the receiver.

        Receiver bins that contain an injected item are removed, and their remaining items are
        reinserted.
        """
        loads = self._fills(donor)
        candidate_bins = self._random.permutation(
            np.flatnonzero(loads >= np.median(loads))
        )
        is_injected = np.isin(
            donor, candidate_bins[: self._random.integers(_MAX_INJECTED_BINS) + 1]
        )
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self._best_fit(child, noise=0.0)

    def mutate(self, genome: np.ndarray) -> np.ndarray:
        """Repack the emptiest bin and a few random bins, favoring those with more free space."""
        free_space = self.capacity - self._fills(genome)
        sampling_keys = self._random.exponential(size=len(free_space)) / np.sqrt(
            free_space + 1
        )
        is_evicted = np.isin(
            genome,
            [free_space.argmax(), *np.argsort(sampling_keys)[:_NUM_ELIMINATED_BINS]],
        )
        return self._best_fit(np.where(is_evicted, _UNASSIGNED, genome), _ORDER_NOISE)

    def _pick(self, population: dict[tuple[int, int], np.ndarray]) -> np.ndarray:
        """Select a parent by binary tournament."""
        return population[
            sorted(population)[self._random.integers(len(population), size=2).min()]
        ]

    def _fills(self, genome: np.ndarray) -> np.ndarray:
        return np.bincount(genome - _UNASSIGNED, self.lengths)[1:].astype(np.int64)

    def _best_fit(self, genome: np.ndarray, noise: float) -> np.ndarray:
        """Place each unassigned item in the fullest bin it fits, opening a new bin if needed."""
        items = np.flatnonzero(genome == _UNASSIGNED)
        noisy_lengths = self.lengths[items] * self._random.lognormal(
            sigma=noise, size=len(items)
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]

        loads = self._fills(genome)
        partial_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bin_keys = sorted(
            ((self.capacity - loads[partial_bins]) << _BIN_BITS | partial_bins).tolist()
        )
        assignments, next_bin = [], len(loads)
        for item_key in (self.lengths[items].astype(np.int64) << _BIN_BITS).tolist():
            best_index = bisect_left(open_bin_keys, item_key)
            if best_index == len(open_bin_keys):
                open_bin_keys.append(self.capacity << _BIN_BITS | next_bin)
                next_bin += 1
            updated_key = open_bin_keys.pop(best_index) - item_key
            assignments.append(updated_key % (1 << _BIN_BITS))
            if updated_key >> _BIN_BITS:
                insort(open_bin_keys, updated_key)
        genome[items] = assignments
        return (np.cumsum(np.bincount(genome) > 0, dtype=np.int32) - 1)[genome]
