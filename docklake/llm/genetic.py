"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to a bin id, with ids contiguous from 0. Each gene is a whole bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_BIN_BITS = 32
# Maximum number of underfilled bins that crossover tries to repair, and number of bins that a mutation unpacks.
_REPAIR_BINS = 8
_UNPACKED_BINS = 12


class Island:
    """Evolves packings of items with the given lengths. Deterministic for a given ``seed`` and input."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._chance = np.random.default_rng(list(seed))
        self._fewest_possible = max(
            -(-self._lengths.sum() // capacity),
            np.count_nonzero(2 * lengths > capacity),
        )

    def found(self, size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus variants with increasingly noisy item order."""
        return [
            self._best_fit(np.full(len(self._lengths), -1), disorder=0.01 * i)
            for i in range(size)
        ]

    def evolve(
        self, population: Sequence[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Return the evolved population, best first. Each generation's child replaces the worst member unless it is worse."""
        ranked = sorted(
            ((self.cost(bins), bins) for bins in population),
            key=lambda x: (x[0], x[1].tobytes()),
        )[:size]
        for _ in range(generations):
            if ranked[0][0][0] == self._fewest_possible:
                break
            recipient_idx = self._chance.integers(len(ranked), size=2).min()
            donor_idx = self._chance.integers(len(ranked))
            child = self._best_fit(
                self._mutate(
                    self.cross(ranked[recipient_idx][1], ranked[donor_idx][1])
                ),
                disorder=0.1,
            )
            ranked = sorted([(self.cost(child), child), *ranked], key=lambda x: x[0])[
                :size
            ]
        return [bins for _, bins in ranked]

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a cost favouring fewer bins, then uneven loads, which make the emptiest bin easier to eliminate."""
        loads = self._fills(bins)
        return len(loads), -int(loads @ loads)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting donor bins that are fuller than the recipient's bins for the same items.

        Recipient bins that now contain a duplicate item are removed, and their other items are unassigned (bin -1).
        """
        gain = self._fills(donor)[donor] - self._fills(recipient)[recipient]
        top_items = np.argsort(-gain * self._chance.random(len(gain)))[:_REPAIR_BINS]
        injected = np.isin(donor, donor[top_items[gain[top_items] > 0]])
        child = np.where(np.isin(recipient, recipient[injected]), -1, recipient)
        child[injected] = donor[injected] + recipient.max() + 1
        return child

    def _mutate(self, bins: np.ndarray) -> np.ndarray:
        """Unassign the items of a few randomly chosen bins, weighted towards emptier bins."""
        loads = self._fills(bins)
        priority = np.where(
            loads > 0,
            (self._capacity + 1.0 - loads) ** 0.5
            / self._chance.exponential(size=len(loads)),
            0,
        )
        return np.where(np.isin(bins, np.argsort(-priority)[:_UNPACKED_BINS]), -1, bins)

    def _best_fit(self, bins: np.ndarray, disorder: float) -> np.ndarray:
        """Place each unassigned item (bin -1) in the tightest bin that fits, in roughly decreasing order of length."""
        loads = self._fills(bins)
        unassigned = np.flatnonzero(bins < 0)
        unassigned = unassigned[
            np.argsort(
                -self._lengths[unassigned]
                * (1 + disorder * self._chance.standard_normal(len(unassigned)))
            )
        ]
        open_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        by_free_space = np.sort(
            (self._capacity - loads[open_bins]) << _BIN_BITS | open_bins
        ).tolist()
        next_bin_id, assignments = len(loads), []
        for required_space in (self._lengths[unassigned] << _BIN_BITS).tolist():
            idx = bisect_left(by_free_space, required_space)
            if idx < len(by_free_space):
                entry = by_free_space.pop(idx)
            else:
                entry = self._capacity << _BIN_BITS | next_bin_id
                next_bin_id = next_bin_id + 1
            assignments.append(entry)
            if (entry - required_space) >> _BIN_BITS:
                insort(by_free_space, entry - required_space)
        bins[unassigned] = np.array(assignments, np.int64) & (2**_BIN_BITS - 1)
        return (np.cumsum(np.bincount(bins) > 0) - 1)[bins].astype(np.int32)

    def _fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self._lengths)[1:].astype(np.int64)
