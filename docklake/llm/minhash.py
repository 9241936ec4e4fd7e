"""Word shingles, their MinHash signatures, and the Bayesian test on signatures. All of it runs inside tasks."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from docklake.llm.text import (
    TextBatch,
    record,
    splitmix64_mix,
    iter_text_batches,
    mark_run_starts,
    hash_windows,
)

_SHINGLES_PER_BATCH = 1_024
_COLUMNS_PER_BATCH = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how such pairs are searched for.

    Texts are compared by the Jaccard similarity of their sets of ``shingle_words`` consecutive words. A pair is
    a candidate if all ``band_size`` MinHash values of one of the ``bands`` agree. Its values are then compared
    ``step`` at a time, and it is dropped once the probability that it reaches ``threshold`` is below ``tolerance``.
    With the defaults, under one in 100,000 pairs exactly at the threshold is missed, and far fewer above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    step: int = 32
    tolerance: float = 1e-6

    @cached_property
    def _permutations(self) -> np.ndarray:
        """An odd factor and an offset for each value, which together permute the 32-bit numbers."""
        return (
            splitmix64_mix(np.arange(1, 2 * self.bands * self.band_size + 1))
            .astype(np.uint32)
            .reshape(2, -1, 1)
            | 1
        )

    def posterior(self, matches: int, compared: int) -> float:
        """The probability of reaching the threshold, under a uniform prior (Satuluri and Parthasarathy, 2012).

        This tail of the posterior beta distribution equals the head of a binomial one.
        """
        trials = compared + 1
        chance = Fraction(self.threshold).limit_denominator(10_000)
        return float(
            sum(
                math.comb(trials, k) * chance**k * (1 - chance) ** (trials - k)
                for k in range(matches + 1)
            )
        )

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """After each step's number of compared values, how many must have agreed for the pair to stay."""

        def fewest(compared: int) -> int:
            return bisect_left(
                range(compared),
                self.tolerance,
                key=lambda matches: self.posterior(matches, compared),
            )

        values = self.bands * self.band_size
        return {
            compared: fewest(compared)
            for compared in [*range(self.step, values, self.step), values]
        }

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's sorted, distinct 64-bit shingle hashes. A shorter text with any word is one shingle."""
        for part in iter_text_batches(texts):
            words = TextBatch(part).words
            spellings = words.distinct.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
            )[words.code]
            windows = splitmix64_mix(hash_windows(hashes, self.shingle_words))
            for stop, count in zip(
                np.cumsum(words.count).tolist(), words.count.tolist()
            ):
                if count < self.shingle_words:
                    yield splitmix64_mix(
                        hash_windows(hashes[stop - count : stop], max(count, 1))
                    )
                else:
                    ordered = np.sort(
                        windows[stop - count : stop - self.shingle_words + 1]
                    )
                    yield ordered[mark_run_starts(ordered)]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """The ``size`` of each text's set, its 128-bit ``fingerprint``, and its ``signature`` of 16 bits a value."""
        factors, offsets = self._permutations
        sizes, fingerprints, signatures = [], [], []
        for shingles in self.shingle_sets(texts):
            least = np.full(len(factors), 2**32 - 1, np.uint32)
            short = shingles.astype(np.uint32)
            for start in range(0, len(short), _SHINGLES_PER_BATCH):
                permuted = factors * short[start : start + _SHINGLES_PER_BATCH]
                permuted += offsets
                np.minimum(least, permuted.min(axis=1), out=least)
            sizes.append(len(shingles))
            fingerprints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            signatures.append(least.astype("<u2").tobytes())
        return record(
            size=pa.array(sizes),
            fingerprint=pa.array(fingerprints),
            signature=pa.array(signatures),
        )

    def survives(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """The places of the pairs of signatures that no step of the Bayesian test drops."""
        alive = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        done = 0
        for compared, fewest in self.fewest_matches.items():
            values = np.ascontiguousarray(signatures[:, done:compared])
            matches += np.count_nonzero(
                values[left[alive]] == values[right[alive]], axis=1
            )
            alive = alive[matches >= fewest]
            matches = matches[matches >= fewest]
            done = compared
        return alive

    def reached(
        self, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Which of the given pairs of sets reach the threshold. Overlaps are products of their incidence matrix."""
        sizes = np.array([len(shingles) for shingles in sets])
        pooled = np.concatenate(sets)
        order = np.argsort(pooled, kind="stable")
        new = mark_run_starts(pooled[order])
        shared = ~(new & np.append(new[1:], True))
        rows = np.repeat(np.arange(len(sets)), sizes)[order[shared]]
        columns = np.cumsum(new[shared]) - 1
        overlap = np.zeros(len(left), np.int64)
        for first in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
            block = slice(
                *np.searchsorted(columns, [first, first + _COLUMNS_PER_BATCH])
            )
            incidence = np.zeros(
                (len(sets), columns[block][-1] - first + 1), np.float32
            )
            incidence[rows[block], columns[block] - first] = 1
            overlap += (incidence @ incidence.T)[left, right].astype(np.int64)
        return overlap / (sizes[left] + sizes[right] - overlap) >= self.threshold
