"""Statistics of many texts at once, computed on Arrow buffers inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

MAX_BATCH_BYTES = 2**20
MAX_BATCH_ROWS = 1_024

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
_UTF8_START_BYTES = bytes([*range(0x80), *range(0xC0, 0x100)])
_WINDOW_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fill_null_texts(texts: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """One array of the texts, with nulls as empty ones."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts, with the end as a last entry."""
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def runs(
    weights: np.ndarray, most: int, most_rows: int | None = None
) -> Iterator[slice]:
    """Cut rows into runs that weigh at most ``most``. A heavier row is a run of its own."""
    ends, start = np.cumsum(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - weights[start] + most, "right")),
        )
        stop = min(stop, start + (most_rows or len(weights)))
        yield slice(start, stop)
        start = stop


def iter_text_batches(
    texts: pa.Array, most_bytes: int = MAX_BATCH_BYTES, most_rows: int = MAX_BATCH_ROWS
) -> Iterator[pa.Array]:
    """The whole texts in portions that keep working arrays small, with nulls as empty texts."""
    texts = fill_null_texts(texts)
    return (
        texts[run]
        for run in runs(pc.binary_length(texts).to_numpy(), most_bytes, most_rows)
    )


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, **limits: int
) -> Callable[[str], Column]:
    """Turn a function of one of the :func:`slices` into a function of a text column.

    It is declared nondeterministic only so that the optimiser does not copy it into each place that uses its result.
    """
    whole = arrow_udf(
        lambda texts: pa.concat_arrays(
            [compute(part) for part in iter_text_batches(texts, **limits)]
        ),
        returns,
    )
    return lambda column: whole.asNondeterministic()(col(column).cast("string"))


def record(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, a one-to-one mixing of 64-bit numbers."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for step in range(1, width):
        windows *= _WINDOW_HASH_MULTIPLIER
        windows += hashes[step : step + count]
    return windows


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    marks = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=marks[1:])
    return marks


def safe_ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """A ratio of counts, which is 0 where there is nothing to count."""
    return part / np.maximum(whole, 1)


class TextSegments:
    """The words or lines of some texts. Each has an ``owner``, and a ``code`` that points into ``distinct``."""

    def __init__(self, lists: pa.ListArray):
        values = lists.flatten()
        real = pc.and_not(
            pc.greater(pc.binary_length(values), 0), pc.ascii_is_space(values)
        )
        coded = values.filter(real).dictionary_encode()
        self.texts = len(lists)
        self.owner = pc.list_parent_indices(lists).filter(real).to_numpy()
        self.code = coded.indices.to_numpy()
        self.distinct = coded.dictionary
        self.count = np.bincount(self.owner, minlength=self.texts)

    def count_where(self, test: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        passes = test(self.distinct).to_numpy(zero_copy_only=False)
        return np.bincount(self.owner[passes[self.code]], minlength=self.texts)

    def share_where(self, test: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        return safe_ratio(self.count_where(test), self.count)

    def share_matching(self, pattern: str) -> np.ndarray:
        return self.share_where(
            lambda values: pc.match_substring_regex(values, pattern)
        )

    @cached_property
    def _tallies(self) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct value of each text: that text, and how often the value occurs there."""
        keys = np.sort(self.owner << 32 | self.code)
        firsts = np.flatnonzero(mark_run_starts(keys))
        return keys[firsts] >> 32, np.diff(firsts, append=len(keys))

    @property
    def repeats(self) -> np.ndarray:
        """How many parts equal an earlier part of their text."""
        return self.count - np.bincount(self._tallies[0], minlength=self.texts)

    @property
    def echoes(self) -> np.ndarray:
        """How many parts equal the one just before them."""
        same = ~mark_run_starts(self.owner << 32 | self.code)
        return np.bincount(self.owner[same], minlength=self.texts)

    @property
    def commonest(self) -> np.ndarray:
        """How often each text's commonest part occurs."""
        most = np.zeros(self.texts, np.int64)
        np.maximum.at(most, *self._tallies)
        return most

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """How many parts lie in a window of ``width`` parts that their text holds twice or more."""
        windows = hash_windows(splitmix64_mix(self.owner << 32 | self.code), width)
        starts = np.flatnonzero(self.owner[: len(windows)] == self.owner[width - 1 :])
        ordered = np.sort(windows[starts])
        found = pc.is_in(
            pa.array(windows[starts]), pa.array(ordered[~mark_run_starts(ordered)])
        )
        repeated = starts[found.to_numpy(zero_copy_only=False)]
        covered = np.zeros(len(self.owner), bool)
        for step in range(width):
            covered[repeated + step] = True
        return np.bincount(self.owner[covered], minlength=self.texts)


class TextBatch:
    """Some texts, whose statistics are each computed when first asked for. Every result has an entry per text."""

    def __init__(self, array: pa.LargeStringArray):
        self.array = array

    @cached_property
    def words(self) -> TextSegments:
        """The runs of characters between ASCII white space."""
        return TextSegments(pc.ascii_split_whitespace(self.array))

    @cached_property
    def lines(self) -> TextSegments:
        """The lines that hold a word."""
        return TextSegments(pc.split_pattern(self.array, "\n"))

    @cached_property
    def _byte_counts(self) -> np.ndarray:
        data, offsets = buffers(self.array)
        cells = np.repeat(np.arange(len(self.array)) * 256, np.diff(offsets))
        cells += data
        return np.bincount(cells, minlength=256 * len(self.array)).reshape(-1, 256)

    def count_of(self, characters: bytes) -> np.ndarray:
        return self._byte_counts[:, list(characters)].sum(axis=1)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The number of code points in words."""
        return self.count_of(_UTF8_START_BYTES) - self.count_of(WHITESPACE_BYTES)
