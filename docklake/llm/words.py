"""Cache token ids per distinct word. Words repeat so often in natural text that this avoids most tokenization work."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docklake.llm.text import buffers

MAX_REMEMBERED_BYTES = 32 * 2**20
# Each call scans the entire cache once, so use large batches to amortise the cost.
WORD_BATCH_LIMITS = {"most_bytes": 8 * 2**20, "most_rows": 100_000}


class WordCache:
    """Encodes texts by splitting at word boundaries that no token can span and caching each word's token ids.

    ``find_boundaries`` returns the safe split offsets in a UTF-8 buffer, and ``encode_words`` returns a list of
    token ids per word. The cache is cleared when full, which affects performance but not results.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.LargeListArray],
    ):
        self._boundaries = find_boundaries
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.int32())
        )

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, followed by a final end offset."""
        data, offsets = buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[self._boundaries(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _look_up(self, unique_words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        uncached_words = unique_words.filter(cache_indices < 0)
        if len(uncached_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(uncached_words)]
            )
        return self._ids.take(cache_indices)


def split_ids_by_word(
    ids: np.ndarray, token_lengths: np.ndarray, word_lengths: np.ndarray
) -> pa.LargeListArray:
    """Split concatenated token ids into one list per word. A zero-length token is grouped with the preceding token."""
    end_offsets = np.searchsorted(
        np.cumsum(token_lengths), np.cumsum(word_lengths), "right"
    )
    return pa.LargeListArray.from_arrays(
        np.append(0, end_offsets), ids.astype(np.int32)
    )
