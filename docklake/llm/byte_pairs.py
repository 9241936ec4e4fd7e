"""Byte-level BPE encoding that produces the same token ids as the tokenizers library, several times faster.

Each distinct word is encoded once. Nearly all words are short and in common alphabets, and are encoded by tiktoken
with the same vocabulary. Any input on which the two libraries could differ falls back to the original tokenizer.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from docklake.llm.words import WordCache, split_ids_by_word

# The pre-tokenization pattern that byte-level tokenizers apply before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-level vocabularies map these bytes to themselves, and the rest in order to characters starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_COMMON_WORD_PATTERN = r"\A[ \n][!-~À-ɏΑ-ωЀ-џ]{1,64}\z"
_WORDS_PER_CALL = 64


class ByteLevelBPEEncoder:
    """Encodes batches of texts within one task, equivalent to ``encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if not _supports_word_level_encoding(config):
            raise ValueError(
                "only a byte-level tokenizer that splits words and changes no text is supported"
            )
        vocabulary = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 256)
        )
        self._definition = tokenizer_json
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int16)
        self._token_bytes[list(self._ranks.values())] = [
            len(token) for token in self._ranks
        ]

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, with the end offset as the last entry."""
        return self._words.encode(texts)

    @cached_property
    def _words(self) -> WordCache:
        tokenizer = Tokenizer.from_str(self._definition)
        fast_encoder = tiktoken.Encoding(
            "same",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

        def split_ids(ids: np.ndarray, words: pa.Array) -> pa.LargeListArray:
            return split_ids_by_word(
                ids, self._token_bytes[ids], pc.binary_length(words).to_numpy()
            )

        def encode_words(words: pa.Array) -> pa.LargeListArray:
            is_common = pc.match_substring_regex(words, _COMMON_WORD_PATTERN)
            for added_token in self._added:
                is_common = pc.and_not(
                    is_common, pc.match_substring(words, added_token)
                )
            is_common = is_common.to_numpy(zero_copy_only=False)
            common_words = words.filter(is_common)
            fallback_words = words.filter(~is_common)
            batches = batched(fallback_words.to_pylist(), _WORDS_PER_CALL)
            fallback_ids = (
                tokenizer.encode(
                    batch, is_pretokenized=True, add_special_tokens=False
                ).ids
                for batch in batches
            )
            common_ids = np.array(
                fast_encoder.encode_ordinary(
                    "".join(common_words.to_numpy(zero_copy_only=False))
                ),
                np.int32,
            )
            encoded = [
                split_ids(common_ids, common_words),
                split_ids(
                    np.fromiter(chain.from_iterable(fallback_ids), np.int32),
                    fallback_words,
                ),
            ]
            reorder_indices = (
                np.where(
                    is_common,
                    np.cumsum(is_common),
                    len(common_words) + np.cumsum(~is_common),
                )
                - 1
            )
            return pa.concat_arrays(encoded).take(reorder_indices)

        return WordCache(_find_word_boundaries, encode_words)


def _supports_word_level_encoding(config: dict) -> bool:
    """Return whether words can be encoded independently and token ids follow the merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    transforms = [config[step] for step in ("normalizer", "truncation", "padding")]
    splits_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if any(transforms) or not splits_words:
        return False
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or not re.fullmatch("[!-~]+", token["content"])
        ):
            return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids)) and not model["dropout"]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and newlines that follow a printable ASCII character or one in U+00C0 to U+07FF."""
    offsets = np.flatnonzero((data[2:] == 32) | (data[2:] == 10)) + 2
    prev_byte = data[offsets - 1]
    lead_byte = data[offsets - 2]
    return offsets[
        (prev_byte > 32) & (prev_byte < 127) | (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    ]
