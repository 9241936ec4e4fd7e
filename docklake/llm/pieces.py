"""SentencePiece encoding and decoding for BPE models, using a dynamic programming table of last tokens.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible: encoding the pair's
concatenated text yields the same two tokens. Each prefix of a text therefore has exactly one possible last token.
Of the pieces that an Aho-Corasick automaton matches at the end of the prefix, it is the one compatible with the last
token of the preceding prefix. The ids are recovered by backtracking through the table (van Antwerpen and Neubeck,
2024). Running time is linear in the word length, even for very long words.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from docklake.llm.text import make_text_udf
from docklake.llm.words import WORD_BATCH_LIMITS, WordCache, split_ids_by_word

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_MAX_CACHED_PAIRS = 500_000
# If a model and PieceEncoder agree on this text, the model is BPE and neither normalizes text nor strips spaces.
_PROBE_TEXT = "  Unbelievably  ﬁne  Ｗords,\tnaïve études\n1234567 \U0001f9a9 internationalization "


@dataclass(frozen=True)
class Vocabulary:
    """A model's normal pieces with their ids and scores, its byte fallback ids, and the decoded bytes of each id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Load a BPE model that uses byte fallback, prepends a space to each text and applies no other normalization."""
        model = SentencePieceProcessor(model_file=model_path)
        ids, scores, byte_ids, surfaces = {}, {}, {}, []
        for token_id in range(model.get_piece_size()):
            piece = model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if model.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = token_id
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(
                    _UNKNOWN_TEXT.encode() if model.is_unknown(token_id) else b""
                )
            else:
                surfaces.append(piece.encode())
                ids[piece], scores[piece] = token_id, model.get_score(token_id)
        full_vocabulary = cls(
            ids,
            scores,
            [token_id for _, token_id in sorted(byte_ids.items())],
            surfaces,
        )
        is_reachable = PieceEncoder(full_vocabulary).can_build
        vocabulary = replace(
            full_vocabulary,
            ids={
                piece: token_id
                for piece, token_id in ids.items()
                if is_reachable(token_id)
            },
        )
        is_supported = (
            len(byte_ids) == 256
            and set("".join(ids)) <= ids.keys()
            and not any(" " in p.lstrip(" ") for p in ids)
        )
        probe = pa.array([_PROBE_TEXT], pa.large_string())
        if not is_supported or PieceEncoder(vocabulary).encode(probe).to_pylist() != [
            model.encode(_PROBE_TEXT)
        ]:
            raise ValueError(
                f"{model_path} is not a BPE model with byte fallback and without normalisation"
            )
        return vocabulary


class PieceEncoder:
    """Encodes batches of texts within a task, with bounded caches for words and token pair compatibility."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._compatible: dict[int, bool] = {}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, token_id in self._vocabulary.ids.items():
            automaton.add_word(piece, (token_id, len(piece)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(
            lambda data: np.flatnonzero((data[1:] == 32) & (data[:-1] != 32)) + 1,
            self._encode_words,
        )

    def encode(self, texts: pa.LargeStringArray) -> pa.ListArray:
        prefixed_texts = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        ids, offsets = self._words.encode(
            pc.if_else(pc.equal(texts, ""), texts, prefixed_texts)
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        ids, lengths = [], []
        for word in reversed(words.to_pylist()):
            last_tokens = self._last_tokens(word)
            end = len(word)
            while end:
                if last_tokens[end]:
                    token_id, length = last_tokens[end]
                    ids.append(token_id)
                    lengths.append(length)
                    end -= length
                else:
                    char_bytes = word[end - 1].encode()
                    ids.extend(
                        self._vocabulary.byte_ids[byte] for byte in reversed(char_bytes)
                    )
                    lengths.extend([0] * (len(char_bytes) - 1) + [1])
                    end -= 1
        return split_ids_by_word(
            np.array(ids)[::-1],
            np.array(lengths)[::-1],
            pc.utf8_length(words).to_numpy(),
        )

    def _last_tokens(self, word: str) -> list[tuple[int, int] | None]:
        """Return the last token's id and length for each prefix length, or None after an out-of-vocabulary character."""
        last_tokens = [None] * (len(word) + 1)
        pair_cache = self._compatible
        for end, match in self._automaton.iter(word):
            end += 1
            if last_tokens[end] is None:
                previous = last_tokens[end - match[1]]
                is_compatible = previous is None or pair_cache.get(
                    previous[0] << 32 | match[0]
                )
                if (
                    is_compatible
                    or is_compatible is None
                    and self._test_pair(previous[0], match[0])
                ):
                    last_tokens[end] = match
        return last_tokens

    def _test_pair(self, left_id: int, right_id: int) -> bool:
        """Check compatibility by replaying both tokens' merges. Return False if a cross-boundary merge comes first."""
        scores = self._vocabulary.scores
        left_steps = iter(self._history(left_id))
        right_steps = iter(self._history(right_id))
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = scores.get(tail + head, -math.inf)
            # Score ties are broken in favor of the leftmost merge.
            is_compatible = not (
                boundary_score > left_score and boundary_score >= right_score
            )
            if not is_compatible or left_score == right_score == -math.inf:
                break
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)
        if len(self._compatible) >= _MAX_CACHED_PAIRS:
            self._compatible.clear()
        self._compatible[left_id << 32 | right_id] = is_compatible
        return is_compatible

    def _history(self, token_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, merge score) before each merge that builds a token, plus the final state."""
        if token_id not in self._histories:
            symbols = list(self._vocabulary.surfaces[token_id].decode())
            steps = []
            while len(symbols) > 1:
                merge_scores = [
                    self._vocabulary.scores.get(a + b, -math.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_index = merge_scores.index(max(merge_scores))
                steps.append((symbols[0], symbols[-1], merge_scores[best_index]))
                symbols[best_index : best_index + 2] = [
                    symbols[best_index] + symbols[best_index + 1]
                ]
            self._histories[token_id] = [*steps, (symbols[0], symbols[0], -math.inf)]
        return self._histories[token_id]

    def can_build(self, token_id: int) -> bool:
        """Check whether the token is reachable by merging its own text. If not, it never appears in any encoding."""
        return all(score > -math.inf for *_, score in self._history(token_id)[:-1])


class PieceDecoder:
    """Decodes batches of token id lists."""

    def __init__(self, vocabulary: Vocabulary):
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        self._lengths = np.array([len(surface) for surface in vocabulary.surfaces])
        self._silent = self._lengths == 0
        self._ordinary = np.isin(
            np.arange(len(vocabulary.surfaces)), list(vocabulary.ids.values())
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten()
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        token_bytes = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        text_bytes = pc.binary_join(
            token_bytes, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        return pa.array(
            map(self._finish, text_bytes, np.split(ids.to_numpy(), offsets[1:-1])),
            pa.string(),
        )

    def _finish(self, raw: bytes, ids: np.ndarray) -> str:
        is_control = self._silent[ids]
        start = int(raw.startswith(b" ") and self._ordinary[ids[np.argmin(is_control)]])
        # Control tokens produce no output, but the bytes on either side must not combine into one character.
        boundaries = (
            np.cumsum(self._lengths[ids])[is_control].clip(start).tolist()
            if is_control.any()
            else []
        )
        return "".join(
            self._as_text(raw[begin:end])
            for begin, end in zip([start, *boundaries], [*boundaries, len(raw)])
        )

    @staticmethod
    def _as_text(raw: bytes) -> str:
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column matching the sentencepiece library's output, without BOS or EOS ids. Requires no shuffle.

    The ids depend only on the text, which is never truncated, so duplicate rows match and other columns may be null.
    Null or empty text yields no ids. Score ties are broken in favor of the leftmost merge.
    """
    encode_udf = make_text_udf(
        PieceEncoder(vocabulary).encode, "array<int>", **WORD_BATCH_LIMITS
    )
    return docs.withColumn("ids", encode_udf(text_column))


def decode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` text column. Ids must be valid for the model; a null or empty list yields an empty string.

    Control ids produce no output, and each invalid UTF-8 byte becomes U+FFFD. An encode/decode round trip
    restores any text, except that the model's whitespace marker ``▁`` is decoded as a space.
    """
    decoder = PieceDecoder(vocabulary)
    return docs.withColumn(
        "decoded",
        arrow_udf(lambda id_lists: decoder.decode(id_lists), "string")(ids_column),
    )
