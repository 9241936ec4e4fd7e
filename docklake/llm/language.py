"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length, shared by two
texts, and is normalised so that a text's kernel with itself is 1. One-vs-rest kernel ridge regression is solved
in the span of a few landmark texts (the Nyström method).

With ``P`` as a batch's n-gram presence matrix and ``L`` as that of the landmarks, the kernel is ``P Lᵀ`` and the
scores are ``P Lᵀ A``. The last two factors are multiplied once after fitting, so scoring takes one product per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docklake.llm.frames import sample_per_label, expand_struct
from docklake.llm.text import record, iter_text_batches, mark_run_starts, make_text_udf
from docklake.sources.scratch import materialize, working_folder

UNDETERMINED = "und"

# An n-gram's hash and its text's index in the batch are packed into 32 bits.
_NGRAM_HASH_BITS = 24
_BATCH_LIMITS = {"most_rows": 128, "most_bytes": 2**17}
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FITTING_TASKS = 8
# Regression outputs are near 1 for the correct language and near 0 for others, so scale them up before the softmax.
_SOFTMAX_SCALE = 10.0


def hash_distinct_ngrams(
    texts: pa.Array, max_ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each lowercased text's distinct n-grams, and the text index for each hash."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_idx = np.repeat(
        np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
    )
    index_bits = 32 - _NGRAM_HASH_BITS
    hashes = np.ones(len(code_points), np.uint32)
    keys_by_length = []
    for offset in range(min(max_ngram_length, len(code_points))):
        count = len(code_points) - offset
        hashes = (
            hashes[:count] ^ (hashes[:count] >> 15) ^ code_points[offset:]
        ) * _NGRAM_HASH_MULTIPLIER
        keys = hashes >> index_bits << index_bits | text_idx[offset:]
        keys_by_length.append(keys[text_idx[:count] == text_idx[offset:]])
    keys = np.sort(np.concatenate(keys_by_length))
    keys = keys[mark_run_starts(keys)]
    return keys >> index_bits, keys & (2**index_bits - 1)


def multiply_presence_matrix(
    texts: pa.Array,
    max_ngram_length: int,
    vocabulary: np.ndarray,
    get_rows: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply the texts' normalised presence matrix by a matrix with one row per n-gram in the sorted ``vocabulary``."""
    hashes, text_idx = hash_distinct_ngrams(texts, max_ngram_length)
    is_run_start = mark_run_starts(hashes)
    unique_hashes = hashes[is_run_start]
    inverse_idx = np.cumsum(is_run_start) - 1
    vocab_idx = np.minimum(
        np.searchsorted(vocabulary, unique_hashes), len(vocabulary) - 1
    )
    in_vocab = vocabulary[vocab_idx] == unique_hashes
    presence = np.zeros((in_vocab.sum(), len(texts)), np.float32)
    presence[
        (np.cumsum(in_vocab) - 1)[inverse_idx[in_vocab[inverse_idx]]],
        text_idx[in_vocab[inverse_idx]],
    ] = 1
    return (
        presence.T
        @ get_rows(vocab_idx[in_vocab])
        / np.sqrt(np.bincount(text_idx))[:, None]
    )


class Landmarks:
    """The texts against which the kernel is evaluated, stored as a bit-packed n-gram by landmark presence matrix."""

    def __init__(self, texts: list[str], max_ngram_length: int):
        ngram_sets = [
            hash_distinct_ngrams(pa.array([text]), max_ngram_length)[0]
            for text in texts
        ]
        self.longest = max_ngram_length
        self.grams = np.unique(np.concatenate(ngram_sets))
        self.scale = np.array(
            [len(ngrams) ** -0.5 for ngrams in ngram_sets], np.float32
        )
        self.bits = np.zeros((len(self.grams), -(-len(ngram_sets) // 8)), np.uint8)
        for i, ngrams in enumerate(ngram_sets):
            self.bits[np.searchsorted(self.grams, ngrams), i // 8] |= 128 >> i % 8

    def rows(self, indices: np.ndarray | slice) -> np.ndarray:
        return (
            np.unpackbits(self.bits[indices], axis=1, count=len(self.scale))
            * self.scale
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        blocks = [
            multiply_presence_matrix(batch, self.longest, self.grams, self.rows)
            for batch in iter_text_batches(texts, **_BATCH_LIMITS)
        ]
        return np.vstack(blocks)

    def gram_weights(
        self, coefficients: np.ndarray, batch_size: int = 8_192
    ) -> np.ndarray:
        starts = range(0, len(self.grams), batch_size)
        return np.vstack(
            [
                self.rows(slice(start, start + batch_size)) @ coefficients
                for start in starts
            ]
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            outputs = multiply_presence_matrix(
                texts.filter(has_letters),
                self.longest_gram,
                self.grams,
                self.weights.__getitem__,
            )
            predictions[has_letters] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                _SOFTMAX_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
            ).sum(axis=1)
        return record(lang_pred=pa.array(predictions, pa.string()), score=scores)


def fit_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    examples_per_language: int = 2_000,
    landmarks: int = 256,
    max_ngram_length: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a language identification model on labelled texts.

    Training uses a deterministic sample of at most ``examples_per_language`` distinct texts per language. The
    landmarks are the first texts in that sample, split evenly across languages and about ``landmarks`` in total.
    Rows with a null label or no letters are ignored. If no rows remain, an empty model is returned.
    """
    examples = docs.select(
        col(label_column).cast("string").alias("label"),
        col(text_column).cast("string").alias("example"),
    )
    sampled_examples = sample_per_label(
        examples.filter(col("example").rlike(r"\p{L}")), examples_per_language
    )
    with working_folder(docs.sparkSession, "languages") as scratch_dir:
        sample = materialize(sampled_examples, scratch_dir)
        languages = sorted(
            row.label
            for row in sample.filter(col("rank") == 1).select("label").collect()
        )
        if not languages:
            return LanguageModel(
                [],
                max_ngram_length,
                np.zeros(0, np.uint32),
                np.zeros((0, 0), np.float32),
            )
        landmark_examples = sample.filter(
            col("rank") <= -(-landmarks // len(languages))
        )
        texts = sorted(
            row.example for row in landmark_examples.select("example").collect()
        )
        basis = Landmarks(texts, max_ngram_length)
        moments = _compute_moments(sample, basis, languages)
    coefficients = _solve_ridge(
        basis.kernel(pa.array(texts)),
        moments[:, : len(texts)],
        moments[:, len(texts) :],
        ridge,
    )
    return LanguageModel(
        languages, max_ngram_length, basis.grams, basis.gram_weights(coefficients)
    )


def _compute_moments(
    sample: DataFrame, basis: Landmarks, languages: list[str]
) -> np.ndarray:
    """Sum ``Kᵀ [K Y]`` across partitions, where ``K`` is the sample-landmark kernel and ``Y`` the one-hot labels."""
    shape = (len(basis.scale), len(basis.scale) + len(languages))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            kernel = basis.kernel(batch["example"])
            targets = np.eye(len(languages))[
                pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partitioned = (
        sample.select("label", "example")
        .repartition(_FITTING_TASKS)
        .sortWithinPartitions("example", "label")
    )
    partial_sums = partitioned.mapInArrow(accumulate, "total binary").collect()
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)


def _solve_ridge(
    landmark_kernel: np.ndarray,
    gram_matrix: np.ndarray,
    targets: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit landmark coefficients by ridge regression on Nyström features, dropping linearly dependent components."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    independent = eigenvalues > 1e-5 * eigenvalues.max()
    whitening = eigenvectors[:, independent] / np.sqrt(eigenvalues[independent])
    return whitening @ np.linalg.solve(
        whitening.T @ gram_matrix @ whitening + ridge * np.eye(whitening.shape[1]),
        whitening.T @ targets,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language (``lang_pred``) and its softmax probability (``score``, 0 to 1) without a shuffle.

    Predictions depend only on the full, untruncated text, so duplicate rows get the same result and other columns
    may be null. Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model is empty.
    Ties are broken by language name in ascending order.
    """
    predict_udf = make_text_udf(
        model.predict, "lang_pred string, score double", **_BATCH_LIMITS
    )
    return expand_struct(docs, predict_udf(text_column))
