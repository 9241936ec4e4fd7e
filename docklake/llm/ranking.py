"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, document A is preferred to B with probability ``sigmoid(strength_a - strength_b)``.
Strength is linear in the text features, so fitting is logistic regression on the feature differences of
preference pairs. Strengths only rank documents. Classification uses a threshold at a corpus-wide quantile.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, floor

from docklake.llm.frames import sample_per_label, stored
from docklake.llm.text import TextBatch, safe_ratio, make_text_udf

# Sentence punctuation, emphasis marks, decorative symbols, code symbols and digits.
_CHARACTER_CLASSES = (b".,;:", b"!?", b"#*$%&^~", b"|<>{}[]=_\\", b"0123456789")
_SHORT_TEXT_WORDS = (5, 10, 20, 40)

# Strengths are binned in steps of 0.01 between -100 and 100, which bounds the size of the quantile histogram.
_STEPS_PER_UNIT = 100
_MAX_STRENGTH = 100.0


def extract_text_features(array: pa.Array) -> np.ndarray:
    """Return one feature row per text. Features are structural and use no vocabulary, so they are language-agnostic."""
    texts = TextBatch(array)
    words, lines = texts.words, texts.lines
    ratios = np.column_stack(
        [
            *(
                safe_ratio(texts.count_of(characters), texts.word_chars)
                for characters in _CHARACTER_CLASSES
            ),
            words.share_where(pc.utf8_is_upper),
            words.share_where(pc.utf8_is_alpha),
            words.share_where(lambda values: pc.less_equal(pc.utf8_length(values), 3)),
            safe_ratio(words.repeats, words.count),
            safe_ratio(words.echoes, words.count),
            safe_ratio(words.commonest, words.count),
            safe_ratio(words.in_repeated_windows(5), words.count),
            safe_ratio(lines.repeats, lines.count),
            safe_ratio(lines.count, words.count),
        ]
    )
    short_text_features = [
        np.maximum(0, 1 - words.count / min_words) for min_words in _SHORT_TEXT_WORDS
    ]
    length_features = [
        np.log1p(np.minimum(words.count, 1_000)),
        np.log1p(np.minimum(safe_ratio(texts.word_chars, words.count), 30)),
    ]
    return np.column_stack(
        [ratios, np.sqrt(ratios), *short_text_features, *length_features]
    )


def fit_bradley_terry(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights by Newton's method, minimising the L2-regularised mean logistic loss of ``winner - loser`` rows."""
    weights = np.zeros(differences.shape[1])
    penalty = ridge * np.eye(differences.shape[1])
    for _ in range(100):
        error_prob = 0.5 * (1 - np.tanh(differences @ weights / 2))
        gradient = penalty @ weights - differences.T @ error_prob / len(differences)
        hessian = penalty + (
            differences.T * (error_prob * (1 - error_prob))
        ) @ differences / len(differences)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, plus the strengths of the labelled examples for threshold selection."""

    weights: np.ndarray
    centre: np.ndarray
    good: np.ndarray
    bad: np.ndarray
    bad_share: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            ((features - self.centre) * self.weights).sum(axis=1),
            -_MAX_STRENGTH,
            _MAX_STRENGTH,
        )

    def error_rates(self, thresholds: np.ndarray) -> np.ndarray:
        """Estimate the misclassification rate on the labelled rows at each threshold."""
        false_negative_rate = safe_ratio(
            np.searchsorted(self.good, thresholds), len(self.good)
        )
        false_positive_rate = safe_ratio(
            len(self.bad) - np.searchsorted(self.bad, thresholds), len(self.bad)
        )
        return (
            1 - self.bad_share
        ) * false_negative_rate + self.bad_share * false_positive_rate


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    examples_per_label: int = 5_000,
    num_pairs: int = 40_000,
    ridge: float = 1e-4,
) -> QualityModel:
    """Fit the model on ``num_pairs`` random pairs, each preferring a document labelled 1 over one labelled 0.

    ``examples_per_label`` caps the training set, a deterministic sample of ids from ``labels``. Other labels, null
    ids and ids with no matching document are ignored. Duplicate ids are deduplicated by taking ``max(text)``. If
    either label is missing, no pairs can be formed and the model gives every document the same strength.
    """
    labelled_ids = labels.select(
        col(label_column).cast("int").alias("label"), col(id_column).alias("example")
    )
    sampled_ids = sample_per_label(
        labelled_ids.filter(col("label").isin(0, 1)), examples_per_label
    )
    texts_df = docs.select(
        col(id_column).alias("example"), col(text_column).alias("text")
    )
    matched_df = texts_df.join(broadcast(sampled_ids), "example")
    train_df = matched_df.groupBy("label", "rank", "label_rows").agg(
        F.max("text").alias("text")
    )
    features_udf = make_text_udf(
        lambda batch: pa.array(list(extract_text_features(batch))), "array<double>"
    )
    rows = sorted(
        train_df.select(
            "label", "rank", "label_rows", features_udf("text").alias("features")
        ).collect()
    )

    label_counts = {row.label: row.label_rows for row in rows}
    if len(label_counts) < 2:
        zeros = np.zeros_like(
            extract_text_features(pa.array([""], pa.large_string()))[0]
        )
        return QualityModel(
            zeros,
            zeros,
            good=np.zeros(1),
            bad=np.array([-_MAX_STRENGTH]),
            bad_share=0.5,
        )
    features = np.array([row.features for row in rows])
    is_positive = np.array([row.label == 1 for row in rows])
    positives = features[is_positive]
    negatives = features[~is_positive]
    scale = features.std(axis=0) + 0.02
    rng = np.random.default_rng(0)
    differences = (
        positives[rng.integers(len(positives), size=num_pairs)]
        - negatives[rng.integers(len(negatives), size=num_pairs)]
    )
    weights = fit_bradley_terry(differences / scale, ridge) / scale
    feature_means = features.mean(axis=0)
    sorted_strengths = [
        np.sort((examples - feature_means) @ weights)
        for examples in (positives, negatives)
    ]
    return QualityModel(
        weights,
        feature_means,
        *sorted_strengths,
        bad_share=label_counts[0] / sum(label_counts.values()),
    )


def score_documents(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add each document's ``strength``, without a shuffle.

    Strength depends only on the full, untruncated text, so duplicate rows score the same and other columns may be null.
    Null, empty and whitespace-only texts get the minimum strength.
    """

    def compute_strengths(batch: pa.Array) -> pa.Array:
        has_words = pc.match_substring_regex(batch, r"[^\x20\x09-\x0D]")
        return pc.if_else(
            has_words, model.strengths(extract_text_features(batch)), -_MAX_STRENGTH
        )

    return docs.withColumn(
        "strength", make_text_udf(compute_strengths, "double")(text_column)
    )


def classify_by_quantile(
    scored_df: DataFrame,
    model: QualityModel,
    quantile: float | None = None,
    passing_score: float = 0.3,
) -> DataFrame:
    """Add ``predicted``: 0 for rows below the given strength ``quantile`` and 1 for the rest.

    The default quantile minimises misclassification of the labelled examples, so nothing is rejected from a clean
    corpus. Rows in the same strength bin get the same prediction, and pass if the quantile falls within that bin.
    ``score`` is the sigmoid of the strength, from 0 to 1, shifted to equal ``passing_score`` at the threshold.

    The input is materialized because it is read twice. Drop unneeded columns first.
    """
    scored_df = stored(scored_df)
    histogram = sorted(
        scored_df.groupBy(floor(col("strength") * _STEPS_PER_UNIT)).count().collect()
    )
    threshold = (
        _select_threshold(*np.array(histogram).T, model, quantile) if histogram else 0.0
    )
    score = 1 / (
        1
        + exp(
            threshold - col("strength") - math.log(passing_score / (1 - passing_score))
        )
    )
    return scored_df.withColumns(
        {"score": score, "predicted": (score >= passing_score).cast("int")}
    )


def _select_threshold(
    bins: np.ndarray, counts: np.ndarray, model: QualityModel, quantile: float | None
) -> float:
    """Select a strength threshold in a gap between or outside the non-empty histogram bins."""
    outer_bin = 2 * _MAX_STRENGTH * _STEPS_PER_UNIT
    gap_starts = np.append(-outer_bin, bins + 1) / _STEPS_PER_UNIT
    gap_ends = np.append(bins, outer_bin) / _STEPS_PER_UNIT
    if quantile is not None:
        gap_index = np.searchsorted(np.cumsum(counts), quantile * counts.sum(), "right")
        return float(gap_starts[gap_index] + gap_ends[gap_index]) / 2 - 1e-9
    # All thresholds within a gap split the corpus identically, so minimise the error on the labelled examples.
    candidates = np.linspace(gap_starts, gap_ends, 65, axis=1)[:, 1:-1]
    errors = model.error_rates(candidates)
    is_best = errors == errors.min()
    gap_index = np.argmax(np.where(is_best.any(axis=1), gap_ends - gap_starts, -1))
    return float(np.median(candidates[gap_index][is_best[gap_index]])) - 1e-9
