"""Heuristic quality rules, run as a cascade that stops at a document's first failure.

Each rule is profiled on a sample to estimate its cost and rejection rate. Rules then run in descending order of
rejections per second, each on the remaining documents only. Rule order never affects which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from docklake.llm.frames import expand_struct
from docklake.llm.text import (
    TextBatch,
    record,
    safe_ratio,
    iter_text_batches,
    make_text_udf,
)

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, failed_rule string"
)


@dataclass(frozen=True)
class Rule:
    """Rejects texts whose ``measure`` is outside the inclusive range ``[least, most]``."""

    name: str
    measure: Callable[[TextBatch], np.ndarray]
    least: float = 0.0
    most: float = np.inf

    def rejects(self, texts: TextBatch) -> np.ndarray:
        values = self.measure(texts)
        return (values < self.least) | (values > self.most)


# Thresholds for prose in any space-delimited language, modelled on Rae et al. (2021).
DEFAULT_RULES = (
    Rule(
        "symbols",
        lambda texts: safe_ratio(texts.count_of(SYMBOLS), texts.word_chars),
        most=0.05,
    ),
    Rule(
        "digits",
        lambda texts: safe_ratio(texts.count_of(b"0123456789"), texts.word_chars),
        most=0.3,
    ),
    Rule(
        "word_length",
        lambda texts: safe_ratio(texts.word_chars, texts.words.count),
        least=2.5,
        most=12,
    ),
    Rule(
        "words_with_letters",
        lambda texts: texts.words.share_matching(r"\pL"),
        least=0.7,
    ),
    Rule("shouting", lambda texts: texts.words.share_where(pc.utf8_is_upper), most=0.5),
    Rule(
        "one_word_dominates",
        lambda texts: safe_ratio(texts.words.commonest, texts.words.count),
        most=0.35,
    ),
    Rule(
        "stutter",
        lambda texts: safe_ratio(texts.words.echoes, texts.words.count),
        most=0.3,
    ),
    Rule(
        "repeated_lines",
        lambda texts: safe_ratio(texts.lines.repeats, texts.lines.count),
        most=0.5,
    ),
    Rule(
        "bullet_lines",
        lambda texts: texts.lines.share_matching(r"^\s*[-*•‣▪]"),
        most=0.9,
    ),
    Rule(
        "cut_off_lines",
        lambda texts: texts.lines.share_matching(r"(\.\.\.|…)\s*$"),
        most=0.3,
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    rule: Rule
    rejected_share: float
    seconds_per_document: float

    @property
    def rejections_per_second(self) -> float:
        return self.rejected_share / max(self.seconds_per_document, 1e-12)


def _compute_base_metrics(texts: TextBatch) -> dict[str, np.ndarray]:
    word_counts = texts.words.count
    repeat_counts = texts.words.in_repeated_windows(REPEAT_WINDOW)
    return {
        "n_words": word_counts,
        "word_chars": texts.word_chars,
        "n_symbols": texts.count_of(SYMBOLS),
        "n_dup_lines": texts.lines.repeats,
        "n_repeat_words": repeat_counts,
        "base_failed": (word_counts < MIN_WORDS)
        | (100 * repeat_counts > MAX_REPEAT_PERCENT * word_counts),
    }


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text_column: str = "text",
    sample_rows: int = 2_000,
) -> list[RuleProfile]:
    """Profile each rule in isolation on about ``sample_rows`` documents and sort by descending rejections per second.

    Only documents that pass the base check are profiled, since no others reach the rules. Rules that reject nothing
    are sorted cheapest first. If no sampled document passes the base check, the input order is preserved.
    """

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text_batch in (
            text_batch
            for batch in batches
            for text_batch in iter_text_batches(batch[0])
        ):
            valid_texts = text_batch.filter(
                ~_compute_base_metrics(TextBatch(text_batch))["base_failed"]
            )
            for rule_index, rule in enumerate(rules if len(valid_texts) else []):
                start_time = time.thread_time()
                num_rejected = int(rule.rejects(TextBatch(valid_texts)).sum())
                seconds = time.thread_time() - start_time
                yield pa.record_batch(
                    {
                        "rule": [rule_index],
                        "seen": [len(valid_texts)],
                        "hit": [num_rejected],
                        "time": [seconds],
                    }
                )

    texts_df = docs.select(col(text_column).cast("string"))
    sample_df = texts_df.sample(
        min(1.0, sample_rows / max(texts_df.count(), 1)), seed=0
    )
    stats_by_rule = sample_df.mapInArrow(
        profile_partition, "rule long, seen long, hit long, time double"
    ).groupBy("rule")
    rates = stats_by_rule.agg(
        F.sum("hit") / F.sum("seen"), F.sum("time") / F.sum("seen")
    ).collect()
    metrics_by_rule = {rule_index: metrics for rule_index, *metrics in rates}
    profiles = [
        RuleProfile(rule, *metrics_by_rule.get(rule_index, (0.0, 0.0)))
        for rule_index, rule in enumerate(rules)
    ]
    return sorted(
        profiles,
        key=lambda profile: (
            -profile.rejections_per_second,
            profile.seconds_per_document,
        ),
    )


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], text_column: str = "text"
) -> DataFrame:
    """Add base metrics and a pass/fail result to each document, evaluating ``rules`` in the given order.

    Words are split on ASCII whitespace. The added columns are:

    * ``n_words`` and ``word_chars``: the number of words and of code points in them
    * ``n_symbols``: characters among ``#*$%&|<>``
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text
    * ``base_failed``: the text has fewer than 20 words, or over 30% of its words are in repeated 8-grams
    * ``kept`` and, for rejected texts, ``failed_rule``: ``base`` or the first rule that rejected the text

    Results depend only on the full, untruncated text, so they match for duplicate rows and other columns may be null.
    A null or empty text has all-zero metrics and fails the base check. A value exactly at a threshold passes.
    """

    def evaluate_batch(batch: pa.Array) -> pa.StructArray:
        texts = TextBatch(batch)
        metrics = _compute_base_metrics(texts)
        is_rejected = metrics["base_failed"]
        remaining_indices = np.arange(len(batch))
        failed_rule = np.where(is_rejected, "base", None)
        for rule in rules:
            if is_rejected.all():
                break
            if is_rejected.any():
                texts = TextBatch(texts.array.filter(~is_rejected))
                remaining_indices = remaining_indices[~is_rejected]
            is_rejected = rule.rejects(texts)
            failed_rule[remaining_indices[is_rejected]] = rule.name
        reasons = pa.array(failed_rule, pa.string())
        return record(**metrics, kept=reasons.is_null(), failed_rule=reasons)

    return expand_struct(
        docs, make_text_udf(evaluate_batch, _RESULT_SCHEMA)(text_column)
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text_column: str = "text",
    sample_rows: int = 2_000,
) -> DataFrame:
    """Apply :func:`run_cascade` to all documents, using the rule order from :func:`profile_rules`."""
    profiles = profile_rules(docs, rules, text_column, sample_rows)
    return run_cascade(docs, [profile.rule for profile in profiles], text_column)
