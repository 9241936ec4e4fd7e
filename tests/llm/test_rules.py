import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, expr

from docklake.llm import queries, rules
from docklake.llm.rules import Rule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORDS = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100)]

# Synthetic low-quality texts, keyed by the single rule that each one violates.
LOW_QUALITY_TEXTS = {
    "symbols": " ".join(f"{word}#" for word in WORDS),
    "digits": " ".join(f"{word}1234" for word in WORDS),
    "word_length": " ".join(word * 3 for word in WORDS),
    "words_with_letters": " ".join(
        f"{word} {'+-=~'[i % 4]}" for i, word in enumerate(WORDS)
    ),
    "shouting": " ".join(WORDS).upper(),
    "one_word_dominates": " spam ".join(WORDS),
    "stutter": " ".join(f"{word} {word}" for word in WORDS),
    "repeated_lines": "\n".join(f"{word}\nhome\nmenu" for word in WORDS),
    "bullet_lines": "\n".join(f"-{word}" for word in WORDS),
    "cut_off_lines": "\n".join(f"{word}..." for word in WORDS),
}


def compute_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_base_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a\n", "é ", "\n", " ", "#<", "\r\n", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)),
    ]
    words_at_threshold = WORDS[:9] + WORDS[:51]
    texts += [
        " ".join(words_at_threshold),
        " ".join(words_at_threshold[:-1]),
        " ".join(WORDS[:19]),
        " ".join(WORDS[:20]),
    ]
    rows = [*enumerate([*texts, generate_text(rng, 200_000)]), *[(None, texts[-1])] * 2]
    result_df = rules.apply_quality_rules(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", *BASE_METRIC_COLUMNS
    ) == sort_rows((doc_id, *compute_base_metrics(text)) for doc_id, text in rows)
    assert collect_sorted_tuples(
        result_df.filter("base_failed").select("kept", "failed_rule").distinct()
    ) == [(False, "base")]
    assert_conflicting_columns_preserved(result_df)


def test_each_rule_rejects_its_target_text_in_either_order(spark):
    docs_df = documents(
        spark,
        [
            (0, " ".join(WORDS), None),
            *((1, text, name) for name, text in LOW_QUALITY_TEXTS.items()),
        ],
    )
    assert LOW_QUALITY_TEXTS.keys() == {rule.name for rule in rules.DEFAULT_RULES}
    for ordered_rules in (rules.DEFAULT_RULES, rules.DEFAULT_RULES[::-1]):
        actual = collect_sorted_tuples(
            rules.run_cascade(docs_df, ordered_rules), "lang", "failed_rule", "kept"
        )
        assert actual == sort_rows(
            [(None, None, True), *((name, name, False) for name in LOW_QUALITY_TEXTS)]
        )


def test_rules_are_ordered_by_rejections_per_cost_and_skip_rejected_rows(spark):
    def count_words(texts):
        return texts.words.count

    def count_words_slowly(texts):
        np.sort(np.random.default_rng(0).random(3_000_000))
        return count_words(texts)

    def raise_on_long_texts(texts):
        if count_words(texts).max() > 30:
            raise RuntimeError("an earlier rule had rejected this")
        return count_words(texts)

    docs_df = documents(
        spark, [(size, " ".join(WORDS[:size])) for size in range(10, 100)]
    )
    candidate_rules = [
        Rule("idle", count_words),
        Rule("slow", count_words_slowly, most=25),
        Rule("sharp", count_words, most=30),
    ]
    profiles = rules.profile_rules(docs_df, candidate_rules)
    rejection_rates = [
        (profile.rule.name, profile.rejected_share) for profile in profiles
    ]
    assert rejection_rates == [("sharp", 69 / 80), ("slow", 74 / 80), ("idle", 0)]
    assert (
        rules.run_cascade(
            docs_df, [candidate_rules[2], Rule("late", raise_on_long_texts)]
        )
        .filter("kept")
        .count()
        == 11
    )


def test_empty_table(spark):
    assert rules.apply_quality_rules(documents(spark, [])).isEmpty()


def test_rule_results_match_sample_labels(spark, datasets):
    data_dir = str(datasets / "sf0.01")
    labelled_df = queries.quality_rules(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.filter("NOT base_failed")
        .agg(avg(expr("int(int(kept) = quality)")))
        .first()[0]
        > 0.99
    )
