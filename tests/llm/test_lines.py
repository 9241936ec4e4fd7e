import math
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, coalesce, col, explode, lit, xxhash64

from docklake.llm import lines, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_test_rows():
    rng = random.Random(1)
    small_vocab_lines = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 14))) for _ in range(300)
    ]
    similar_lines = [
        words("f", 0, 20).replace(f"f{rng.randrange(20)} ", f"own{index} ")
        for index in range(80)
    ]
    # Subsets at the threshold and one word below it, around each size where a line's partitioning changes.
    for size in (5, 10, 65, 80, 180, 185, 225, 365, 450, 5_000):
        similar_lines += [
            words(f"s{size}_", *span)
            for span in [(0, size), (size // 5, size), (1, size * 4 // 5)]
        ]
    all_lines = (
        small_vocab_lines + similar_lines + ["", " ", "a\tb\rc d", "A B C D"] * 5
    )
    rng.shuffle(all_lines)
    texts = [
        "\n".join(all_lines[start : start + 6]) for start in range(0, len(all_lines), 6)
    ]
    return list(enumerate(texts + EDGE_CASE_TEXTS * 2 + texts[:3], -10))


def brute_force(rows, threshold):
    seen_word_sets, results = set(), []
    for doc_id, text in sorted(rows):
        removed_lines, doc_lines = [], text.split("\n") if text is not None else []
        for line_number, line in enumerate(doc_lines):
            if word_set := frozenset(re.findall(r"[^\x20\x09-\x0D]+", line)):
                overlaps = (
                    (len(word_set & other), len(word_set) + len(other))
                    for other in seen_word_sets
                )
                numerator, denominator = threshold.as_integer_ratio()
                if word_set in seen_word_sets or any(
                    overlap * denominator >= numerator * (total_size - overlap)
                    for overlap, total_size in overlaps
                ):
                    removed_lines.append(line_number)
                seen_word_sets.add(word_set)
        deduplicated_text = "\n".join(
            line
            for line_number, line in enumerate(doc_lines)
            if line_number not in removed_lines
        )
        results.append(
            (doc_id, None if text is None else deduplicated_text, removed_lines)
        )
    return sort_rows(results)


@pytest.mark.parametrize(
    ("threshold", "words_per_lane"),
    [("0.8", 2_000), ("0.8", 1), ("0.5", 2_000), ("1", 2_000)],
)
def test_removed_lines_match_brute_force(spark, monkeypatch, threshold, words_per_lane):
    monkeypatch.setattr(lines, "MIN_WORDS_PER_LANE", words_per_lane)
    # These copies make the words in the small-vocabulary lines frequent enough to be split across buckets (lanes).
    rows = [
        *make_test_rows(),
        (1_000, f"a b c d e f g h i j k l {words('f', 0, 3)}\n" * 3_000),
    ]
    result_df = lines.deduplicate_lines(documents(spark, rows), float(threshold))
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "removed_lines"
    ) == brute_force(rows, Fraction(threshold))


def test_query_matches_brute_force_on_sample_without_python_udfs(spark, sample):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    result_df = queries.line_dedup(spark, sample)
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "removed_lines"
    ) == brute_force(rows, Fraction("0.8"))
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_words_sort_rarest_first_and_only_frequent_words_are_bucketed(spark):
    documents_df = documents(
        spark, [(1, "often " * 5_000 + "sometimes sometimes"), (2, "once")]
    )
    sketch = lines._WordFrequencySketch.count(
        documents_df.select(col("text").alias("words"))
    )
    words_df = spark.range(1).select(
        explode(lit(["sometimes", "often", "once"])).alias("word")
    )
    tokens_df = words_df.withColumn(
        "token", sketch.tokens(array(xxhash64("word")))[0]
    ).orderBy("token")
    actual = tokens_df.select(
        "word", coalesce(sketch.lanes(col("token")), lit(0))
    ).collect()
    assert actual == [("once", 0), ("sometimes", 0), ("often", 2)]


def test_ascii_whitespace_separates_words_and_is_preserved(spark):
    rows = [
        (doc_id, f"a{space}b\nown{doc_id}{space}")
        for doc_id, space in enumerate(" \t\v\f\r\xa0")
    ]
    result_df = lines.deduplicate_lines(documents(spark, rows))
    expected = [
        "a b\nown0 ",
        "own1\t",
        "own2\v",
        "own3\f",
        "own4\r",
        "a\xa0b\nown5\xa0",
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_null_ids_sort_first_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (1, "shared\nmine\nmine"),
        (1, "shared\nmine\nmine"),
        (None, "shared"),
        (2, "mine\n" * 50_000 + "end"),
    ]
    result_df = lines.deduplicate_lines(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [
        (1, "mine"),
        (1, "mine"),
        (2, "end"),
        (None, "shared"),
    ]
    assert_conflicting_columns_preserved(result_df)


def test_heavily_duplicated_row_keeps_its_unique_lines(spark):
    rows = [(1, "a b c d e")] + [(2, "e d c b a\nits own line\n \n ")] * 300
    result_df = lines.deduplicate_lines(documents(spark, rows))
    assert (
        collect_sorted_tuples(result_df, "doc_id", "text")
        == [(1, "a b c d e")] + [(2, "its own line\n \n ")] * 300
    )


@pytest.mark.parametrize("threshold", ["0.8", "0.3"])
def test_finds_matches_across_size_class_boundaries(spark, threshold):
    texts = []
    for size in [
        *range(2, 20),
        31,
        32,
        33,
        39,
        63,
        64,
        65,
        78,
        127,
        128,
        129,
        158,
        256,
        300,
    ]:
        min_overlap = math.ceil(size * Fraction(threshold))
        for overlap in (min_overlap, min_overlap - 1):
            pair = [words(f"s{size}_{overlap}_", 0, stop) for stop in (size, overlap)]
            texts += pair if size % 2 else pair[::-1]
    rows = list(enumerate(texts))
    result_df = lines.deduplicate_lines(documents(spark, rows), float(threshold))
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "removed_lines"
    ) == brute_force(rows, Fraction(threshold))


def test_empty_table(spark):
    assert lines.deduplicate_lines(documents(spark, [])).isEmpty()
