import pytest
from pyspark.sql.functions import lit, min_by

import corpus_pipeline
from docklake.llm.tables import DOCUMENT_COLUMNS
from docklake.sources.scratch import materialize
from tests.llm.corpus import documents, collect_sorted_tuples, with_conflicting_columns

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(datasets):
    return str(datasets / "sf0.01")


@pytest.fixture(scope="module")
def clean(spark, folder):
    """Return the word lists of three unrelated high-quality documents."""
    high_quality_df = spark.read.parquet(f"{folder}/labels.parquet").filter(
        "quality = 1"
    )
    docs_df = (
        spark.read.parquet(f"{folder}/documents.parquet")
        .join(high_quality_df, "doc_id")
        .filter("n_chars BETWEEN 1500 AND 3000")
    )
    texts_df = docs_df.groupBy("lang").agg(min_by("text", "doc_id").alias("text"))
    return [text.split() for (text,) in collect_sorted_tuples(texts_df, "text")[:3]]


def wrap_words(words, words_per_line):
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


def test_each_stage_removes_only_targeted_content(spark, folder, clean):
    first_words, second_words, third_words = clean
    boilerplate = " ".join(first_words[:30])
    # The low-quality and duplicate documents are synthetic test data.
    rows = [
        (1, wrap_words(first_words, 30)),
        (2, f"{boilerplate}\n{wrap_words(second_words, 30)}"),
        *[(3, wrap_words(third_words, 30))] * 2,
        (10, None),
        (11, "1 2 3 " * 100_000),
        (20, "!! ".join(third_words).upper()),
        (30, wrap_words(first_words, 30)),
        (40, wrap_words(second_words, 70)),
    ]
    docs_df, remaining_ids = documents(spark, rows), []
    for stage in STAGES.values():
        assert docs_df.columns == DOCUMENT_COLUMNS
        previous_df, docs_df = docs_df, materialize(
            stage(spark, with_conflicting_columns(docs_df), folder)
        )
        remaining_ids.append(
            sorted(doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id"))
        )
    assert remaining_ids[:4] == [
        [1, 2, 3, 3, 20, 30, 40],
        [1, 2, 3, 3, 30, 40],
        [1, 2, 3, 3, 40],
        [1, 2, 3],
    ]
    assert set(remaining_ids[4]) == {1, 2, 3}
    expected_text = wrap_words(second_words, 30)
    assert collect_sorted_tuples(
        previous_df.filter("doc_id = 2 AND lang IS NOT NULL"), "text", "n_chars"
    ) == [(expected_text, len(expected_text))]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input_and_null_rows(spark, sample, name):
    assert STAGES[name](spark, documents(spark, []), sample).isEmpty()
    blank_df = documents(spark, [(None, None), (None, None), (1, "")])
    assert STAGES[name](spark, blank_df, sample).count() == (
        0 if name in ("language_id", "quality_classifier") else 3
    )


def test_run_packs_only_high_quality_sample_documents(spark, sample):
    packed_df = (
        corpus_pipeline.run(spark, sample)
        .select("doc_id", lit(1).alias("packed"))
        .distinct()
    )
    labelled_df = (
        spark.read.parquet(f"{sample}/labels.parquet")
        .join(packed_df, "doc_id", "left")
        .fillna(0)
    )
    retention_rates = dict(labelled_df.groupBy("quality").avg("packed").collect())
    assert retention_rates[0] == 0 and retention_rates[1] > 0.8
