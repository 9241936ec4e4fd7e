import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from docklake.llm import language, queries
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, rng.randint(5, 80), lang), lang)
        for lang in SYLLABLES
        for _ in range(30)
    ]
    invalid_rows = [(1, None, "aa"), (2, "123", "digits"), (3, "ka ki", None)]
    return language.fit_language_model(
        with_conflicting_columns(documents(spark, rows + rows[:9] + invalid_rows)),
        landmarks=24,
    )


def test_kernel_counts_shared_distinct_ngrams_of_every_length():
    texts = ["Abab ab", "ba", "да не да", "abab ab", "x"]

    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - size + 1)
        }

    expected = [
        [
            len(extract_ngrams(a) & extract_ngrams(b))
            / (len(extract_ngrams(a)) * len(extract_ngrams(b))) ** 0.5
            for b in texts[:3]
        ]
        for a in texts
    ]
    assert language.Landmarks(texts[:3], 3).kernel(pa.array(texts)) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    rng = random.Random(2)
    rows = [
        (None, generate_text(rng, 12, lang), lang)
        for lang in ("aa", "bb")
        for _ in range(6)
    ]
    fitted_model = language.fit_language_model(
        documents(spark, rows), landmarks=12, ridge=0.5
    )
    train_texts = [text for _, text, _ in rows]
    test_texts = pa.array([generate_text(rng, 9, "aa"), generate_text(rng, 9, "bb")])
    basis = language.Landmarks(train_texts, 4)
    coefficients = np.linalg.solve(
        basis.kernel(pa.array(train_texts)) + 0.5 * np.eye(12),
        np.repeat(np.eye(2), 6, axis=0),
    )
    scores = language.multiply_presence_matrix(
        test_texts, 4, fitted_model.grams, fitted_model.weights.__getitem__
    )
    assert scores == pytest.approx(basis.kernel(test_texts) @ coefficients, abs=1e-4)


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 6, lang).upper(), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows += [(None, "1 " * 300_000 + generate_text(rng, 50, "cc"), "cc")] * 2
    predictions_df = language.identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    assert model.languages == sorted(SYLLABLES)
    assert [
        pair
        for pair in collect_sorted_tuples(predictions_df, "lang", "lang_pred")
        if pair[0] != pair[1]
    ] == []
    assert [
        0.5 < score <= 1 for (score,) in collect_sorted_tuples(predictions_df, "score")
    ] == [True] * len(rows)
    assert_conflicting_columns_preserved(predictions_df, "score")


def test_text_without_letters_is_undetermined_and_unknown_script_scores_low(
    spark, model
):
    texts = [None, "", " \n", "12 ! 🦩", "漢字仮名交文"]
    predictions_df = language.identify_languages(
        documents(spark, enumerate(texts)), model
    )
    *undetermined_rows, (_, predicted_lang, score) = collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "score"
    )
    assert undetermined_rows == [(doc_id, "und", 0.0) for doc_id in range(4)]
    assert predicted_lang in SYLLABLES and score < 0.5


def test_ties_resolve_to_first_language():
    tied_model = language.LanguageModel(
        ["aa", "bb"], 2, np.zeros(1, np.uint32), np.zeros((1, 2), np.float32)
    )
    assert tied_model.predict(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "aa", "score": 0.5}
    ]


def test_empty_tables(spark, model):
    assert language.identify_languages(documents(spark, []), model).isEmpty()
    empty_model = language.fit_language_model(documents(spark, []))
    assert collect_sorted_tuples(
        language.identify_languages(documents(spark, [(1, "ka")]), empty_model),
        "lang_pred",
    ) == [("und",)]


def test_held_out_accuracy_on_sample(spark, datasets):
    data_dir = str(datasets / "sf0.01")
    predictions_df = queries.language_id(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.98
    )
