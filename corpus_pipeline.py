"""Build packed training sequences from raw documents: filter by language and quality, deduplicate, and pack.

Each stage takes the session, the previous stage's output, and the dataset directory, whose ``documents`` and
``labels`` tables are used to train the two models. All stages but the last return the ``documents`` columns and
drop any others. The logic depends only on ``doc_id`` and ``text``, so the other columns may be null. Empty input
produces empty output. Texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from docklake.llm import jaccard, language, lines, queries, ranking
from docklake.llm.memory import release_freed_memory
from docklake.llm.tables import DOCUMENT_COLUMNS, read
from docklake.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language is at least as likely as all other languages combined.

    Null texts and texts with no letters are dropped. Duplicate rows get the same result. A null ``lang`` is imputed.
    """
    model = language.fit_language_model(read(spark, sf_dir, "documents"))
    predictions = language.identify_languages(docs.select(DOCUMENT_COLUMNS), model)
    accepted = predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts above the score quantile that best fits the labels, without splitting ties. Drop texts with no words."""
    model = ranking.fit_quality_model(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    classified = ranking.classify_by_quantile(
        ranking.score_documents(docs.select(DOCUMENT_COLUMNS), model), model
    )
    return classified.filter(col("predicted") == 1).select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and empty texts pass through, and duplicate rows are kept.
    """
    # This stage needs the most JVM memory, and the JVM runs on the same host as this process.
    release_freed_memory()
    cleaned = lines.deduplicate_lines(docs.select(DOCUMENT_COLUMNS))
    remaining = cleaned.filter((size("removed_lines") == 0) | col("text").rlike(r"\S"))
    return remaining.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each cluster of exact and near duplicates. Texts with no words are always kept."""
    return jaccard.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the sequence packing plan, one row per chunk. Every row is packed, with null text treated as empty."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
