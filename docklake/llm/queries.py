"""Corpus operators with their production settings. Each query takes a SparkSession and a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from docklake.llm import (
    chat,
    jaccard,
    language,
    lines,
    packing,
    pieces,
    ranking,
    rules,
    search,
    sharding,
)
from docklake.llm.tables import read, get_tokenizer_path
from docklake.sources.scratch import materialize

SHARDS = 16
SEQUENCE_TOKENS = 1_024
END_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def _in_fold(fold: int, num_folds: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, 4))
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then compute digests of the turns and loss mask parsed back from the output."""
    return chat.digest_formatted_conversations(chat.format_conversations(conversations))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text with its loss mask."""
    return chat.format_conversations(read(spark, data_dir, "conversations"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count its direct matches."""
    return jaccard.jaccard_join(read(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes all quality rules."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return rules.apply_quality_rules(docs).drop("text", "failed_rule")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels of the 20% marked ``held_out`` are excluded from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = ranking.fit_quality_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = ranking.score_documents(docs, model).select("doc_id", "strength")
    return ranking.classify_by_quantile(scored_df, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def jump_sharding(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its target shard after adding one shard."""
    text = coalesce("text", lit(""))
    sizes_df = read(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    sharded_df = sharding.assign_shards(
        materialize(sharding.plan_resharding(sizes_df, shards + 1)), shards
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def exact_top_k(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` matches by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = materialize(
        search.quantize(read(spark, data_dir, "embeddings"), scale=64)
    )
    return search.top_k_search(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line, and report the removed lines per document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return lines.deduplicate_lines(docs).withColumn(
        "n_removed", size("removed_lines").cast("long")
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    vocabulary = pieces.Vocabulary.load(
        get_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)
    )
    encoded_df = pieces.encode_pieces(
        read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return pieces.decode_pieces(encoded_df, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document chunk to a packed sequence, replacing its token ids with a checksum."""
    chunks_df = packing.tokenize_and_split(
        docs, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_ID, SEQUENCE_TOKENS
    )
    return packing.pack_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences using best-fit bin packing."""
    return build_packing_plan(read(spark, data_dir, "documents"), tokenizer_dir)
