"""Test queries against independently computed results on the sample tables, and check package isolation."""

import zlib
from pathlib import Path

import duckdb

from docklake import llm
from docklake.llm import queries
from docklake.llm.__main__ import main
from tests.llm.corpus import sort_rows, collect_sorted_tuples

PACKAGE = Path(llm.__file__).parent


def test_top_k_search_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql((PACKAGE / "exact_top_k.sql").read_text()).fetchall()
    assert collect_sorted_tuples(queries.exact_top_k(spark, sample)) == sort_rows(
        expected
    )


def test_shard_manifest_covers_all_documents_and_reassigns_only_to_new_shard(
    spark, sample
):
    manifest_df = queries.jump_sharding(spark, sample)
    texts = collect_sorted_tuples(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    expected = (
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    )
    assert collect_sorted_tuples(
        manifest_df, "doc_id", "size", "text_crc32"
    ) == sort_rows(expected)
    assert {
        new_shard
        for shard, new_shard in collect_sorted_tuples(
            manifest_df, "shard", "grown_shard"
        )
        if new_shard != shard
    } == {queries.SHARDS}


def test_cli_saves_complete_result(spark, sample, tmp_path):
    main(["chat_formatting", f"--data={sample}", f"--save={tmp_path}/chats"])
    conversations_df = (
        spark.read.parquet(f"{sample}/conversations.parquet")
        .select("conv_id")
        .distinct()
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/chats"), "conv_id"
    ) == collect_sorted_tuples(conversations_df)


def test_other_modules_do_not_depend_on_llm_package():
    other_modules = (
        path for path in PACKAGE.parent.rglob("*.py") if PACKAGE not in path.parents
    )
    assert [path for path in other_modules if "docklake.llm" in path.read_text()] == []
