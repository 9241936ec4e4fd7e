from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from docklake.llm import sharding
from docklake.llm.frames import add_row_numbers
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted_tuples,
    with_conflicting_columns,
)

KEYS = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)


def get_expected_shard(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 100_000])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = [0, 2**64 - 1, *KEYS[:300].tolist()]
    expected = [get_expected_shard(key, shards) for key in keys]
    assert sharding.jump_hash(np.array(keys, np.uint64), shards).tolist() == expected


def test_shards_are_balanced_and_adding_shards_moves_minimal_keys():
    before = sharding.jump_hash(KEYS, 16)
    after = sharding.jump_hash(KEYS, 20)
    assert np.bincount(before) / len(KEYS) == pytest.approx(1 / 16, rel=0.08)
    assert after[after != before].min() == 16
    assert np.mean(after != before) == pytest.approx(4 / 20, rel=0.05)


def test_slots_are_contiguous_in_key_order_and_shard_depends_only_on_key(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = (
        [(doc_id, None) for doc_id in range(-100, 200)]
        + [(7, "")] * 150
        + [(None, "x" * 2_000_000), (None, "")]
    )
    sharded_df = sharding.assign_shards(
        with_conflicting_columns(documents(spark, rows)), 4
    )
    keys_by_shard = defaultdict(list)
    for shard, slot, key in sorted(
        collect_sorted_tuples(sharded_df, "shard", "slot", "doc_id")
    ):
        assert slot == len(keys_by_shard[shard])
        keys_by_shard[shard].append(-1_000 if key is None else key)
    assert sum(map(len, keys_by_shard.values())) == len(rows)
    assert all(keys == sorted(keys) for keys in keys_by_shard.values())
    assert sum(len(set(keys)) for keys in keys_by_shard.values()) == 301
    expected_shard = (
        spark.range(1)
        .select(lit("7").alias("key"))
        .select(sharding.shard_for_key("key", 4))
        .first()[0]
    )
    assert 7 in keys_by_shard[expected_shard]
    assert_conflicting_columns_preserved(sharded_df)


def test_row_numbering_splits_skewed_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(8_000, numPartitions=8).select(
        when(col("id") % 10 == 0, col("id")).alias("key")
    )
    numbered_df = add_row_numbers(skewed_df, "number", ["key"])
    assert sorted(collect_sorted_tuples(numbered_df, "number")) == [
        (number,) for number in range(8_000)
    ]
    assert (
        max(
            count
            for _, count in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        < 4_000
    )


def test_writes_every_row_to_its_shard_partition(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(50)])
    sharding.write_shards(docs_df, str(tmp_path / "out"), 4)
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_tuples(
        written_df, "doc_id", "shard"
    ) == collect_sorted_tuples(
        sharding.plan_resharding(docs_df, 4), "doc_id", "grown_shard"
    )


def test_empty_table(spark):
    assert sharding.assign_shards(documents(spark, []), 16).isEmpty()
