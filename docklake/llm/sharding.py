"""Stable sharding by jump consistent hashing (Lamping and Veach, 2014).

The shard depends only on the key and the shard count, so no lookup table is needed. When shards are added, rows move
only to the new shards, and only as many as are needed to rebalance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from docklake.llm.frames import add_row_numbers

# Multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each uint64 key. The vectorized loop runs until every key jumps past the last shard."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + np.uint64(1)
        next_shard = np.floor(
            (shard_ids[active_indices] + 1.0) * (2.0**31 / ((keys >> 33) + 1))
        )
        in_range = next_shard < num_shards
        keys = keys[in_range]
        active_indices = active_indices[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_for_key(key_column: str, num_shards: int) -> Column:
    """Return a key's zero-based shard. Keys of any type are hashed as strings, so 7 and "7" match. Nulls share a shard."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    jump_hash_udf = arrow_udf(
        lambda keys: pa.array(jump_hash(keys.to_numpy().view(np.uint64), num_shards)),
        "int",
    )
    return jump_hash_udf(xxhash64(col(key_column).cast("string")))


def assign_shards(
    df: DataFrame, num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within the shard, ordered by key.

    Only the key column is inspected, so others may be null, empty or very long. Rows with the same key, including
    duplicates, share a shard and get consecutive slots. Null keys sort first. A shard need not fit in a single task.
    """
    return add_row_numbers(
        df.withColumn("shard", shard_for_key(key_column, num_shards)),
        "slot",
        [key_column],
        within="shard",
    )


def plan_resharding(
    df: DataFrame, new_num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Add ``grown_shard``, each row's shard after scaling out to ``new_num_shards``: its current shard or a new one."""
    return df.withColumn("grown_shard", shard_for_key(key_column, new_num_shards))


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, key_column: str = "doc_id"
) -> None:
    """Write evenly sized Parquet files to ``<output_dir>/shard=<n>``. The directory must not already exist."""
    sharded_df = df.withColumn("shard", shard_for_key(key_column, num_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
