"""Join helpers for skewed keys.

Choose a helper based on the large side of the join:

* raw rows with any number of duplicates: :func:`salted_join`, or :func:`bloom_filter_join` if few have a match
* pre-aggregated rows: a plain join with :func:`with_join_hint`, :func:`lookup_side` or :func:`splittable`
* rows with high fan-out: :func:`bucket_join`
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from docklake.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.docklake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

ROWS_PER_SALT = 5_000_000
ROWS_PER_SHARD = 1_000

# Width of the word index in bits: a Bloom filter has at most 2**n 64-bit words.
_BLOOM_FILTER_WORD_BITS = 20


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a stored table's uncompressed size is within ``spark.docklake.broadcastLimitBytes``.

    Spark's own estimate uses file size, which for these tables can be a hundred times smaller.
    The schema must be flat, except for numeric arrays.
    """
    row_bytes = lit(8 * (len(table.columns) + 1)).cast("long")
    for field in table.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += 8 * coalesce(array_size(field.name), lit(0))
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def with_join_hint(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the stored table fits, otherwise a sort-merge join so Spark can split hot keys."""
    return table.hint("broadcast" if fits_broadcast(table) else "merge")


def lookup_side(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize a derived table and apply :func:`with_join_hint` for a join with a much larger table."""
    return with_join_hint(materialize(rows, within))


def splittable(summary: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back on its grouping keys, which may be skewed.

    Otherwise Spark would reuse the aggregate's partitioning for the join and could not split a hot key.
    """
    return summary.hint("rebalance")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_equal: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a stored table (inner, left, semi or anti), broadcasting the table if it fits.

    Otherwise both sides are shuffled, and keys with more than ``ROWS_PER_SALT`` rows are salted across tasks.
    Adaptive query execution (AQE) misses this skew because it compares compressed sizes and duplicates compress
    very well. Counting the keys takes an extra scan unless ``key_counts`` provides the ``count`` per key.
    """
    keys = list(keys)
    if fits_broadcast(table):
        table = table.hint("broadcast")
    else:
        key_counts = df.groupBy(keys).count() if key_counts is None else key_counts
        df, table = _with_salt(df, table, keys, key_counts)
        keys.append("salt")
    key_aliases = {key: f"other_{key}" for key in keys}
    key_pairs = [(col(key), col(alias)) for key, alias in key_aliases.items()]
    condition = [
        left.eqNullSafe(right) if nulls_equal else left == right
        for left, right in key_pairs
    ]
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        "salt", *key_aliases.values()
    )


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key_hash`` may be in ``hashes`` and definite non-matches.

    The hashes are broadcast as a Bloom filter of bounded size. The false positive rate grows with the number
    of hashes, reaching about 1% at five million.
    """

    def word_index(value: Column) -> Column:
        return shiftrightunsigned(value, 64 - _BLOOM_FILTER_WORD_BITS)

    def bitmask(value: Column) -> Column:
        offsets = (
            shiftright(value, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
        )
        bit1, bit2, bit3 = (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in offsets
        )
        return bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    hash_col = col("key_hash")
    bloom = (
        hashes.toDF("key_hash")
        .groupBy(word_index(hash_col).alias("word"))
        .agg(bit_or(bitmask(hash_col)).alias("set_bits"))
    )
    probed = df.withColumn("key_hash", key_hash).join(
        materialize(bloom).hint("broadcast"),
        word_index(hash_col) == col("word"),
        "left",
    )
    might_match = (
        col("set_bits").bitwiseAND(bitmask(hash_col)).eqNullSafe(bitmask(hash_col))
    )
    return probed.filter(might_match).select(df.columns), probed.filter(
        ~might_match
    ).select(df.columns)


def bloom_filter_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_equal: bool = False,
) -> DataFrame:
    """Run a :func:`salted_join` that shuffles only rows passing a Bloom filter. The join key types must match."""
    if fits_broadcast(table):
        return salted_join(df, table, keys, how, nulls_equal)
    key_hash = xxhash64(*keys)
    candidates, unmatched = split_by_bloom_filter(df, key_hash, table.select(key_hash))
    joined = salted_join(candidates, table, keys, how, nulls_equal)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def _with_salt(
    df: DataFrame, table: DataFrame, keys: list[str], key_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``salt`` to each row of ``df`` and replicate each row of ``table`` for every salt of its key.

    The salt is derived from the input partition id, so a retried task distributes its rows the same way.
    """
    key_hash = xxhash64(*keys)
    skewed_groups = key_counts.filter(col("count") > ROWS_PER_SALT).groupBy(
        key_hash.alias("hot_key")
    )
    hot_keys = lookup_side(
        skewed_groups.agg(ceil(F.sum("count") / ROWS_PER_SALT).alias("salts"))
    )
    num_salts = coalesce("salts", lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return rows.join(hot_keys, key_hash == col("hot_key"), "left").select(
            *rows.columns, salt.alias("salt")
        )

    all_salts = explode(sequence(lit(0), num_salts - 1))
    return add_salt(df, pmod(spark_partition_id(), num_salts)), add_salt(
        table, all_salts
    ).hint("merge")


def bucket_join(
    probes: DataFrame, members: DataFrame, keys: Sequence[str], member_id: Column
) -> DataFrame:
    """Join each probe row to the members of its bucket, sharding large buckets across tasks."""
    probes, members = with_shards(probes, members, keys, member_id)
    return probes.join(members.hint("merge"), [*keys, "shard"]).drop("shard")


def with_shards(
    probes: DataFrame, members: DataFrame, keys: Sequence[str], member_id: Column
) -> tuple[DataFrame, DataFrame]:
    """Add ``shard`` as an extra join key to both sides of a bucket join.

    AQE detects skew from a join's input size, so it misses small buckets with high fan-out. Buckets are
    therefore counted and split into shards of about ``ROWS_PER_SHARD`` members, and each probe row is
    replicated to every shard of its bucket. Smaller buckets have one shard and incur no replication.
    """
    keys = list(keys)
    shard_counts = members.groupBy(keys).agg(
        ceil(count("*") / ROWS_PER_SHARD).alias("shards")
    )
    num_shards = coalesce("shards", lit(1))
    hot_keys = splittable(shard_counts.filter(col("shards") > 1))
    members = members.join(hot_keys, keys, "left").withColumn(
        "shard", pmod(xxhash64(member_id), num_shards)
    )
    probes = probes.join(hot_keys, keys, "left").withColumn(
        "shard", explode(sequence(lit(0), num_shards - 1))
    )
    return probes.drop("shards"), members.drop("shards")
