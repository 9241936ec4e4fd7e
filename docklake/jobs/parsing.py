"""Checkpoint a load's parsed documents until it finishes, so that a restart does not have to parse them again.

Checkpoints are hidden directories in the lake, named after the load's runs. A successful load removes the one it created.
An interrupted load's checkpoint remains even after reuse, and can be deleted whenever no load is running.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from docklake import __version__
from docklake.operators import admission
from docklake.operators.joins import fits_broadcast, split_by_bloom_filter
from docklake.schemas import RUN_KEY
from docklake.sources import files
from docklake.sources.lake import Lake
from docklake.sources.tables import balance

# Splits are skewed: one row group can take a minute to parse and the next split no time, so too few leave most cores idle.
_MIN_SPLITS_PER_CORE = 4


@contextmanager
def examined_documents(
    lake: Lake, payloads: DataFrame, runs: DataFrame
) -> Iterator[DataFrame]:
    """Yield the checkpointed result of ``admission.examine`` for the documents of ``runs``, and possibly a few others.

    An interrupted load's checkpoint is reused only if this library version built it from exactly the same documents.
    """
    spark = lake.spark
    checkpoint_name = (
        f"_parsed-{_compute_checksum(runs, xxhash64(*RUN_KEY, lit(__version__)))}"
    )
    for existing_path in files.list_paths_with_prefix(
        spark, lake.root, f"{checkpoint_name}-"
    ):
        if files.exists(spark, f"{existing_path}/whole"):
            checkpoint = spark.read.parquet(files.escape_glob(f"{existing_path}/whole"))
            if _compute_checksum(checkpoint, col("digest")) == _compute_checksum(
                _filter_by_runs(payloads, runs), admission.payload_digest()
            ):
                yield checkpoint
                return
    parsed = admission.examine(
        _filter_by_runs(balance(payloads, _MIN_SPLITS_PER_CORE), runs)
    )
    checkpoint_dir = files.ManagedDirectory(spark, lake.root, checkpoint_name)
    try:
        parsed.write.parquet(f"{checkpoint_dir.path}/draft")
        files.publish(
            spark, f"{checkpoint_dir.path}/draft", f"{checkpoint_dir.path}/whole"
        )
    except BaseException:
        checkpoint_dir.remove()
        raise
    yield spark.read.schema(parsed.schema).parquet(
        files.escape_glob(f"{checkpoint_dir.path}/whole")
    )
    checkpoint_dir.remove()


def _filter_by_runs(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    if fits_broadcast(runs):
        return payloads.join(runs.hint("broadcast"), RUN_KEY, "left_semi")
    # Parsing the Bloom filter's few false positives (finished runs) is cheaper than shuffling all bodies to drop them.
    return split_by_bloom_filter(
        payloads, xxhash64(*RUN_KEY), runs.select(xxhash64(*RUN_KEY))
    )[0]


def _compute_checksum(df: DataFrame, row_hash: Column) -> str:
    """Compute an order-independent checksum from the row count and the sum of the row hashes."""
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
