"""Spark session configuration that the library depends on."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # Required to parse documents with duplicate JSON keys. The last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Spark's default, INT96, has no statistics and is not marked as UTC for other readers.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

DEFAULT_SETTINGS = {
    # Feed data compresses about 30x, so even a small file or shuffle block is expensive to process.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # A row can hold a 1 MB document, so the default batch of 4,096 rows would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# A status row takes about 5 bytes in a file, 30 in a shuffle and over 100 in a task's memory.
FEED_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
FILE_BYTES_PER_PARTITION = 4 * 2**20
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# These settings get a default that scales with the cluster size.
TASK_COUNT_SETTINGS = [
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
]


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus defaults for any settings the caller has not configured."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    _apply_defaults(
        spark,
        DEFAULT_SETTINGS
        | dict.fromkeys(TASK_COUNT_SETTINGS, _get_default_task_count(spark)),
    )
    return spark


def _apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting and restore its previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def tune_session_for_scan(df: DataFrame) -> DataFrame:
    """Tune the session for a scan of feed files, so that a larger table gets more tasks rather than larger ones.

    The initial shuffle partition count is only ever increased. Adaptive query execution (AQE) coalesces small ones.
    """
    spark = df.sparkSession
    _apply_defaults(spark, FEED_SETTINGS)
    required_partitions = (
        int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
        // FILE_BYTES_PER_PARTITION
    )
    if required_partitions > get_shuffle_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, str(required_partitions))
    return df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset, and gets one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docklake-"))
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _get_default_task_count(spark: SparkSession) -> str:
    """Return two tasks per core, with a minimum of 200 on a cluster because it may still be adding executors."""
    task_count = 2 * spark.sparkContext.defaultParallelism
    return str(task_count if is_local(spark) else max(task_count, 200))


def get_session(app_name: str = "docklake") -> SparkSession:
    """Get or create a configured SparkSession. The master and resources come from ``spark-submit``."""
    return configure_session(SparkSession.builder.appName(app_name).getOrCreate())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all to finish and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
