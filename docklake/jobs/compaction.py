"""Compact the small files left by frequent loads into a separate copy. The source lake is never rewritten."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, least, lit, pmod, xxhash64

from docklake.operators.joins import with_join_hint
from docklake.schemas import STATUS
from docklake.sources.compacted import INDEX_TABLE, INDEX_SCHEMA, CompactedLake
from docklake.sources.lake import Lake, write_partitions
from docklake.sources.scratch import materialize, working_folder
from docklake.sources.tables import empty_table

PARTITION_COLUMNS = ["system", "date"]
ROWS_PER_FILE = 20_000_000


class CompactionError(RuntimeError):
    """The compacted copy's row counts do not match the source, so it was not published."""


@dataclass(frozen=True)
class CompactionResult:
    """The published version, per-partition ``files_before`` and ``files_after``, and the rewritten partition count."""

    edition: CompactedLake
    file_counts: DataFrame
    rewritten: int


class _StagedVersion(Lake):
    """An unpublished version whose partitions are written directly under its root directory."""

    def path(self, table: str) -> str:
        return self.root


def partition_sizes(rows: DataFrame) -> DataFrame:
    """Return the ``row_count`` and number of data ``files`` for each partition of a table read from a lake."""
    grouped = rows.select(*PARTITION_COLUMNS, "_metadata.row_index").groupBy(
        PARTITION_COLUMNS
    )
    return grouped.agg(
        count("*").alias("row_count"),
        count_if(col("row_index") == 0).cast("int").alias("files"),
    )


def get_latest_version(
    spark: SparkSession, target: str, table: str = STATUS
) -> CompactedLake | None:
    version = CompactedLake(spark, target).editions(table).newest_number()
    return CompactedLake(spark, target, {table: version}) if version else None


def compact(
    source: Lake, target: str, table: str = STATUS, rows_per_file: int = ROWS_PER_FILE
) -> CompactionResult:
    """Publish a copy of ``table`` with one file per partition, or one per ``rows_per_file`` rows in large partitions.

    Source files are immutable, so file counts and sizes identify the partitions changed since the latest version.
    Only those are read and rewritten, with their schemas merged. The new version is published only once their row
    counts match the source. If no partition has changed, nothing is written.
    """
    spark = source.spark
    compacted_lake = CompactedLake(source.spark, target)
    versions = compacted_lake.editions(table)
    with working_folder(spark, "compaction") as temp_dir:
        grouped_files = source.list_files(table).groupBy(PARTITION_COLUMNS)
        stats = grouped_files.agg(
            count("*").cast("int").alias("files_before"),
            F.sum("length").alias("bytes_before"),
        )
        stats, previous_index = materialize(stats, temp_dir), compacted_lake.index(
            table
        )
        changed = stats.join(previous_index, stats.columns, "left_anti")
        stale = changed.select(
            *PARTITION_COLUMNS, _is_single_split(spark).alias("whole")
        ).collect()
        if (
            stale
            or not versions.newest_number()
            or stats.count() != previous_index.count()
        ):
            with versions.draft() as staging_dir:
                rewritten = _rewrite_partitions(
                    source,
                    _StagedVersion(spark, staging_dir),
                    table,
                    stale,
                    rows_per_file,
                    temp_dir,
                )
                index_updates = changed.join(
                    rewritten, PARTITION_COLUMNS, "left"
                ).fillna(0)
                index_updates = index_updates.withColumn(
                    "held_by", lit(versions.newest_number() + 1)
                )
                index = previous_index.join(
                    stats, stats.columns, "left_semi"
                ).unionByName(index_updates)
                index.select(INDEX_SCHEMA.names).hint("rebalance").write.parquet(
                    f"{staging_dir}/{INDEX_TABLE}"
                )
    version = get_latest_version(spark, target, table)
    return CompactionResult(
        version,
        version.index(table).select(*PARTITION_COLUMNS, "files_before", "files_after"),
        len(stale),
    )


def _is_single_split(spark: SparkSession) -> Column:
    """Return whether a partition is a single file that is too small for Spark to split across tasks."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    min_split_bytes = min(
        sql_conf.filesOpenCostInBytes(), sql_conf.filesMaxPartitionBytes()
    )
    return (col("files_before") == 1) & (col("bytes_before") <= min_split_bytes)


def _rewrite_partitions(
    source: Lake,
    staging: Lake,
    table: str,
    stale: list[Row],
    rows_per_file: int,
    temp_dir: str,
) -> DataFrame:
    """Rewrite the stale partitions, validate their row counts, and return ``row_count`` and ``files_after`` for each.

    A single-split partition (flagged ``whole``) is read and written by the same task, avoiding a shuffle.
    """
    if not stale:
        return empty_table(source.spark, INDEX_SCHEMA).select(
            *PARTITION_COLUMNS, "row_count", "files_after"
        )
    scans = {
        single_split: source.read_partitions(
            table,
            [(row.system, row.date) for row in stale if row.whole == single_split],
        )
        for single_split in {row.whole for row in stale}
    }
    source_sizes = materialize(
        reduce(DataFrame.union, map(partition_sizes, scans.values())), temp_dir
    )
    if False in scans:
        scans[False] = _regroup(scans[False], source_sizes, rows_per_file).select(
            scans[False].columns
        )
    write_partitions(
        reduce(DataFrame.union, scans.values()), staging.root, PARTITION_COLUMNS
    )
    staged_sizes = partition_sizes(staging.read_all_layouts(table)).toDF(
        *PARTITION_COLUMNS, "rows_after", "files_after"
    )
    comparison = materialize(
        source_sizes.join(staged_sizes, PARTITION_COLUMNS, "full"), temp_dir
    )
    mismatch = comparison.filter("row_count IS DISTINCT FROM rows_after").first()
    if mismatch:
        raise CompactionError(
            f"the copy of {table} has other row counts than the source: {mismatch}"
        )
    return comparison.select(*PARTITION_COLUMNS, "row_count", "files_after")


def _regroup(rows: DataFrame, sizes: DataFrame, rows_per_file: int) -> DataFrame:
    """Shuffle each table partition to one task, salting large ones across tasks by file name and row index."""
    num_buckets = least(ceil(col("row_count") / rows_per_file), col("files")).alias(
        "pieces"
    )
    large_partitions = with_join_hint(
        sizes.select(*PARTITION_COLUMNS, num_buckets).filter(col("pieces") > 1)
    )
    return (
        rows.select("*", "_metadata.file_name", "_metadata.row_index")
        .join(large_partitions, PARTITION_COLUMNS, "left")
        .withColumn("piece", pmod(xxhash64("file_name", "row_index"), "pieces"))
        .repartition(*PARTITION_COLUMNS, "piece")
    )
