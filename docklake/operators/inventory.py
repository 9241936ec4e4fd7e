"""Lake inventory statistics. Multiple tables are passed keyed by name, as returned by ``Lake.read_feeds``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    when,
)

from docklake.schemas import INFORMATION, STATUS

PARTITION_KEY = ["table_name", "system", "date"]

# The column of each table whose sum serves as a control total.
_CONTROL_TOTAL_COLUMNS = {STATUS: "num_bikes_available", INFORMATION: "capacity"}


def summarize_stored_documents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and run, with its ``station_rows``, ``null_ids`` and control ``total``."""
    summaries = [
        df.groupBy(lit(name).alias("table_name"), "system", "snapshot_ts", "date").agg(
            count("*").alias("station_rows"),
            count_if(col("station_id").isNull()).alias("null_ids"),
            F.sum(_CONTROL_TOTAL_COLUMNS[name]).alias("total"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def partitions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and partition, with metrics for reconciling a copy against its source."""
    return (
        summarize_stored_documents(tables)
        .groupBy(PARTITION_KEY)
        .agg(
            F.sum("station_rows").alias("row_count"),
            F.sum("null_ids").alias("null_ids"),
            count("*").alias("snapshots"),
            F.max("snapshot_ts").alias("last_ts"),
            F.sum("total").alias("total"),
        )
    )


def compute_partition_growth(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each partition's initial row count and the number of rows added between two reads of the lake."""
    keys = [
        df.select(lit(name).alias("table_name"), "system", "date")
        for name, df in before.items()
    ]
    counts_before = (
        reduce(DataFrame.union, keys)
        .groupBy(PARTITION_KEY)
        .agg(count("*").alias("rows_before"))
    )
    return (
        partitions(after)
        .join(counts_before, PARTITION_KEY, "left")
        .fillna({"rows_before": 0})
        .select(
            *PARTITION_KEY,
            "rows_before",
            (col("row_count") - col("rows_before")).alias("rows_added"),
            "snapshots",
        )
    )


def compute_storage_usage(df: DataFrame) -> DataFrame:
    """Compute a lake table's file count and size per system, and project annual storage from the daily mean."""
    run_counts = df.groupBy(
        "system", "date", "_metadata.file_name", "_metadata.file_size", "snapshot_ts"
    ).count()
    is_first_in_file = (
        row_number().over(
            Window.partitionBy("system", "date", "file_name").orderBy("snapshot_ts")
        )
        == 1
    )
    total_bytes = F.sum("bytes")
    return (
        run_counts.withColumn("bytes", when(is_first_in_file, col("file_size")))
        .groupBy("system")
        .agg(
            count("bytes").alias("files"),
            F.sum("count").alias("row_count"),
            total_bytes.alias("bytes"),
            (total_bytes / count_distinct("snapshot_ts")).alias("bytes_per_snapshot"),
            (total_bytes / count_distinct("date") * 365).alias("bytes_per_year"),
        )
    )
