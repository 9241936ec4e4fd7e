"""Queries that write the history to a new lake and exercise common read patterns."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from docklake.functions.clock import SECONDS_PER_DAY, periods_since_epoch
from docklake.jobs import compaction
from docklake.operators import inventory
from docklake.operators.periods import date_range
from docklake.plans import defaults
from docklake.schemas import STATUS, STATUS_SCHEMA
from docklake.sources.dataset import Dataset
from docklake.sources.lake import Lake
from docklake.sources.scratch import create_output_dir
from docklake.sources.tables import read_with_schema_evolution

STATION_COMPARISON_SQL = """
    WITH sides AS (
        SELECT system, date, station_id, 1 AS status_row, 0 AS info_row FROM raw_station_status
        UNION ALL
        SELECT system, date, station_id, 0, 1 FROM raw_station_information
    ),
    stations AS (
        SELECT system, date, station_id, sum(status_row) AS in_status, sum(info_row) AS in_info
        FROM sides
        GROUP BY system, date, station_id
    )
    SELECT system, date,
           sum(in_status) AS status_rows,
           sum(in_info) AS info_rows,
           count(station_id) FILTER (WHERE in_status > 0) AS status_stations,
           count(station_id) FILTER (WHERE in_info > 0) AS info_stations,
           count(station_id) FILTER (WHERE in_status > 0 AND in_info > 0) AS shared_stations
    FROM stations
    GROUP BY system, date
"""


def _build_time_of_day_filters(num_buckets: int) -> list[Column]:
    """Return predicates that split all rows into disjoint buckets by UTC time of day."""
    row_bucket = pmod(
        periods_since_epoch("snapshot_ts", SECONDS_PER_DAY // num_buckets),
        lit(num_buckets),
    )
    return [row_bucket == bucket for bucket in range(num_buckets)]


def lake_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history in two appends (before and after noon UTC) and summarize each partition."""
    data = Dataset(spark, data_dir)
    lake = Lake(spark, create_output_dir(spark, "lake"))
    for time_filter in _build_time_of_day_filters(2):
        lake.append_feeds(
            data.status.filter(time_filter), data.information.filter(time_filter)
        )
    return inventory.partitions(lake.read_feeds())


def lake_scan(
    spark: SparkSession,
    data_dir: str,
    systems: Collection[str] = defaults.SCAN_SYSTEMS,
    first_date: date = defaults.SCAN_FIRST_DATE,
    last_date: date = defaults.SCAN_LAST_DATE,
) -> DataFrame:
    """Write the status history and read back the given systems and dates using partition pruning."""
    lake = Lake(spark, create_output_dir(spark, "lake"))
    lake.append(STATUS, Dataset(spark, data_dir).status)
    return lake.read(STATUS, systems, date_range(first_date, last_date))


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status history as simulated six-hourly loads, then publish and summarize a compacted copy."""
    status = Dataset(spark, data_dir).status
    output_dir = create_output_dir(spark, "compaction")
    source = Lake(spark, f"{output_dir}/lake")
    for time_filter in _build_time_of_day_filters(4):
        source.append(STATUS, status.filter(time_filter))
    result = compaction.compact(source, f"{output_dir}/compacted")
    return (
        inventory.partitions({STATUS: result.edition.read(STATUS)})
        .select(
            *compaction.PARTITION_COLUMNS,
            "row_count",
            "snapshots",
            col("total").alias("bikes"),
        )
        .join(result.file_counts, compaction.PARTITION_COLUMNS)
    )


def lake_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status history and report each system's storage per snapshot and projected annual usage."""
    lake = Lake(spark, create_output_dir(spark, "lake"))
    lake.append(STATUS, Dataset(spark, data_dir).status)
    return inventory.compute_storage_usage(lake.read(STATUS))


def raw_views(
    spark: SparkSession, data_dir: str, query: str = STATION_COMPARISON_SQL
) -> DataFrame:
    """Write the history and run SQL over its views. The default query compares the stations in the two tables."""
    data = Dataset(spark, data_dir)
    lake = Lake(spark, create_output_dir(spark, "lake"))
    lake.append_feeds(data.status, data.information)
    return lake.sql(query)


def lake_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read status files with the legacy and current schemas as one table."""
    data = Dataset(spark, data_dir)
    return read_with_schema_evolution(
        spark, [data.path("status_legacy"), data.path(STATUS)], STATUS_SCHEMA
    )
