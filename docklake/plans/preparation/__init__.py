"""Queries that transform the raw history into analysis-ready tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from docklake.functions.clock import utc_date
from docklake.jobs import derived, mart
from docklake.operators import enrichment
from docklake.operators.periods import split_by_time
from docklake.schemas import STATION_KEY
from docklake.sources.dataset import Dataset
from docklake.sources.scratch import create_output_dir

_STOCK_COLUMNS = [*STATION_KEY, "snapshot_ts", "num_bikes_available"]


def status_deduplicated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated staging table with one row per station and feed timestamp."""
    return derived.stage_deduplicated(
        Dataset(spark, data_dir).status, output or create_output_dir(spark, "staging")
    )


def status_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the system's local time to each status row."""
    data = Dataset(spark, data_dir)
    return enrichment.with_local_time(data.status.select(_STOCK_COLUMNS), data.registry)


def status_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each status row with the station details as of that day."""
    data = Dataset(spark, data_dir)
    return enrichment.with_station_details(
        data.status.select(*_STOCK_COLUMNS, "num_docks_available"), data.information
    )


def status_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular polls to a 30-minute time series per station, preserving gaps."""
    return enrichment.resample(Dataset(spark, data_dir).status)


def station_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 station dimension by merging station information in two chronological batches."""
    root = output or create_output_dir(spark, "history")
    for batch_df in split_by_time(Dataset(spark, data_dir).information, 2):
        history = derived.merge_station_history(batch_df, root)
    return history


def station_current_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each station's latest state from three interleaved batches, then replay the first batch."""
    status = Dataset(spark, data_dir).status
    root = output or create_output_dir(spark, "current")
    row_batch_id = dayofmonth(utc_date()) % 3
    for batch_id in (0, 1, 2, 0):
        current_state = derived.upsert_current_state(
            status.filter(row_batch_id == batch_id), root
        )
    return current_state


def station_daily_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate, clean and enrich the history, and publish one row per station and local day."""
    data = Dataset(spark, data_dir)
    return mart.build_station_days(
        data.status,
        data.information,
        data.registry,
        output or create_output_dir(spark, "mart"),
    )
