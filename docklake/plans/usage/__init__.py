"""Queries on station usage and availability."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docklake.jobs import derived
from docklake.operators import activity, availability
from docklake.operators.periods import on_dates
from docklake.schemas import STATUS_SCHEMA
from docklake.sources.dataset import Dataset
from docklake.sources.scratch import create_output_dir


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each station's daily arrivals and departures from changes in its bike count."""
    return activity.net_flow(Dataset(spark, data_dir).status)


def daily_activity_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily summary per system, then backfill the legacy files and overwrite only the affected days."""
    data = Dataset(spark, data_dir)
    root = output or create_output_dir(spark, "activity")
    status = data.status
    backfill = data.legacy_status.select(STATUS_SCHEMA.names)
    derived.refresh_daily_activity(status, partial(on_dates, status), root)
    return derived.refresh_daily_activity(
        backfill, partial(on_dates, status.unionByName(backfill)), root
    )


def rebalancing_events(
    spark: SparkSession, data_dir: str, min_bikes: int = activity.MIN_REBALANCING_BIKES
) -> DataFrame:
    """List sudden changes in bike count that suggest operator rebalancing."""
    return activity.detect_stock_jumps(Dataset(spark, data_dir).status, min_bikes)


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each system's five busiest stations per day."""
    return activity.busiest_stations(Dataset(spark, data_dir).status)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every period in which a station had no bikes or no free docks."""
    return availability.find_stockout_episodes(Dataset(spark, data_dir).status)


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each station was available for rentals and returns per day."""
    return availability.compute_service_time(Dataset(spark, data_dir).status)


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's typical bike count by local weekday and hour."""
    data = Dataset(spark, data_dir)
    return availability.weekly_profile(data.status, data.registry)


def fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each system's docked bikes, e-bike share and bikes in use."""
    return availability.compute_fleet_totals(Dataset(spark, data_dir).status)


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate availability by region and day, with subtotals and a grand total."""
    data = Dataset(spark, data_dir)
    return availability.region_rollup(data.status, data.information)
