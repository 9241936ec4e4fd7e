"""Geospatial queries on stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docklake.operators import neighbourhood, proximity, rebalancing, trips
from docklake.sources.dataset import Dataset


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within walking distance, across all systems."""
    return proximity.nearest_stations(Dataset(spark, data_dir).information)


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into service areas by linking those within walking distance of each other."""
    return proximity.cluster_service_areas(Dataset(spark, data_dir).information)


def station_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable id to each renumbered station."""
    return proximity.resolve_stable_ids(Dataset(spark, data_dir).information)


def empty_station_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each snapshot in which a station was empty, find the nearest station with an available bike."""
    data = Dataset(spark, data_dir)
    return neighbourhood.find_fallback_stations(data.status, data.information)


def neighbor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation in bike availability between nearby stations."""
    data = Dataset(spark, data_dir)
    return neighbourhood.compute_neighbour_correlation(data.status, data.information)


def grid_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bike supply by grid cell and hour across all systems."""
    data = Dataset(spark, data_dir)
    return neighbourhood.grid_supply(data.status, data.information)


def flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trips between stations from departures, arrivals and distances."""
    data = Dataset(spark, data_dir)
    return trips.flow_matrix(data.status, data.information)


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short-distance bike moves to rebalance each system, based on its latest snapshot."""
    data = Dataset(spark, data_dir)
    return rebalancing.plan_moves(
        rebalancing.compute_station_balances(data.status, data.information)
    )
