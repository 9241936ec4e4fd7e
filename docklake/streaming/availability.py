"""Hourly availability per system, updated incrementally from status rows that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from docklake.functions.clock import utc_date, utc_hour
from docklake.operators.series import filter_valid_stock
from docklake.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STATION_KEY,
    STRING,
    TIMESTAMP,
    table_schema,
)
from docklake.streaming.hourly import HourlyJob


def compute_hourly_availability(status_df: DataFrame) -> DataFrame:
    """Compute reading, station and empty-reading counts and mean available bikes per system and UTC hour.

    A single shuffle colocates each station's readings for an hour, and no step sorts or collects them.
    """
    bikes = col("bikes")
    return (
        filter_valid_stock(status_df)
        .select(*STATION_KEY, "snapshot_ts", "num_bikes_available", utc_hour())
        .repartition(*STATION_KEY, "hour_ts")
        .groupBy(*STATION_KEY, "hour_ts", "snapshot_ts")
        .agg(F.max("num_bikes_available").alias("bikes"))
        .groupBy(*STATION_KEY, "hour_ts")
        .agg(
            count("*").alias("readings"),
            count_if(bikes == 0).alias("empty"),
            F.sum(bikes).alias("bikes"),
        )
        .groupBy("system_key", "hour_ts")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("stations"),
            F.sum("empty").alias("empty_readings"),
            (F.sum(bikes) / F.sum("readings")).alias("mean_bikes"),
        )
    )


class HourlyAvailability(HourlyJob):
    """Maintains the output of :func:`compute_hourly_availability` as a table.

    A row, however late, may increase the bike count of a reading that was already aggregated.
    """

    fact_schema = table_schema(
        system_key=STRING,
        station_id=STRING,
        snapshot_ts=TIMESTAMP,
        num_bikes_available=INT,
        date=DATE,
    )
    hour_schema = table_schema(
        system_key=STRING,
        hour_ts=TIMESTAMP,
        readings=LONG,
        stations=LONG,
        empty_readings=LONG,
        mean_bikes=DOUBLE,
        date=DATE,
    )

    def transform(self, status_df: DataFrame) -> DataFrame:
        return filter_valid_stock(status_df).select(
            *STATION_KEY, "snapshot_ts", "num_bikes_available", utc_date()
        )

    def fold(self, facts_df: DataFrame) -> DataFrame:
        max_bikes = F.max("num_bikes_available").alias("num_bikes_available")
        return facts_df.groupBy(*STATION_KEY, "snapshot_ts", "date").agg(max_bikes)

    def summarise(self, facts_df: DataFrame) -> DataFrame:
        return compute_hourly_availability(facts_df)
