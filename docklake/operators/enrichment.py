"""Enrichment of status rows for analysis: local time conversion, station details and resampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    hour,
    last,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from docklake.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    is_within_minutes,
    is_ambiguous_local_time,
    utc_date,
    utc_offset,
    to_local_timestamp,
)
from docklake.operators.joins import salted_join
from docklake.operators.registry import get_system_timezones
from docklake.operators.series import (
    MAX_STEP_MINUTES,
    drop_null_station_ids,
    build_reading_timeline,
)
from docklake.schemas import DETAIL_COLUMNS, STATION_KEY, STATION_DAY_KEY
from docklake.sources.scratch import materialize


def with_local_time_parts(rows: DataFrame, ts_col: str = "snapshot_ts") -> DataFrame:
    """Add the local timestamp, date, hour and weekday (Monday is 1) of ``ts_col``. Requires a ``zone`` column."""
    return (
        rows.withColumn("utc_offset", utc_offset(ts_col, col("zone")))
        .withColumn("local_ts", to_local_timestamp(ts_col, col("utc_offset")))
        .withColumn("local_date", col("local_ts").cast("date"))
        .withColumns(
            {"local_hour": hour("local_ts"), "local_weekday": weekday("local_date") + 1}
        )
    )


def is_weekend() -> Column:
    """Return a ``weekend`` column that is true when ``local_weekday`` is Saturday or Sunday."""
    return (col("local_weekday") >= 6).alias("weekend")


def with_zone_or_utc(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each row's time ``zone``, defaulting to UTC. Use when a consistent daily cycle matters, not true local time."""
    return rows.join(get_system_timezones(registry), "system_key", "left").fillna(
        {"zone": "UTC"}
    )


def with_local_time(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add local time columns, which are all null if the row's system has no valid time zone.

    ``ambiguous`` flags both occurrences of the hour that repeats when daylight saving time ends.
    """
    offset = col("utc_offset")
    return with_local_time_parts(
        salted_join(rows, get_system_timezones(registry), ["system_key"], "left")
    ).select(
        *rows.columns,
        "local_ts",
        "local_date",
        "local_hour",
        "local_weekday",
        (offset / SECONDS_PER_MINUTE).cast("int").alias("utc_offset_minutes"),
        is_ambiguous_local_time("snapshot_ts", col("zone"), offset).alias("ambiguous"),
    )


def with_station_details(status: DataFrame, information: DataFrame) -> DataFrame:
    """Add station details from :func:`with_details_as_of` and ``fill_ratio`` (available bikes / capacity)."""
    fill_ratio = when(col("capacity") > 0, col("num_bikes_available") / col("capacity"))
    return with_details_as_of(status, information).withColumn("fill_ratio", fill_ratio)


def with_details_as_of(rows: DataFrame, information: DataFrame) -> DataFrame:
    """Add the latest station details as of the end of the UTC day of each row's ``snapshot_ts``.

    The as-of lookup is resolved once per station and day, along with the row counts used for salting. The input
    is then equi-joined to that lookup, so no rows are dropped or duplicated.
    """
    details = struct(col("snapshot_ts").alias("info_ts"), *DETAIL_COLUMNS)
    station_details = drop_null_station_ids(information).select(
        *STATION_KEY, utc_date(), details.alias("details")
    )
    rows_with_date = rows.withColumn("date", utc_date())
    as_of_window = Window.partitionBy(*STATION_KEY).orderBy("date")
    station_days = materialize(
        station_details.unionByName(
            rows_with_date.groupBy(STATION_DAY_KEY).count(), allowMissingColumns=True
        )
        .groupBy(STATION_DAY_KEY)
        .agg(F.max("details").alias("details"), F.sum("count").alias("count"))
        .withColumn("details", last("details", ignorenulls=True).over(as_of_window))
        .filter(col("count").isNotNull())
        .select(*STATION_DAY_KEY, "count", "details.*")
    )
    details_lookup = station_days.filter(col("info_ts").isNotNull()).drop("count")
    return salted_join(
        rows_with_date, details_lookup, STATION_DAY_KEY, "left", key_counts=station_days
    ).select(*rows.columns, "info_ts", *DETAIL_COLUMNS)


def resample(status: DataFrame, interval_minutes: int = 30) -> DataFrame:
    """Resample each station's bike count onto a regular UTC grid, from its first reading to its last.

    Each grid point is forward-filled from the latest reading at or before it, or is null if that reading is more
    than ``MAX_STEP_MINUTES`` old. Each reading generates the points up to the next one, avoiding a time spine join.
    """
    step_micros = interval_minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND
    reading_micros = unix_micros("snapshot_ts")
    start_micros = reading_micros + pmod(-reading_micros, lit(step_micros))
    end_micros = coalesce(unix_micros("next_ts") - 1, reading_micros)
    grid_points = when(
        start_micros <= end_micros,
        sequence(start_micros, end_micros, lit(step_micros).cast("long")),
    )
    return (
        build_reading_timeline(status)
        .withColumn("grid_ts", explode(grid_points))
        .withColumn("grid_ts", timestamp_micros("grid_ts"))
        .select(
            *STATION_KEY,
            "grid_ts",
            col("snapshot_ts").alias("reading_ts"),
            when(
                is_within_minutes("snapshot_ts", "grid_ts", MAX_STEP_MINUTES),
                col("bikes"),
            ).alias("bikes"),
        )
    )
