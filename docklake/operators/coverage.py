"""Completeness and timeliness metrics for feed collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    getbit,
    greatest,
    grouping,
    lit,
    median,
    pmod,
    sequence,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from docklake.functions.clock import (
    MIN_EPOCH_MILLIS,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    is_within_minutes,
    micros_between,
    periods_since_epoch,
    utc_date,
)
from docklake.operators.joins import salted_join, splittable
from docklake.operators.series import (
    build_daily_series,
    drop_null_station_ids,
    build_timeline,
    with_preceding_aggregate,
)
from docklake.schemas import RUN_KEY, STATION_KEY, STATION_DAY_KEY, SYSTEM_DAY_KEY
from docklake.sources.scratch import materialize

POLL_MINUTES = 30
SYSTEM_KEY_COLUMNS = ["system_key"]


def hourly_coverage(status: DataFrame, poll_minutes: int = POLL_MINUTES) -> DataFrame:
    """Count snapshots, stations and rows per system and UTC hour, from the system's first hour to the table's last.

    Hours without rows are included. An hour is ``complete`` if it has at least the expected number of snapshots.
    """
    hour = periods_since_epoch("snapshot_ts", SECONDS_PER_HOUR).alias("hour")
    hourly_counts = (
        status.groupBy(RUN_KEY)
        .count()
        .groupBy("system_key", hour)
        .agg(count("*").alias("snapshots"), F.sum("count").alias("row_count"))
    )
    hourly_counts = materialize(hourly_counts)

    # Encode the hours in which a station appears as a bitmask, to shuffle one row per station and day.
    hour_bit = call_function("shiftleft", lit(1), pmod(hour, lit(24)).cast("int"))
    station_counts = (
        drop_null_station_ids(status)
        .groupBy(*STATION_KEY, utc_date())
        .agg(bit_or(hour_bit).alias("hours"))
        .withColumn("bit", explode(sequence(lit(0), lit(23))))
        .filter(getbit("hours", "bit") == 1)
        .groupBy(
            "system_key",
            (unix_date("date").cast("long") * 24 + col("bit")).alias("hour"),
        )
        .agg(count("*").alias("stations"))
    )
    hour_spine = (
        hourly_counts.groupBy("system_key")
        .agg(F.min("hour").alias("first_hour"))
        .withColumn("last_hour", hourly_counts.agg(F.max("hour")).scalar())
        .select(
            "system_key", explode(sequence("first_hour", "last_hour")).alias("hour")
        )
    )
    return (
        hour_spine.join(hourly_counts, ["system_key", "hour"], "left")
        .join(station_counts, ["system_key", "hour"], "left")
        .fillna(0)
        .select(
            "system_key",
            timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_ts"),
            "snapshots",
            "stations",
            "row_count",
            (col("snapshots") >= max(1, 60 // poll_minutes)).alias("complete"),
        )
    )


def collection_gaps(status: DataFrame, poll_minutes: int = POLL_MINUTES) -> DataFrame:
    """Find gaps longer than two polling intervals between consecutive snapshots of a system."""
    snapshots = build_timeline(
        build_daily_series(status.select(RUN_KEY).distinct(), SYSTEM_KEY_COLUMNS),
        SYSTEM_KEY_COLUMNS,
    )
    gap_seconds = floor(micros_between("snapshot_ts", "next_ts") / MICROS_PER_SECOND)
    return snapshots.filter(
        ~is_within_minutes("snapshot_ts", "next_ts", 2 * poll_minutes)
    ).select(
        "system_key",
        col("snapshot_ts").alias("gap_start"),
        col("next_ts").alias("gap_end"),
        gap_seconds.alias("gap_seconds"),
        (floor(gap_seconds / (poll_minutes * SECONDS_PER_MINUTE) + 0.5) - 1).alias(
            "missed_polls"
        ),
    )


def audit_feed_timestamps(status: DataFrame) -> DataFrame:
    """Compute timestamp quality metrics per system over distinct pairs of fetch time and feed timestamp.

    Timestamps that are missing or in milliseconds are only counted. For the rest, measure the lag to the fetch
    time and count those that are ``ahead`` of it or go ``backwards`` relative to any earlier fetch's timestamp.
    """
    feed_ts = col("feed_last_updated")
    feed_ts_seconds = when((feed_ts > 0) & (feed_ts < MIN_EPOCH_MILLIS), feed_ts)
    lag = unix_seconds("snapshot_ts") - feed_ts_seconds
    snapshots = materialize(status.select(*RUN_KEY, "feed_last_updated").distinct())
    return (
        with_preceding_aggregate(
            snapshots, SYSTEM_KEY_COLUMNS, "highest", F.max, feed_ts_seconds
        )
        .groupBy("system_key")
        .agg(
            count("*").alias("snapshots"),
            count_if(feed_ts.isNull() | (feed_ts <= 0)).alias("unstamped"),
            count_if(feed_ts >= MIN_EPOCH_MILLIS).alias("in_millis"),
            count_if(lag < 0).alias("ahead"),
            count_if(
                feed_ts_seconds < greatest("highest_today", "highest_before_today")
            ).alias("backwards"),
            median(lag).alias("median_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def find_station_dropouts(status: DataFrame) -> DataFrame:
    """Find consecutive snapshots that are missing a previously seen station. ``back_ts`` is null if it never returns.

    Each system's snapshots are numbered, so a dropout is a gap in a station's sequence numbers.
    This avoids joining stations to the snapshots they are missing from.
    """
    running_counts = with_preceding_aggregate(
        status.select(RUN_KEY).distinct(), SYSTEM_KEY_COLUMNS, "polls", F.sum, lit(1)
    ).fillna(0)
    numbered_polls = materialize(
        running_counts.select(
            *RUN_KEY, (col("polls_today") + col("polls_before_today")).alias("poll")
        )
    )
    final_polls = numbered_polls.groupBy("system_key").agg(
        F.max("poll").alias("final_poll")
    )

    observations = salted_join(
        drop_null_station_ids(status).select(*STATION_KEY, "snapshot_ts"),
        numbered_polls,
        RUN_KEY,
    )
    missed_snapshots = coalesce("next_poll", col("final_poll") + 1) - col("poll") - 1
    return (
        build_timeline(
            build_daily_series(observations, STATION_KEY, "poll"), STATION_KEY, "poll"
        )
        .filter(~col("next_poll").eqNullSafe(col("poll") + 1))
        .join(splittable(final_polls), "system_key")
        .filter(missed_snapshots > 0)
        .select(
            *STATION_KEY,
            col("snapshot_ts").alias("last_seen"),
            col("next_ts").alias("back_ts"),
            missed_snapshots.alias("missed_snapshots"),
        )
    )


def find_unmatched_stations(status: DataFrame, information: DataFrame) -> DataFrame:
    """Find stations that appear in only one of the two tables on a given UTC date.

    ``whole_day_missing`` is true when the other table has no rows for that system and date, which
    distinguishes a missed download from a mismatch between two documents.
    """
    combined = status.select(
        *STATION_KEY, utc_date(), lit(True).alias("is_status")
    ).unionByName(
        information.select(*STATION_KEY, utc_date(), lit(False).alias("is_status"))
    )
    # Both grouping levels come from one aggregation, so each table is scanned once.
    counts = (
        combined.groupBy(STATION_DAY_KEY)
        .agg(count("*").alias("row_count"), count_if("is_status").alias("status_rows"))
        .groupingSets([STATION_DAY_KEY, SYSTEM_DAY_KEY], *STATION_DAY_KEY)
        .agg(
            (grouping("station_id") == 1).alias("whole_day"),
            F.sum("row_count").alias("row_count"),
            F.sum("status_rows").alias("status_rows"),
        )
    )
    unmatched = materialize(counts.filter(col("status_rows").isin(0, col("row_count"))))
    missing_days = unmatched.filter("whole_day").select(
        *SYSTEM_DAY_KEY, lit(True).alias("whole_day_missing")
    )
    return (
        drop_null_station_ids(unmatched)
        .join(missing_days, SYSTEM_DAY_KEY, "left")
        .select(
            *SYSTEM_DAY_KEY,
            "station_id",
            when(col("status_rows") > 0, "status_only")
            .otherwise("information_only")
            .alias("side"),
            "row_count",
            col("whole_day_missing").isNotNull().alias("whole_day_missing"),
        )
    )
