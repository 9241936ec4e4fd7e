"""Timestamp arithmetic based on epoch values, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# As epoch seconds this would be the year 5138, so values at or above it are treated as milliseconds.
MIN_EPOCH_MILLIS = 100_000_000_000


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. A naive ``dt`` is treated as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def periods_since_epoch(ts: Column | str, seconds: int) -> Column:
    """Return the number of complete periods of the given length between the epoch and ``ts``."""
    return floor(unix_seconds(ts) / seconds)


def utc_date(ts: Column | str = "snapshot_ts") -> Column:
    """Return the UTC calendar date of ``ts``, aliased as ``date``."""
    return date_from_unix_date(
        periods_since_epoch(ts, SECONDS_PER_DAY).cast("int")
    ).alias("date")


def utc_hour(ts: Column | str = "snapshot_ts") -> Column:
    """Truncate ``ts`` to the UTC hour, aliased as ``hour_ts``."""
    return timestamp_seconds(
        periods_since_epoch(ts, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    ).alias("hour_ts")


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``ts``. Unlike interval arithmetic, this is unaffected by DST transitions."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def is_within_minutes(start: Column | str, end: Column | str, minutes: int) -> Column:
    """Return whether ``end`` is at most ``minutes`` after ``start``, to the microsecond. Null if either is null."""
    return (
        micros_between(start, end) <= minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND
    )


def minute_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries between two timestamps. For example, 10:00:59 to 12:01:00 crosses 121."""
    return periods_since_epoch(end, SECONDS_PER_MINUTE) - periods_since_epoch(
        start, SECONDS_PER_MINUTE
    )


def is_feed_timestamp_missing() -> Column:
    """Return whether ``feed_last_updated`` is null or 0."""
    return coalesce("feed_last_updated", lit(0)) == 0


def feed_stamp() -> Column:
    """Return the timestamp used to detect retries: the feed timestamp, falling back to the fetch time in seconds."""
    feed_ts = when(is_feed_timestamp_missing(), unix_seconds("snapshot_ts")).otherwise(
        col("feed_last_updated")
    )
    return feed_ts.alias("feed_stamp")


def utc_offset(ts: Column | str, zone: Column) -> Column:
    """Return the UTC offset of ``zone`` at ``ts`` in seconds, positive when ahead of UTC."""
    return unix_seconds(from_utc_timestamp(ts, zone)) - unix_seconds(ts)


def to_local_timestamp(ts: Column | str, offset: Column) -> Column:
    """Convert ``ts`` to a local TIMESTAMP_NTZ, given a UTC ``offset`` in seconds."""
    epoch = expr("timestamp_ntz '1970-01-01 00:00:00'")
    return epoch + expr("interval '0.000001' second") * (
        unix_micros(ts) + offset * MICROS_PER_SECOND
    )


def is_ambiguous_local_time(ts: Column | str, zone: Column, offset: Column) -> Column:
    """Return whether the local time at ``ts`` occurs twice in ``zone``, given the UTC ``offset`` at ``ts``.

    If the offset differs a day earlier or later, the same local time under that offset maps to a second
    candidate instant. The candidate is valid only if that offset is in effect at that instant.
    """

    def has_alternate_instant(direction: int) -> Column:
        alt_offset = utc_offset(add_seconds(ts, direction * SECONDS_PER_DAY), zone)
        return (alt_offset != offset) & (
            utc_offset(add_seconds(ts, offset - alt_offset), zone) == alt_offset
        )

    return has_alternate_instant(-1) | has_alternate_instant(1)
