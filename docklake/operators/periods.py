"""Filter and split tables by time, using range predicates on ``snapshot_ts`` so that scans can skip whole files."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, timestamp_seconds

from docklake.functions.clock import timestamp_literal, periods_since_epoch, utc_date


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def collect_distinct_dates(
    rows: DataFrame, ts_column: str = "snapshot_ts"
) -> list[date]:
    """Collect a timestamp column's distinct UTC dates, sorted. The list is bounded by date range, not row count."""
    return sorted(
        row.date for row in rows.select(utc_date(ts_column)).distinct().collect()
    )


def on_dates(rows: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter to rows fetched on the given UTC dates, with partition pruning if the table is partitioned by ``date``."""
    if not dates:
        return rows.limit(0)
    if "date" in rows.columns:
        return rows.filter(col("date").isin(*dates))
    start, end = (
        timestamp_literal(datetime.combine(day, time()))
        for day in (min(dates), max(dates) + timedelta(days=1))
    )
    return rows.filter(col("snapshot_ts").between(start, end) & utc_date().isin(*dates))


def split_by_time(
    rows: DataFrame, num_slices: int, bucket_seconds: int = 1
) -> list[DataFrame]:
    """Split rows into consecutive time slices with roughly equal numbers of non-empty ``bucket_seconds`` buckets.

    Empty buckets are ignored, so an outlier timestamp does not push all other rows into one slice.
    """
    buckets = rows.select(
        periods_since_epoch("snapshot_ts", bucket_seconds).alias("unit")
    ).distinct()
    bounds = buckets.agg(
        percentile_approx("unit", [i / num_slices for i in range(1, num_slices + 1)])
    ).first()[0]
    if bounds is None:
        return [rows] * num_slices
    start_filters = [
        col("snapshot_ts") >= timestamp_seconds(lit((end + 1) * bucket_seconds))
        for end in bounds[:-1]
    ]
    return [
        rows.filter(started & ~next_started)
        for started, next_started in pairwise([lit(True), *start_filters, lit(False)])
    ]
