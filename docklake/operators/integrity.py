"""Ingestion integrity checks for completeness, uniqueness and freshness.

They do not check whether the values are plausible. A failed ``error`` check blocks a dataset, while a
failed ``warn`` check is only recorded.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    grouping,
    inline,
    lit,
    row_number,
    size,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from docklake.functions.clock import (
    SECONDS_PER_DAY,
    timestamp_literal,
    is_feed_timestamp_missing,
    minute_boundaries_between,
    utc_date,
)
from docklake.operators.joins import bloom_filter_join
from docklake.operators.registry import is_enabled
from docklake.schemas import COUNT_COLUMNS, FLAG_COLUMNS, STATUS_GRAIN
from docklake.sources.scratch import materialize

ERROR, WARN = "error", "warn"
MAX_AGE_MINUTES = 120


class _Check(NamedTuple):
    name: str
    severity: str
    observed: Column
    passed: Column
    detail: str


def _build_check_columns(as_of: Column) -> dict[str, Column]:
    """Build a result struct for each check, in reporting order, from the columns of :func:`measure`."""
    row_count, duplicates, null_ids, systems = map(
        col, ["row_count", "repeated_keys", "null_ids", "systems"]
    )
    age = minute_boundaries_between("last_ts", as_of)
    is_fresh = coalesce(age <= MAX_AGE_MINUTES, lit(False))
    checks = [
        _Check(
            "status_not_empty",
            ERROR,
            row_count,
            row_count > 0,
            "The status table has at least one row.",
        ),
        _Check(
            "status_grain_unique",
            ERROR,
            duplicates,
            duplicates == 0,
            "No station has two rows for one tick.",
        ),
        _Check(
            "station_id_not_null",
            ERROR,
            null_ids,
            null_ids == 0,
            "Every row names its station.",
        ),
        _Check(
            "raw_freshness",
            WARN,
            age,
            is_fresh,
            f"Something was fetched in the last {MAX_AGE_MINUTES} minutes.",
        ),
        _Check(
            "systems_reporting",
            WARN,
            systems,
            systems > 0,
            "Some system has delivered rows.",
        ),
    ]
    return {
        check.name: struct(
            lit(check.name).alias("name"),
            lit(position).alias("position"),
            lit(check.severity).alias("severity"),
            check.observed.cast("long").alias("observed"),
            check.passed.alias("passed"),
            lit(check.detail).alias("detail"),
        )
        for position, check in enumerate(checks, start=1)
    }


def count_keys(status: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``last_ts`` per system, station and feed timestamp. Nulls are grouped together."""
    return status.groupBy(STATUS_GRAIN).agg(
        count("*").alias("row_count"), F.max("snapshot_ts").alias("last_ts")
    )


def _compute_system_metrics(key_counts: DataFrame) -> DataFrame:
    return key_counts.groupBy("system_key").agg(
        F.sum("row_count").alias("row_count"),
        count_if(col("row_count") > 1).alias("repeated_keys"),
        F.sum(when(col("station_id").isNull(), col("row_count")).otherwise(0)).alias(
            "null_ids"
        ),
        F.max("last_ts").alias("last_ts"),
    )


def _build_global_aggregates() -> list[Column]:
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ["row_count", "repeated_keys", "null_ids"]
    ]
    return [*sums, F.max("last_ts").alias("last_ts"), count("last_ts").alias("systems")]


def measure(status: DataFrame) -> DataFrame:
    """Compute all check metrics as one row, in a single scan of four columns."""
    return _compute_system_metrics(count_keys(status)).agg(*_build_global_aggregates())


def _with_checks(metrics: DataFrame, as_of: Column) -> DataFrame:
    """Add ``checks`` and the overall ``passed`` flag. For an empty table, only the first check is reported."""
    checks = list(_build_check_columns(as_of).values())
    reported_checks = when(col("row_count") > 0, array(*checks)).otherwise(
        array(checks[0])
    )
    has_errors = exists(
        "checks", lambda check: ~check["passed"] & (check["severity"] == ERROR)
    )
    return metrics.withColumn("checks", reported_checks).withColumn(
        "passed", ~has_errors
    )


def report(status: DataFrame, as_of: datetime) -> DataFrame:
    """Return the integrity report as one row: ``generated_at``, ``passed`` and the ordered ``checks``."""
    results = _with_checks(measure(status), timestamp_literal(as_of))
    return results.select(
        timestamp_literal(as_of).alias("generated_at"), "passed", "checks"
    )


def run_single_check(status: DataFrame, name: str, as_of: datetime) -> DataFrame:
    """Run one check by name. Only the uniqueness check has to shuffle the table's keys."""
    if name == "status_grain_unique":
        key_counts = count_keys(status)
    else:
        key_counts = status.withColumns(
            {"row_count": lit(1), "last_ts": col("snapshot_ts")}
        )
    check = _build_check_columns(timestamp_literal(as_of))[name]
    return (
        _compute_system_metrics(key_counts)
        .agg(*_build_global_aggregates())
        .select(inline(array(check)))
    )


def run_checks_by_scope(status: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize check results for the whole table (scope ``lake``) and for each system (scope ``system``)."""
    # A rollup of empty input has no grand total, so add a placeholder row to get a result for an empty lake.
    placeholder = status.sparkSession.range(1).select(lit(0).alias("row_count"))
    scope = when(grouping("system_key") == 1, "lake").otherwise("system").alias("scope")
    metrics = (
        _compute_system_metrics(count_keys(status))
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("system_key")
        .agg(scope, *_build_global_aggregates())
        .filter((col("scope") == "lake") | (col("row_count") > 0))
    )
    failed_checks = F.filter("checks", lambda check: ~check["passed"])
    return _with_checks(metrics, timestamp_literal(as_of)).select(
        "scope",
        "system_key",
        size(F.filter(failed_checks, lambda check: check["severity"] == ERROR)).alias(
            "failed_errors"
        ),
        size(F.filter(failed_checks, lambda check: check["severity"] == WARN)).alias(
            "failed_warnings"
        ),
        array_join(failed_checks["name"], ",").alias("failed_checks"),
        "passed",
    )


def _get_duplicate_key_rows(status: DataFrame) -> DataFrame:
    """Return rows with duplicate keys. They are rare, so a cheap count finds them before costlier aggregations."""
    duplicate_keys = (
        count_keys(status).filter(col("row_count") > 1).select(STATUS_GRAIN)
    )
    return bloom_filter_join(
        status, materialize(duplicate_keys), STATUS_GRAIN, "left_semi", nulls_equal=True
    )


def repeated_keys(status: DataFrame) -> DataFrame:
    """Return the keys that fail the uniqueness check, with the number of distinct ``variants`` and a ``cause``.

    The cause is ``one_snapshot`` if the duplicates come from one fetch, ``no_stamp`` if the feed timestamp is
    missing, ``midnight`` if it was fetched on multiple UTC dates, and ``refetched`` otherwise.
    """
    cause = (
        when(col("snapshots") == 1, "one_snapshot")
        .when(is_feed_timestamp_missing(), "no_stamp")
        .when(utc_date("first_ts") != utc_date("last_ts"), "midnight")
        .otherwise("refetched")
    )
    return (
        _get_duplicate_key_rows(status)
        .groupBy(STATUS_GRAIN)
        .agg(
            count("*").alias("row_count"),
            count_distinct("snapshot_ts").alias("snapshots"),
            F.min("snapshot_ts").alias("first_ts"),
            F.max("snapshot_ts").alias("last_ts"),
            count_distinct(
                struct(*COUNT_COLUMNS, *FLAG_COLUMNS, "last_reported")
            ).alias("variants"),
        )
        .withColumn("cause", cause)
    )


def build_daily_reports(status: DataFrame) -> DataFrame:
    """Build a point-in-time integrity report as of the UTC midnight after each date with data.

    Metrics are running totals of daily increments, which avoids rescanning the history for each day.
    A key counts as a duplicate from the date of its second row.
    """
    daily_key_counts = (
        _get_duplicate_key_rows(status).groupBy(*STATUS_GRAIN, utc_date()).count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*STATUS_GRAIN).orderBy("date")
    )
    becomes_duplicate = (running_count > 1) & (running_count - col("count") <= 1)
    new_duplicates = daily_key_counts.select(
        "date", becomes_duplicate.cast("long").alias("repeated_keys")
    )

    daily_system_metrics = status.groupBy("system_key", utc_date()).agg(
        count("*").alias("row_count"),
        count_if(col("station_id").isNull()).alias("null_ids"),
        F.max("snapshot_ts").alias("last_ts"),
    )
    is_first_day = (
        row_number().over(Window.partitionBy("system_key").orderBy("date")) == 1
    )
    sum_columns = ["row_count", "repeated_keys", "null_ids", "systems"]
    daily_metrics = (
        daily_system_metrics.withColumn("systems", is_first_day.cast("long"))
        .unionByName(new_duplicates, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in sum_columns],
            F.max("last_ts").alias("last_ts"),
        )
    )
    # This window is unpartitioned, but its input is only one row per calendar day.
    running_totals = daily_metrics.withColumns(
        {name: F.sum(name).over(Window.orderBy("date")) for name in sum_columns}
    )
    midnight = timestamp_seconds((unix_date("date").cast("long") + 1) * SECONDS_PER_DAY)
    return _with_checks(running_totals, midnight).select(
        midnight.alias("generated_at"), "passed", "checks"
    )


def check_system_freshness(
    status: DataFrame, registry: DataFrame, as_of: datetime
) -> DataFrame:
    """Classify each enabled system as ``fresh``, ``stale`` or ``silent`` (no rows).

    The lake-wide freshness check passes as long as one system reports, so it masks those that have stopped.
    """
    latest_snapshots = status.groupBy("system_key").agg(
        F.max("snapshot_ts").alias("last_ts")
    )
    age = minute_boundaries_between("last_ts", timestamp_literal(as_of))
    state = (
        when(age.isNull(), "silent")
        .when(age > MAX_AGE_MINUTES, "stale")
        .otherwise("fresh")
    )
    systems = registry.filter(is_enabled()).join(latest_snapshots, "system_key", "left")
    return systems.select(
        "system_key", "last_ts", age.alias("age_minutes"), state.alias("state")
    )
