"""Bike and dock availability metrics by station, region and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_remove,
    arrays_zip,
    avg,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    median,
    pmod,
    size,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from docklake.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    utc_date,
)
from docklake.operators.enrichment import with_local_time_parts
from docklake.operators.registry import get_system_timezones
from docklake.operators.series import (
    MAX_STEP_MINUTES,
    build_daily_readings,
    build_daily_series,
    drop_null_station_ids,
    sessionize,
    steps,
    build_timeline,
    explode_series,
    nullify_invalid_count,
)
from docklake.schemas import RUN_KEY, STATION_KEY, STATION_DAY_KEY, SYSTEM_DAY_KEY

# Stockout kind -> count column that is 0 during that stockout.
STOCKOUT_COUNT_COLUMNS = {"empty": "num_bikes_available", "full": "num_docks_available"}


def find_stockout_episodes(status: DataFrame) -> DataFrame:
    """Return each episode in which a station was ``empty`` or ``full``, with its recovery time if observed.

    Snapshots with a null or negative count are ignored. A gap longer than ``MAX_STEP_MINUTES`` ends an episode.
    """
    counts = {
        kind: when(col(name) >= 0, col(name))
        for kind, name in STOCKOUT_COUNT_COLUMNS.items()
    }
    daily_series = build_daily_series(
        drop_null_station_ids(status).withColumns(counts),
        STATION_KEY,
        *counts,
        margin_minutes=MAX_STEP_MINUTES,
    )

    def build_stockout_series(kind: str) -> Column:
        points = arrays_zip("snapshot_ts", col(kind).alias("stock"))
        valid_points = when(
            array_min(kind) == 0,
            F.filter(points, lambda point: point["stock"].isNotNull()),
        )
        return struct(lit(kind).alias("kind"), valid_points.alias("points"))

    series_by_kind = daily_series.select(
        *STATION_DAY_KEY, inline(array(*map(build_stockout_series, counts)))
    ).select(*STATION_DAY_KEY, "kind", "points.snapshot_ts", "points.stock")
    stockout_readings = steps(series_by_kind, "stock").filter(col("stock") == 0)
    boundary_flags = {
        "opens": ~col("previous_stock").eqNullSafe(0),
        "closes": ~col("next_stock").eqNullSafe(0),
    }
    return sessionize(
        stockout_readings.withColumns(boundary_flags), ["kind", *STATION_KEY]
    ).select(
        *STATION_KEY,
        "kind",
        "first_ts",
        "last_ts",
        "snapshots",
        col("next_ts").alias("recovered_ts"),
    )


def _is_available(count_column: str, flag_column: str) -> Column:
    is_disabled = col("is_installed").eqNullSafe(False) | col(flag_column).eqNullSafe(
        False
    )
    return (col(count_column) > 0).eqNullSafe(True) & ~is_disabled


def compute_service_time(status: DataFrame) -> DataFrame:
    """Compute the seconds observed, available for rentals and available for returns per station and UTC date.

    Each observation is carried forward to the next one, for at most ``MAX_STEP_MINUTES``, and is split at midnight.
    A flag missing from the feed does not make the station unavailable.
    """
    availability_flags = {
        "rentable": _is_available("num_bikes_available", "is_renting"),
        "returnable": _is_available("num_docks_available", "is_returning"),
    }
    daily_series = build_daily_series(
        drop_null_station_ids(status).withColumns(availability_flags),
        STATION_KEY,
        *availability_flags,
    )
    start = unix_seconds("snapshot_ts")
    end = least(unix_seconds("next_ts"), start + MAX_STEP_MINUTES * SECONDS_PER_MINUTE)
    midnight = unix_date("date").cast("long") * SECONDS_PER_DAY
    seconds = col("seconds")
    return (
        build_timeline(daily_series, STATION_KEY, *availability_flags)
        .filter(unix_seconds("next_ts") > start)
        .withColumn(
            "days_later",
            explode(
                when(end > midnight + SECONDS_PER_DAY, lit([0, 1])).otherwise(lit([0]))
            ),
        )
        .withColumn("date", date_add("date", "days_later"))
        .withColumn(
            "seconds",
            least(end, midnight + SECONDS_PER_DAY) - greatest(start, midnight),
        )
        .groupBy(STATION_DAY_KEY)
        .agg(
            F.sum(seconds).alias("covered_seconds"),
            *[
                F.sum(when(col(name), seconds).otherwise(0)).alias(f"{name}_seconds")
                for name in availability_flags
            ],
        )
    )


def weekly_profile(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each station's mean stock, exact median stock and empty share by local weekday and hour.

    Systems without a valid time zone are excluded. Both occurrences of the hour repeated when daylight saving
    time ends count toward the same local hour.
    """
    daily_readings = build_daily_readings(status).join(
        get_system_timezones(registry), "system_key"
    )
    slot_columns = ["local_weekday", "local_hour"]
    metrics = {
        "readings": count("*"),
        "days": size(collect_set("local_date")).cast("long"),
        "mean_bikes": avg("bikes"),
        "median_bikes": median("bikes"),
        "empty_share": avg((col("bikes") == 0).cast("int")),
    }
    return (
        with_local_time_parts(explode_series(daily_readings, "bikes"))
        .groupBy(*reversed(STATION_KEY), *slot_columns)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(*STATION_KEY, *slot_columns, *metrics)
    )


def compute_fleet_totals(status: DataFrame) -> DataFrame:
    """Compute each snapshot's parked fleet totals, e-bike share and ``bikes_out``, an estimate of bikes in use.

    ``bikes_out`` is the trailing 24-hour peak of parked bikes minus the current count.
    """
    count_columns = {
        "bikes": "num_bikes_available",
        "ebikes": "num_ebikes_available",
        "disabled_bikes": "num_bikes_disabled",
        "free_docks": "num_docks_available",
    }
    bikes, ebikes = col("bikes"), col("ebikes")
    ebike_share = try_divide(
        F.sum(when(bikes.isNotNull(), ebikes)), F.sum(when(ebikes.isNotNull(), bikes))
    )
    totals = (
        drop_null_station_ids(status)
        .groupBy(*STATION_KEY, "snapshot_ts")
        .agg(
            *[
                F.max(nullify_invalid_count(column)).alias(name)
                for name, column in count_columns.items()
            ]
        )
        .groupBy(RUN_KEY)
        .agg(
            count("*").alias("stations"),
            *[F.sum(name).alias(name) for name in count_columns],
            ebike_share.alias("ebike_share"),
        )
    )
    return _with_trailing_peak(totals, "bikes").select(
        *totals.columns, (col("peak") - bikes).alias("bikes_out")
    )


def _with_trailing_peak(snapshots: DataFrame, value_column: str) -> DataFrame:
    """Add ``peak``, the system's maximum of ``value_column`` over the trailing 24 hours, both bounds inclusive.

    The window covers today up to this time of day and yesterday from this time of day onward. Two running maxima
    over the pair of days give the peak in linear time, whereas a sliding frame would rescan a day per row.
    """
    time_of_day = pmod(
        unix_micros("snapshot_ts"), lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    )
    is_today = col("days_ago") == 0
    two_day_window = Window.partitionBy(*SYSTEM_DAY_KEY)
    peak = greatest(
        F.max(when(is_today, col(value_column))).over(
            two_day_window.orderBy(time_of_day)
        ),
        F.max(when(~is_today, col(value_column))).over(
            two_day_window.orderBy(time_of_day.desc())
        ),
    )
    return (
        snapshots.withColumn("days_ago", explode(lit([0, 1])))
        .withColumn("date", date_add(utc_date(), "days_ago"))
        .withColumn("peak", peak)
        .filter(is_today)
    )


def region_rollup(status: DataFrame, information: DataFrame) -> DataFrame:
    """Roll up availability at four grains, named in ``level``: ``day`` (per region), ``region``, ``system`` and ``all``.

    Each reading uses the region listed for its station on its UTC date. Unknown regions form their own group.
    """
    regions = (
        drop_null_station_ids(information)
        .groupBy(*STATION_KEY, utc_date())
        .agg(F.max("region_id").alias("region_id"))
    )
    station_days = build_daily_readings(status).select(
        *STATION_DAY_KEY,
        size("bikes").alias("readings"),
        aggregate(
            "bikes", lit(0).cast("long"), lambda total, bikes: total + bikes
        ).alias("bikes"),
        (size("bikes") - size(array_remove("bikes", 0))).alias("empty_readings"),
    )
    level = lit(["day", "region", "system", "all"])[bit_count(grouping_id())]
    return (
        station_days.join(regions, STATION_DAY_KEY, "left")
        .withColumn("station_system", col("system_key"))
        .rollup("system_key", "region_id", "date")
        .agg(
            level.alias("level"),
            F.sum("readings").alias("readings"),
            count_distinct("station_system", "station_id").alias("stations"),
            (F.sum("bikes") / F.sum("readings")).alias("mean_bikes"),
            (F.sum("empty_readings") / F.sum("readings")).alias("empty_share"),
        )
        .select(
            "level",
            "system_key",
            "region_id",
            "date",
            "readings",
            "stations",
            "mean_bikes",
            "empty_share",
        )
    )
