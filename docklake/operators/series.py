"""Time series operators that partition each series by UTC day.

Most station queries process snapshots in time order. A window partitioned by station would work, but it
shuffles and sorts every row and puts a station's entire history in one task. Instead, rows are aggregated into
one array per series and day *before* the shuffle, which deduplicates them and sends each key once. Group size
is then bounded by the number of polls per day, regardless of the size of the table or of any one system.

There are two ways to look across day boundaries. :func:`steps` needs no extra shuffle, because each day includes
a margin of points from adjacent days. :func:`build_timeline` handles gaps of any length, using a window over
each day's first and last points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    date_from_unix_date,
    explode,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
    zip_with,
)

from docklake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    is_within_minutes,
    periods_since_epoch,
    add_seconds,
    utc_date,
    utc_hour,
)
from docklake.schemas import STATION_KEY

TS = "snapshot_ts"

# Counts at or above this value, such as 255, 999 and 9999, are sentinels for "unknown".
MIN_SENTINEL_COUNT = 255
# Maximum gap between snapshots. Activity cannot be inferred across longer gaps.
MAX_STEP_MINUTES = 120


def build_daily_series(
    df: DataFrame, keys: Sequence[str], *value_cols: str, margin_minutes: int = 0
) -> DataFrame:
    """Aggregate to one row per ``keys`` and ``date``, with ``snapshot_ts`` and ``value_cols`` as aligned arrays.

    Timestamps are distinct and ascending. Duplicate timestamps resolve to each column's maximum non-null value.
    Each day also includes the points up to ``margin_minutes`` before and after it.
    """
    date = utc_date()
    if margin_minutes:
        first_day, last_day = (
            periods_since_epoch(
                add_seconds(TS, sign * margin_minutes * SECONDS_PER_MINUTE),
                SECONDS_PER_DAY,
            )
            for sign in (-1, 1)
        )
        df = df.withColumn(
            "day", explode(sequence(first_day.cast("int"), last_day.cast("int")))
        )
        date = date_from_unix_date("day").alias("date")
    points = sort_array(collect_set(struct(TS, *value_cols))).alias("points")
    # The aggregation sorts by its keys, which is fastest with the highest-cardinality key first.
    daily_series = df.groupBy(*reversed(keys), date).agg(points)
    if value_cols:
        has_duplicates = size(array_distinct(f"points.{TS}")) < size("points")
        daily_series = daily_series.withColumn(
            "cuts", when(has_duplicates, _find_timestamp_boundaries())
        ).withColumn("points", coalesce(_max_per_timestamp(value_cols), "points"))
    return daily_series.select(
        *keys, "date", *[col("points")[name].alias(name) for name in (TS, *value_cols)]
    )


def _find_timestamp_boundaries() -> Column:
    """Return the start index of each distinct timestamp in ``points``, followed by the array length."""

    def timestamp_at(index: Column) -> Column:
        return get("points", index)[TS]

    return F.filter(
        sequence(lit(0), size("points")),
        lambda i: ~timestamp_at(i).eqNullSafe(timestamp_at(i - 1)),
    )


def _max_per_timestamp(value_cols: Sequence[str]) -> Column:
    def merge_duplicates(start: Column, end: Column) -> Column:
        duplicates = F.slice("points", start + 1, end - start)
        return struct(
            *[array_max(duplicates[name]).alias(name) for name in (TS, *value_cols)]
        )

    num_timestamps = size("cuts") - 1
    return zip_with(
        F.slice("cuts", 1, num_timestamps),
        F.slice("cuts", 2, num_timestamps),
        merge_duplicates,
    )


def explode_series(daily_series: DataFrame, *value_cols: str) -> DataFrame:
    """Explode the arrays from :func:`build_daily_series` into one row per point."""
    other_cols = [
        name for name in daily_series.columns if name not in (TS, *value_cols)
    ]
    return daily_series.select(*other_cols, inline(arrays_zip(TS, *value_cols)))


def explode_with_index(daily_series: DataFrame) -> DataFrame:
    """Repeat each row from :func:`build_daily_series` once per point, adding the point's ``index``."""
    return daily_series.withColumn(
        "index", explode(sequence(lit(0), array_size(TS) - 1))
    )


def steps(daily_series: DataFrame, *value_cols: str) -> DataFrame:
    """Like :func:`build_timeline`, but previous and next points more than ``MAX_STEP_MINUTES`` away are null.

    ``daily_series`` must have been built with ``margin_minutes=MAX_STEP_MINUTES``.
    """
    suffixes = {TS: "ts", **{name: name for name in value_cols}}
    index = col("index")
    adjacent_cols = []
    for prefix, offset in (("previous", -1), ("next", 1)):
        earlier, later = (get(TS, index + shift) for shift in sorted([0, offset]))
        is_within_max_gap = is_within_minutes(earlier, later, MAX_STEP_MINUTES)
        for name, suffix in suffixes.items():
            adjacent_cols.append(
                when(is_within_max_gap, get(name, index + offset)).alias(
                    f"{prefix}_{suffix}"
                )
            )
    other_cols = [name for name in daily_series.columns if name not in suffixes]
    points = explode_with_index(daily_series).select(
        *other_cols,
        *[col(name)[index].alias(name) for name in suffixes],
        *adjacent_cols,
    )
    return points.filter(utc_date() == col("date"))


def build_timeline(
    daily_series: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Return one row per point of :func:`build_daily_series`, with its previous and next points across any gap.

    Adds the columns ``previous_ts``, ``next_ts``, ``previous_<value>`` and ``next_<value>``.
    Each day is split into its first point, its interior and its last point. The interior already includes its
    adjacent points and gets its own window partition; only the boundary points share a partition across days.
    """
    suffixes = {TS: "ts", **{name: name for name in value_cols}}
    num_points = size(TS)
    shared_partition = lit(None).cast("date")

    def make_segment(partition: Column, start: Column, length: Column) -> Column:
        return struct(
            partition.alias("partition"), start.alias("start"), length.alias("length")
        )

    def slice_with_padding(name: str) -> Column:
        padding = array(lit(None))
        return F.slice(
            concat(padding, name, padding), col("start") + 1, col("length") + 2
        ).alias(name)

    segment_bounds = array(
        make_segment(shared_partition, lit(0), lit(1)),
        make_segment(col("date"), lit(1), num_points - 2),
        make_segment(shared_partition, num_points - 1, least(num_points - 1, lit(1))),
    )
    window = Window.partitionBy(*reversed(keys), "partition").orderBy("date", "start")
    first_point = struct(*[col(name)[1].alias(name) for name in suffixes])
    segments = (
        daily_series.select("*", inline(segment_bounds))
        .filter(col("length") > 0)
        .select(
            *keys,
            "date",
            "partition",
            "start",
            "length",
            *map(slice_with_padding, suffixes),
        )
        .withColumns(
            {
                "before": lag(first_point).over(window),
                "after": lead(first_point).over(window),
            }
        )
    )

    index = col("index")

    def get_adjacent_value(name: str, offset: int, fallback_col: str) -> Column:
        is_in_slice = col(TS)[index + offset].isNotNull()
        return when(is_in_slice, col(name)[index + offset]).otherwise(
            col(fallback_col)[name]
        )

    return segments.withColumn("index", explode(sequence(lit(1), "length"))).select(
        *keys,
        "date",
        *[col(name)[index].alias(name) for name in suffixes],
        *[
            get_adjacent_value(name, -1, "before").alias(f"previous_{suffix}")
            for name, suffix in suffixes.items()
        ],
        *[
            get_adjacent_value(name, 1, "after").alias(f"next_{suffix}")
            for name, suffix in suffixes.items()
        ],
    )


def sessionize(
    points: DataFrame,
    keys: Sequence[str],
    **measures: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Group :func:`build_timeline` points into sessions, using the boolean columns ``opens`` and ``closes``.

    Every point must belong to a session. The result has ``first_ts``, ``last_ts``, the number of ``snapshots``
    and the ``next_ts`` after the session. Each of ``measures`` pairs an aggregate function with the value to
    aggregate; the function must be able to merge its own partial results, as ``F.sum`` does. Sessions are built
    within each day first, and only partial sessions that cross midnight are then merged.
    """
    measures = {
        "last_ts": (F.max, col(TS)),
        "snapshots": (F.sum, lit(1)),
        "next_ts": (F.max, when(col("closes"), col("next_ts"))),
        "closes": (F.max, col("closes")),
        **measures,
    }

    def merge_sessions(partial_sessions: DataFrame, partition: Column) -> DataFrame:
        window = Window.partitionBy(*reversed(keys), "partition").orderBy("last_ts")
        return (
            partial_sessions.withColumn("partition", partition)
            .withColumn("first_ts", F.max("first_ts").over(window))
            .groupBy(*keys, "partition", "first_ts")
            .agg(
                *[
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in measures.items()
                ]
            )
        )

    point_sessions = points.select(
        *keys,
        "date",
        when(col("opens"), col(TS)).alias("first_ts"),
        *[value.alias(name) for name, (_, value) in measures.items()],
    )
    is_complete = col("first_ts").isNotNull() & col("closes")
    return merge_sessions(
        merge_sessions(point_sessions, col("date")), when(is_complete, col("partition"))
    ).drop("partition", "closes")


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Aggregate ``value`` over the preceding rows of each series, without a window over its full history.

    Adds two partial aggregates, ``<name>_today`` and ``<name>_before_today``. Each is null if it covers no rows.
    """
    day_key = [*keys, "date"]
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intraday_window = (
        Window.partitionBy(*day_key)
        .orderBy(unix_micros(TS))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    # The join implies this filter. Applying it up front keeps both branches identical, so they share one scan.
    dated = df.withColumn("date", utc_date()).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in day_key)
    )
    daily_totals = dated.groupBy(day_key).agg(agg_func(value).alias("total"))
    prior_totals = daily_totals.select(
        *day_key,
        agg_func(col("total")).over(prior_days_window).alias(f"{name}_before_today"),
    )
    return dated.withColumn(
        f"{name}_today", agg_func(value).over(intraday_window)
    ).join(prior_totals, day_key)


def nullify_invalid_count(name: str) -> Column:
    """Return the count, or null if it is negative or a sentinel value."""
    return when(col(name).between(0, MIN_SENTINEL_COUNT - 1), col(name))


def drop_null_station_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``station_id``."""
    return df.filter(col("station_id").isNotNull())


def filter_valid_stock(status: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``station_id`` and a valid bike count."""
    return drop_null_station_ids(status).filter(
        col("num_bikes_available").between(0, MIN_SENTINEL_COUNT - 1)
    )


def build_daily_readings(status: DataFrame, margin_minutes: int = 0) -> DataFrame:
    """Apply :func:`build_daily_series` to ``bikes``. A reading is a station's maximum valid count per timestamp."""
    valid_stock = filter_valid_stock(status).withColumnRenamed(
        "num_bikes_available", "bikes"
    )
    return build_daily_series(
        valid_stock, STATION_KEY, "bikes", margin_minutes=margin_minutes
    )


def compute_reading_deltas(status: DataFrame) -> DataFrame:
    """Return each reading with its ``change`` from the previous one, null if none is within ``MAX_STEP_MINUTES``."""
    points = steps(build_daily_readings(status, MAX_STEP_MINUTES), "bikes")
    return points.withColumn("change", col("bikes") - col("previous_bikes"))


def build_reading_timeline(status: DataFrame) -> DataFrame:
    """Return each reading with its previous and next readings."""
    return build_timeline(build_daily_readings(status), STATION_KEY, "bikes")


def get_hourly_stock(daily_readings: DataFrame) -> DataFrame:
    """Return the last reading per station and ``hour_ts`` from the output of :func:`build_daily_readings`."""
    other_cols = [name for name in daily_readings.columns if name not in (TS, "bikes")]
    index = col("index")
    hour = utc_hour(col(TS)[index])
    return (
        explode_with_index(daily_readings)
        .filter(~hour.eqNullSafe(utc_hour(get(TS, index + 1))))
        .select(*other_cols, hour, col("bikes")[index].alias("bikes"))
    )
