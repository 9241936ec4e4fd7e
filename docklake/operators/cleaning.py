"""Data profiling and cleaning. The lake stores feed values as reported; data quality rules are applied here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    count_distinct,
    desc,
    explode_outer,
    first,
    greatest,
    isnull,
    least,
    lit,
    lower,
    percentile,
    posexplode,
    regexp_replace,
    struct,
    timestamp_micros,
    trim,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from docklake.functions.clock import is_within_minutes, feed_stamp, utc_date
from docklake.functions.coercion import WHITESPACE_PATTERN
from docklake.operators.joins import (
    split_by_bloom_filter,
    bloom_filter_join,
    splittable,
)
from docklake.operators.series import (
    build_daily_series,
    drop_null_station_ids,
    sessionize,
    build_timeline,
    explode_series,
)
from docklake.schemas import (
    COUNT_COLUMNS,
    FLAG_COLUMNS,
    STATION_KEY,
    STATION_DAY_KEY,
    STATUS_SCHEMA,
)
from docklake.sources.scratch import materialize

# Among rows with the same station and timestamp, keep the greatest by these columns. Nulls sort lowest.
TIE_BREAKERS = ["last_reported", "feed_last_updated", *COUNT_COLUMNS, *FLAG_COLUMNS]

PLAUSIBILITY_RULES = [
    "negative_count",
    "ebikes_above_bikes",
    "above_capacity",
    "renting_uninstalled",
    "reported_ahead",
]


def column_profile(status: DataFrame) -> DataFrame:
    """Compute null, zero and distinct counts, min, max and mean for each status value column per system.

    Flags are cast to 0 and 1. Rows are pre-aggregated by value, so the exact distinct count does not need
    to hold a set per group.
    """
    column_names = ["feed_last_updated", *COUNT_COLUMNS, *FLAG_COLUMNS, "last_reported"]
    value, frequency = col("value"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    unpivoted_values = posexplode(
        array(*[col(name).cast("long") for name in column_names])
    ).alias("position", "value")
    weighted_sum = F.sum(value.cast("decimal(19,0)") * frequency.cast("decimal(18,0)"))
    return (
        status.select("system_key", unpivoted_values)
        .groupBy("system_key", "position", "value")
        .count()
        .groupBy("system_key", lit(column_names)[col("position")].alias("column_name"))
        .agg(
            F.sum(frequency).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == 0).alias("zero_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(
                weighted_sum.cast("double"), count_rows_where(value.isNotNull())
            ).alias("mean_value"),
        )
    )


def deduplicate(status: DataFrame) -> DataFrame:
    """Keep the earliest fetched row per station and ``feed_stamp``, with the key's row count in ``copies``.

    Duplicates are rare, so only key hashes are shuffled to detect them. Candidate duplicates are then
    grouped by the full key, and all other rows avoid the shuffle.
    """
    dedup_key = ["feed_stamp", "station_id", "system_key"]
    keyed_status = drop_null_station_ids(status).select(
        *STATUS_SCHEMA.names, feed_stamp()
    )
    key_hash = xxhash64(*dedup_key)
    duplicate_hashes = (
        keyed_status.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(col("count") > 1)
    )
    candidate_duplicates, unique_rows = split_by_bloom_filter(
        keyed_status, key_hash, duplicate_hashes.select("key_hash")
    )
    priority = struct((-unix_micros("snapshot_ts")).alias("earliness"), *TIE_BREAKERS)
    deduplicated = materialize(
        candidate_duplicates.groupBy(dedup_key)
        .agg(F.max(priority).alias("row"), count("*").alias("copies"))
        .select(
            "*", "row.*", timestamp_micros(-col("row.earliness")).alias("snapshot_ts")
        )
        .select(*keyed_status.columns, "copies")
    )
    return unique_rows.withColumn("copies", lit(1).cast("long")).unionByName(
        deduplicated
    )


def _find_exceeded_capacities(
    status: DataFrame, information: DataFrame, occupied: Column
) -> DataFrame:
    """Return the maximum listed ``capacity`` per station and UTC day, where ``occupied`` exceeds it in any row."""
    capacities = drop_null_station_ids(information).select(
        *STATION_KEY, utc_date(), "capacity"
    )
    occupancy = drop_null_station_ids(status).select(
        *STATION_KEY, utc_date(), occupied.alias("occupied")
    )
    return (
        occupancy.unionByName(capacities, allowMissingColumns=True)
        .groupBy(STATION_DAY_KEY)
        .agg(F.max("capacity").alias("capacity"), F.max("occupied").alias("occupied"))
        .filter("occupied > capacity")
        .drop("occupied")
    )


def with_rule_violations(status: DataFrame, information: DataFrame) -> DataFrame:
    """Add a boolean column per plausibility rule that is true when the status row violates it.

    A rule that evaluates to null is not a violation. Capacity is the station's maximum for that UTC day.
    It is joined only for the days on which it is exceeded, so the other rows are never shuffled.
    """
    bikes = col("num_bikes_available")
    feed_ts = col("feed_last_updated")
    occupied = bikes.cast("long") + col("num_docks_available")
    exceeded_capacities = materialize(
        _find_exceeded_capacities(status, information, occupied)
    )
    rules = {
        "negative_count": least(*COUNT_COLUMNS) < 0,
        "ebikes_above_bikes": col("num_ebikes_available") > bikes,
        "above_capacity": occupied > col("capacity"),
        "renting_uninstalled": col("is_renting") & ~col("is_installed"),
        "reported_ahead": (feed_ts > 0) & (col("last_reported") > feed_ts),
    }
    violation_flags = [
        rules[name].eqNullSafe(True).alias(name) for name in PLAUSIBILITY_RULES
    ]
    status_with_capacity = bloom_filter_join(
        status.withColumn("date", utc_date()),
        exceeded_capacities,
        STATION_DAY_KEY,
        "left",
    )
    return status_with_capacity.select(*status.columns, *violation_flags)


def canonicalize_station_types(information: DataFrame) -> DataFrame:
    """Map each ``station_type`` spelling to a normalized ``category`` and that category's most common spelling.

    Spellings share a category if they differ only in case and whitespace. Frequency is measured in distinct
    stations rather than rows, so it does not depend on how many days a station was listed.
    """
    category = trim(
        regexp_replace(lower("station_type"), f"{WHITESPACE_PATTERN}+", " ")
    )
    spelling_counts = (
        information.select("station_type", *STATION_KEY)
        .dropna()
        .distinct()
        .groupBy("station_type")
        .agg(
            count("*").alias("stations"),
            count_distinct("system_key").alias("system_count"),
        )
        .select("station_type", category.alias("category"), "stations", "system_count")
    )
    frequency_window = Window.partitionBy("category").orderBy(
        desc("stations"), "station_type"
    )
    return spelling_counts.withColumn(
        "preferred", first("station_type").over(frequency_window)
    )


def find_stale_reports(status: DataFrame, minutes: int = 120) -> DataFrame:
    """Find periods longer than ``minutes`` in which a station's ``last_reported`` did not change."""
    reports = drop_null_station_ids(status).filter(col("last_reported").isNotNull())
    last_reported = col("last_reported")
    repeated_reports = (
        build_timeline(
            build_daily_series(reports, STATION_KEY, "last_reported"),
            STATION_KEY,
            "last_reported",
        )
        .withColumn("opens", ~last_reported.eqNullSafe(col("previous_last_reported")))
        .withColumn("closes", ~last_reported.eqNullSafe(col("next_last_reported")))
        .filter("NOT (opens AND closes)")
    )
    return (
        sessionize(repeated_reports, STATION_KEY, last_reported=(F.max, last_reported))
        .filter(~is_within_minutes("first_ts", "last_ts", minutes))
        .select(
            *STATION_KEY,
            "first_ts",
            "last_ts",
            "last_reported",
            "snapshots",
            isnull("next_ts").alias("ongoing"),
        )
    )


def find_bike_count_outliers(
    status: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find bike counts more than ``iqr_multiplier`` interquartile ranges (IQR) outside their station's quartiles.

    The IQR has a lower bound of 1. Negative counts and sentinel values are included, since they are what this
    check should detect. Exact quartiles come from a frequency table with one row per station and bike count.
    """
    bike_counts = drop_null_station_ids(status).select(
        *STATION_KEY, "snapshot_ts", col("num_bikes_available").alias("bikes")
    )
    daily_series = build_daily_series(bike_counts.dropna(), STATION_KEY, "bikes")
    quartiles = (
        daily_series.select(*STATION_KEY, explode_outer("bikes").alias("bikes"))
        .groupBy(*STATION_KEY, "bikes")
        .count()
        .groupBy(STATION_KEY)
        .agg(percentile("bikes", [0.25, 0.75], col("count")).alias("quartiles"))
        .select(
            *STATION_KEY,
            col("quartiles")[0].alias("q1"),
            col("quartiles")[1].alias("q3"),
        )
    )
    q1, q3 = col("q1"), col("q3")
    margin = iqr_multiplier * greatest(q3 - q1, lit(1.0))
    days_with_outliers = daily_series.join(splittable(quartiles), STATION_KEY).filter(
        (array_min("bikes") < q1 - margin) | (array_max("bikes") > q3 + margin)
    )
    return (
        explode_series(days_with_outliers, "bikes")
        .filter(~col("bikes").between(q1 - margin, q3 + margin))
        .select(*STATION_KEY, "snapshot_ts", "bikes", "q1", "q3")
    )
