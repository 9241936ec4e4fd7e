"""Approximate aggregations and sampling, for when an exact result does not justify a full scan of the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    trunc,
    unix_seconds,
    xxhash64,
)

from docklake.functions.clock import MIN_EPOCH_MILLIS, utc_date
from docklake.operators.series import drop_null_station_ids
from docklake.schemas import (
    BINARY,
    DATE,
    LONG,
    RUN_KEY,
    STATION_KEY,
    STATUS_GRAIN,
    SYSTEM_DAY_KEY,
    table_schema,
)

SKETCH_SCHEMA = table_schema(
    date=DATE, row_count=LONG, stations=BINARY, observations=BINARY
)

# 2^16 registers give a sketch of at most 64 kB, with a standard error of 0.4%.
HLL_LG_CONFIG_K = 16
# Maximum rank error of an approximate quantile, as a fraction of the group size.
PERCENTILE_RELATIVE_ERROR = 0.001


def build_daily_sketches(status: DataFrame) -> DataFrame:
    """Build row counts and HyperLogLog sketches of stations and observations per UTC date, excluding null station IDs."""
    return (
        drop_null_station_ids(status)
        .groupBy(utc_date())
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*STATION_KEY), HLL_LG_CONFIG_K).alias("stations"),
            hll_sketch_agg(xxhash64(*STATUS_GRAIN), HLL_LG_CONFIG_K).alias(
                "observations"
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations and observations per ``day``, per ``week`` (starting Monday) and over ``all`` dates."""

    def build_period(name: str, start: Column) -> Column:
        return struct(lit(name).alias("period"), start.alias("start"))

    day = col("date")
    periods = array(
        build_period("day", day),
        build_period("week", trunc(day, "week")),
        build_period("all", lit(None)),
    )
    return (
        sketches.select("*", inline(periods))
        .groupBy("period", "start")
        .agg(
            coalesce("start", F.min(day)).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ["stations", "observations"]
            ],
        )
        .drop("start")
    )


def estimate_report_lag(status: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag in seconds from ``last_reported`` to fetch time, per system and UTC date."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    lag = unix_seconds("snapshot_ts") - col("last_reported")
    return (
        status.filter(col("last_reported").between(1, MIN_EPOCH_MILLIS - 1))
        .groupBy("system_key", utc_date())
        .agg(
            count("*").alias("row_count"),
            F.max(lag).alias("max_lag"),
            percentile_approx(
                lag, list(quantiles.values()), int(1 / PERCENTILE_RELATIVE_ERROR)
            ).alias("lags"),
        )
        .select(
            "*",
            *[col("lags")[index].alias(name) for index, name in enumerate(quantiles)],
        )
        .drop("lags")
    )


def sample_snapshots(
    status: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample one in ``downsample_factor`` snapshots, stratified by system and UTC date, with at least one per stratum.

    Snapshots are ranked by a seeded hash of their key, so the sample is deterministic and has no time-of-day bias.
    ``weight`` is the number of snapshots that each sampled one represents.
    """
    system_day_window = Window.partitionBy(*SYSTEM_DAY_KEY)
    sample_size = ceil(col("available") / downsample_factor)
    return (
        status.groupBy(*RUN_KEY, utc_date())
        .agg(count("*").alias("row_count"))
        .withColumn("available", count("*").over(system_day_window))
        .withColumn(
            "draw",
            row_number().over(
                system_day_window.orderBy(xxhash64(lit(seed), *RUN_KEY), "snapshot_ts")
            ),
        )
        .filter(col("draw") <= sample_size)
        .select(
            *RUN_KEY,
            "date",
            "row_count",
            (col("available") / sample_size).alias("weight"),
        )
    )
