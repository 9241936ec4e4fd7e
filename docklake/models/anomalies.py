"""Detect days on which a station's bike count deviates from its baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, median, when

from docklake.operators.enrichment import (
    is_weekend,
    with_local_time_parts,
    with_zone_or_utc,
)
from docklake.operators.series import build_daily_readings, get_hourly_stock
from docklake.schemas import STATION_KEY

# Minimum sample sizes: days per hourly baseline, hours with a baseline per day, and qualifying days per station.
MIN_DAYS_PER_HOUR = 3
MIN_HOURS_PER_DAY = 12
MIN_DAYS_PER_STATION = 5

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Lower bounds on the spread, in bikes and as a fraction of the usual deviation. A short or very regular
# history would otherwise make every small difference look extreme.
_MIN_SPREAD_BIKES = 0.5
_MIN_SPREAD_RATIO = 0.35
# Minimum ratio of absolute bias to deviation for a day to be classified as higher or lower rather than reshaped.
_ONE_SIDED_THRESHOLD = 0.8


def score_days(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute an anomaly score for each station and local date.

    The baseline is the median bike count per local hour, computed separately for weekdays and weekends. ``deviation``
    is a day's mean absolute residual in bikes, and ``bias`` is its mean signed residual. ``score`` is the number of
    robust standard deviations by which ``deviation`` exceeds the station's ``usual_deviation``. Medians keep outlier
    days from skewing the baseline. Every window partition holds one row per day.
    """
    hourly_df = with_local_time_parts(
        get_hourly_stock(with_zone_or_utc(build_daily_readings(status), registry)),
        "hour_ts",
    )
    hour_window = Window.partitionBy(
        "station_id", "local_hour", "weekend", "system_key"
    )
    residual = col("bikes") - col("normal")
    daily_df = (
        hourly_df.select(
            *STATION_KEY, "local_date", "local_hour", is_weekend(), "bikes"
        )
        .withColumns(
            {
                "normal": median("bikes").over(hour_window),
                "known_days": count("*").over(hour_window),
            }
        )
        .filter(col("known_days") >= MIN_DAYS_PER_HOUR)
        .groupBy(*STATION_KEY, "local_date")
        .agg(
            count("*").alias("hours"),
            avg(F.abs(residual)).alias("deviation"),
            avg(residual).alias("bias"),
            F.min("bikes").alias("min_bikes"),
            F.max("bikes").alias("max_bikes"),
        )
        .filter(col("hours") >= MIN_HOURS_PER_DAY)
    )
    station_window = Window.partitionBy(*STATION_KEY)
    usual_deviation = col("usual_deviation")
    excess = col("deviation") - usual_deviation
    spread = greatest(
        _MAD_TO_SIGMA * median(F.abs(excess)).over(station_window),
        _MIN_SPREAD_RATIO * usual_deviation,
        lit(_MIN_SPREAD_BIKES),
    )
    return (
        daily_df.withColumns(
            {
                "usual_deviation": median("deviation").over(station_window),
                "days": count("*").over(station_window),
            }
        )
        .withColumn("score", excess / spread)
        .filter(col("days") >= MIN_DAYS_PER_STATION)
        .drop("days")
    )


def detect_anomalous_days(
    status: DataFrame, registry: DataFrame, min_score: float = 3.5
) -> DataFrame:
    """Return the days from :func:`score_days` scoring at least ``min_score``, with a ``pattern`` that suggests a cause.

    ``empty`` (no bikes all day) suggests a closure, and ``frozen`` (a constant non-zero count) a sensor fault. ``higher``
    and ``lower`` suggest an event or rebalancing, and ``reshaped`` a different hourly profile, such as on a holiday.
    """
    bias_threshold = _ONE_SIDED_THRESHOLD * col("deviation")
    pattern = (
        when(col("max_bikes") == 0, "empty")
        .when(col("min_bikes") == col("max_bikes"), "frozen")
        .when(col("bias") >= bias_threshold, "higher")
        .when(col("bias") <= -bias_threshold, "lower")
        .otherwise("reshaped")
    )
    return (
        score_days(status, registry)
        .filter(col("score") >= min_score)
        .withColumn("pattern", pattern)
    )
