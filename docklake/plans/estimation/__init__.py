"""Queries that return estimates based on sketches, samples and models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docklake.jobs import derived
from docklake.models import anomalies, demand, forecast, usage
from docklake.operators import estimates
from docklake.plans.defaults import TRAINING_CUTOFF
from docklake.schemas import STATION_KEY
from docklake.sources.dataset import Dataset
from docklake.sources.scratch import create_output_dir
from docklake.sources.versioned import VersionedTable


def approx_station_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write compact daily sketches and use them to estimate distinct station counts per day, per week and overall."""
    sketches = derived.write_daily_sketches(
        Dataset(spark, data_dir).status, output or create_output_dir(spark, "sketches")
    )
    return estimates.estimate_distinct_counts(sketches)


def approx_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between a station's report time and the fetch time."""
    return estimates.estimate_report_lag(Dataset(spark, data_dir).status)


def snapshot_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Extract a reproducible 10% sample of snapshots per system and day, and return them with their weights."""
    status = Dataset(spark, data_dir).status
    _, sampled_snapshots = derived.extract_sample(
        status, output or create_output_dir(spark, "sample"), seed=seed
    )
    return sampled_snapshots


def availability_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train a model to forecast stock three hours ahead, and backtest the saved model on data after ``cutoff``."""
    dataset = Dataset(spark, data_dir)
    model = forecast.StockForecast(
        spark, output or create_output_dir(spark, "forecast")
    )
    scored = model.backtest(dataset.status, dataset.registry, cutoff)
    return scored.select(*STATION_KEY, "hour_ts", "bikes_before", "actual", "predicted")


def stockout_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train a model of stockout probability three hours ahead, and backtest the saved model on data after ``cutoff``."""
    dataset = Dataset(spark, data_dir)
    model = forecast.StockoutRisk(spark, output or create_output_dir(spark, "risk"))
    scored = model.backtest(dataset.status, dataset.registry, cutoff)
    return scored.select(
        *STATION_KEY,
        "hour_ts",
        "bikes_before",
        (col("actual") == 0).alias("was_empty"),
        "risk",
    )


def station_usage_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group stations into four usage types by their daily profile, and write each type's mean profile."""
    dataset = Dataset(spark, data_dir)
    labelled_profiles = usage.with_usage_type(
        usage.daily_profiles(dataset.status, dataset.registry)
    )
    table = VersionedTable(
        spark, output or create_output_dir(spark, "usage"), usage.MEAN_PROFILE_SCHEMA
    )
    table.replace(usage.compute_mean_profiles(labelled_profiles))
    return labelled_profiles.drop("profile")


def unusual_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a station deviated from its normal pattern, with a likely cause."""
    dataset = Dataset(spark, data_dir)
    return anomalies.detect_anomalous_days(dataset.status, dataset.registry)


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's lost rentals and returns, and recommend bike and dock adjustments."""
    dataset = Dataset(spark, data_dir)
    return demand.estimate_unmet_demand(
        dataset.status, dataset.information, dataset.registry
    )
