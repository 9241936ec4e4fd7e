"""Data quality queries on the integrity, completeness and plausibility of the stored history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docklake.jobs import checks, derived
from docklake.operators import cleaning, coverage, integrity
from docklake.plans.defaults import CHECK_TIME
from docklake.schemas import STATION_KEY
from docklake.sources.dataset import Dataset
from docklake.sources.reports import ReportStore
from docklake.sources.scratch import create_output_dir


def integrity_checks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CHECK_TIME,
    output: str | None = None,
) -> DataFrame:
    """Run the five integrity checks and write the report."""
    status = Dataset(spark, data_dir).status
    return checks.check_status(
        status, output or create_output_dir(spark, "reports"), as_of
    ).findings


def status_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the status table is not empty."""
    return integrity.run_single_check(
        Dataset(spark, data_dir).status, "status_not_empty", CHECK_TIME
    )


def status_grain_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that status rows are unique per station and feed timestamp."""
    return integrity.run_single_check(
        Dataset(spark, data_dir).status, "status_grain_unique", CHECK_TIME
    )


def station_id_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no status row has a null ``station_id``."""
    return integrity.run_single_check(
        Dataset(spark, data_dir).status, "station_id_not_null", CHECK_TIME
    )


def raw_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Check that the latest snapshot is within the freshness threshold."""
    return integrity.run_single_check(
        Dataset(spark, data_dir).status, "raw_freshness", as_of
    )


def systems_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at least one system has status rows."""
    return integrity.run_single_check(
        Dataset(spark, data_dir).status, "systems_reporting", CHECK_TIME
    )


def integrity_verdict(
    spark: SparkSession, data_dir: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Report whether the integrity checks pass, both overall and per system."""
    return checks.check_systems(Dataset(spark, data_dir).status, as_of).findings


def report_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an integrity report for each day of the history and read back all check results."""
    store = ReportStore(spark, output or create_output_dir(spark, "reports"))
    store.add(integrity.build_daily_reports(Dataset(spark, data_dir).status))
    return store.check_history().drop("detail")


def status_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys and the likely cause of each."""
    return integrity.repeated_keys(Dataset(spark, data_dir).status)


def system_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Classify each enabled system as fresh, stale or silent (no data)."""
    data = Dataset(spark, data_dir)
    return integrity.check_system_freshness(data.status, data.registry, as_of)


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collection counts per system and hour, including hours with no data."""
    return coverage.hourly_coverage(Dataset(spark, data_dir).status)


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a system has no stored data."""
    return coverage.collection_gaps(Dataset(spark, data_dir).status)


def feed_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the reliability of the timestamps reported by each feed."""
    return coverage.audit_feed_timestamps(Dataset(spark, data_dir).status)


def station_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a station was missing from a feed that was still being collected."""
    return coverage.find_station_dropouts(Dataset(spark, data_dir).status)


def station_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that appear in the status table but not the information table, or vice versa."""
    data = Dataset(spark, data_dir)
    return coverage.find_unmatched_stations(data.status, data.information)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each status value column per system."""
    return cleaning.column_profile(Dataset(spark, data_dir).status)


def status_plausibility(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split status rows into clean and quarantine tables, and return the quarantined rows with their violations."""
    data = Dataset(spark, data_dir)
    root = output or create_output_dir(spark, "plausibility")
    _, quarantine = derived.quarantine_implausible_rows(
        data.status, data.information, root
    )
    return quarantine.select(*STATION_KEY, "snapshot_ts", *cleaning.PLAUSIBILITY_RULES)


def station_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each station type variant to its most common spelling."""
    return cleaning.canonicalize_station_types(Dataset(spark, data_dir).information)


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a station's ``last_reported`` timestamp did not change."""
    return cleaning.find_stale_reports(Dataset(spark, data_dir).status)


def count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bike counts that are outliers for their station."""
    return cleaning.find_bike_count_outliers(Dataset(spark, data_dir).status)
