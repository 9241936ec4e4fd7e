"""Queries that ingest the archive into a lake at ``output`` and report on the stored data."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, octet_length

from docklake.jobs import checks, ingest, repairs
from docklake.operators import inventory
from docklake.operators.registry import select_systems
from docklake.plans import defaults
from docklake.schemas import RUN_KEY
from docklake.sources.dataset import Dataset
from docklake.sources.lake import QUARANTINE, Lake
from docklake.sources.scratch import materialize, create_output_dir


def _run_ingest(
    data: Dataset, output: str | None, system_keys: Collection[str] = ()
) -> Lake:
    root = output or create_output_dir(data.spark, "lake")
    ingest.ingest_archive(
        data.spark, data.path("payloads"), data.registry_path, root, system_keys
    )
    return Lake(data.spark, root)


def ingest_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the enabled systems and report the rows written, skips and failures for each run."""
    return ingest.summarize_runs(_run_ingest(Dataset(spark, data_dir), output))


def ingest_named_systems(
    spark: SparkSession,
    data_dir: str,
    system_keys: Collection[str] = defaults.TRIAL_SYSTEMS,
    output: str | None = None,
) -> DataFrame:
    """Ingest only the given systems, even if disabled, and summarize each run."""
    return ingest.summarize_runs(
        _run_ingest(Dataset(spark, data_dir), output, system_keys)
    )


def quarantine_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the enabled systems and list the quarantined runs with their failure reasons."""
    quarantine = _run_ingest(Dataset(spark, data_dir), output).read(QUARANTINE)
    return quarantine.select(
        *RUN_KEY,
        "feed_name",
        "reason",
        octet_length("body").cast("long").alias("body_bytes"),
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the enabled systems, retry failed runs with repaired payloads, and report every attempt."""
    data = Dataset(spark, data_dir)
    lake = _run_ingest(data, output)
    repairs.replay_archive(
        spark, data.path("payloads"), data.path("payload_repairs"), lake.root
    )
    return ingest.get_attempt_history(lake)


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive into a new lake seeded with the existing history, and report growth per partition."""
    data = Dataset(spark, data_dir)
    lake = Lake(spark, create_output_dir(spark, "lake"))
    lake.append_feeds(data.status, data.information)
    feeds_before = lake.read_feeds()
    return inventory.compute_partition_growth(
        feeds_before, _run_ingest(data, lake.root).read_feeds()
    )


def ingest_late_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the archive by arrival date, including late-arriving runs, and report each run with its load batch."""
    data = Dataset(spark, data_dir)
    systems = select_systems(data.registry)
    lake = Lake(spark, output or create_output_dir(spark, "lake"))
    schedule = materialize(ingest.build_load_schedule(data.payloads))
    ingest.backfill_by_day(lake, data.payloads, systems, schedule)
    return ingest.summarize_runs(lake).join(schedule, RUN_KEY)


def ingest_then_check(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.CHECK_TIME_AFTER_INGEST,
    output: str | None = None,
) -> DataFrame:
    """Run the scheduled pipeline: ingest the archive, run the integrity checks, and report both outcomes."""
    data = Dataset(spark, data_dir)
    root = output or create_output_dir(spark, "lake")
    _, check_result = checks.ingest_and_check(
        spark, data.path("payloads"), data.registry_path, root, f"{root}/reports", as_of
    )
    failed_runs = (
        ingest.summarize_runs(Lake(spark, root)).agg(count("failed_step")).scalar()
    )
    outcome_columns = {
        "failed_runs": failed_runs,
        "lake_passed": lit(check_result.passed),
    }
    return check_result.findings.drop("detail").withColumns(outcome_columns)
