"""Lake integrity checks, run standalone or after ingestion in the scheduled cycle."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from docklake.jobs.ingest import LoadResult, ingest_archive
from docklake.operators import integrity
from docklake.schemas import STATUS
from docklake.sources.compacted import open_lake
from docklake.sources.reports import ReportStore
from docklake.sources.scratch import materialize


@dataclass(frozen=True)
class ValidationResult:
    """Validation outcome and detailed findings. ``passed`` is true if no check of severity ``error`` failed."""

    passed: bool
    findings: DataFrame


def check_status(
    status: DataFrame, report_root: str, as_of: datetime | None = None
) -> ValidationResult:
    """Validate status rows and store the report, whether or not the checks pass. ``as_of`` defaults to now."""
    report = materialize(integrity.report(status, as_of or datetime.now(UTC)))
    ReportStore(status.sparkSession, report_root).add(report)
    return ValidationResult(report.first()["passed"], report.select(inline("checks")))


def check_lake(
    spark: SparkSession, lake_root: str, report_root: str, as_of: datetime | None = None
) -> ValidationResult:
    """Run :func:`check_status` on a lake. A missing lake is treated as empty and fails validation."""
    return check_status(open_lake(spark, lake_root).read(STATUS), report_root, as_of)


def check_systems(status: DataFrame, as_of: datetime | None = None) -> ValidationResult:
    """Validate all status rows, with per-system findings that show which systems could be released independently."""
    results = materialize(
        integrity.run_checks_by_scope(status, as_of or datetime.now(UTC))
    )
    return ValidationResult(
        results.filter(col("scope") == "lake").first()["passed"], results
    )


def ingest_and_check(
    spark: SparkSession,
    archive: str,
    registry: str,
    lake_root: str,
    report_root: str,
    as_of: datetime | None = None,
    system_keys: Collection[str] = (),
) -> tuple[LoadResult, ValidationResult]:
    """Load an archive, then validate the resulting lake. Failed runs neither block nor fail the checks."""
    load_result = ingest_archive(spark, archive, registry, lake_root, system_keys)
    return load_result, check_lake(spark, lake_root, report_root, as_of)
