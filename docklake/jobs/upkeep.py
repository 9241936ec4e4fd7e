"""Nightly lake maintenance, for any mix of file layouts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from docklake.jobs.checks import ValidationResult, check_status
from docklake.jobs.compaction import CompactionResult, compact
from docklake.schemas import STATUS
from docklake.session import run_concurrently
from docklake.sources.lake import Lake

DAILY_TOTALS_SQL = """
    SELECT system, date,
           count(*) AS row_count,
           count(ttl) AS ttl_rows,
           count_if(is_renting) AS renting_rows,
           sum(num_bikes_available) AS bikes,
           sum(num_ebikes_available) AS ebikes,
           sum(num_docks_available) AS docks
    FROM raw_station_status
    GROUP BY system, date
"""


def check_and_compact(
    lake: Lake, report_root: str, target_path: str, as_of: datetime | None = None
) -> tuple[ValidationResult, CompactionResult]:
    """Validate the status table and refresh its compacted copy. The copy is exact, so failed checks do not block it."""
    validation, compaction = run_concurrently(
        lake.spark,
        lambda: check_status(lake.read(STATUS), report_root, as_of),
        lambda: compact(lake, target_path),
    )
    return validation, compaction


def compute_daily_totals(lake: Lake) -> DataFrame:
    """Compute row counts and sums per status partition, including retired columns.

    Use them to reconcile a lake against a copy or an earlier day.
    """
    return lake.sql(DAILY_TOTALS_SQL)
