"""Ingest landed feed documents into the lake.

Loads are idempotent and can be restarted after an interruption at any point:

* All rows of a document go into one file, so each document is written atomically.
* Existing keys are read from the lake itself, and only missing documents are written.
* The run log is written last. A logged run is complete and is not parsed again.
* A restart on the same documents resumes from the parsing checkpoint, see :mod:`docklake.jobs.parsing`.

A run with incomplete or malformed documents stays failed unless it gets another *attempt*, either from a load
with ``retry_failed`` or from :mod:`docklake.jobs.repairs` with repaired documents.

A load lists and reads only the lake partitions for its own systems and dates. Bodies are parsed without a shuffle,
unless there are too few files for the available cores. Only quarantine candidates are shuffled afterwards.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection
from contextlib import ExitStack
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    from_json,
    lit,
    octet_length,
    struct,
)

from docklake.functions.clock import utc_date
from docklake.jobs.parsing import examined_documents
from docklake.operators import admission
from docklake.operators.documents import flatten_stations
from docklake.operators.joins import with_join_hint, fits_broadcast
from docklake.operators.periods import collect_distinct_dates, on_dates
from docklake.operators.registry import select_systems
from docklake.schemas import (
    DOCUMENT_KEY,
    INFORMATION,
    RUN_KEY,
    RUN_SUMMARY_SCHEMA,
    STATUS,
)
from docklake.session import run_concurrently
from docklake.sources import files
from docklake.sources.lake import QUARANTINE, RUN_LOG, Lake, with_partition_columns
from docklake.sources.scratch import materialize, working_folder
from docklake.sources.tables import read_archive, read_registry

log = logging.getLogger(__name__)

_FAILURE_COLUMNS = [*DOCUMENT_KEY, "attempt", "reason"]
# A short IN list enables file skipping. A long one skips nothing and costs several JVM calls per key.
_MAX_LISTED_SYSTEMS = 100


@dataclass(frozen=True)
class LoadResult:
    """Run and row counts logged by one load, excluding runs completed by earlier loads."""

    runs: int = 0
    failed_runs: int = 0
    status_rows: int = 0
    info_rows: int = 0

    def __add__(self, other: LoadResult) -> LoadResult:
        return LoadResult(*map(sum, zip(astuple(self), astuple(other))))


@dataclass(frozen=True)
class _LoadScope:
    """The systems and dates of a load's runs. Their size is bounded by the registry and date range, not data volume."""

    systems: list[str]
    dates: list[date]

    @classmethod
    def of(cls, runs: DataFrame) -> _LoadScope:
        return cls(
            *runs.agg(collect_set("system_key"), collect_set(utc_date())).first()
        )

    def select(self, payloads: DataFrame) -> DataFrame:
        date_filtered = on_dates(payloads, self.dates).drop("date")
        if len(self.systems) <= _MAX_LISTED_SYSTEMS:
            return date_filtered.filter(col("system_key").isin(self.systems))
        keys = explode(from_json(lit(json.dumps(self.systems)), "array<string>")).alias(
            "system_key"
        )
        return date_filtered.join(
            date_filtered.sparkSession.range(1).select(keys).hint("broadcast"),
            "system_key",
            "left_semi",
        )


def ingest_archive(
    spark: SparkSession,
    archive_path: str,
    registry_path: str,
    lake_root: str,
    system_keys: Collection[str] = (),
    retry_failed: bool = False,
    dates: Collection[date] | None = None,
) -> LoadResult:
    """Load archived documents into a lake for the given systems, or for all enabled systems by default.

    An unknown key or an empty selection raises ``SelectionError`` before anything is written. Failed runs
    are quarantined and counted, and do not stop the others.

    Finding new runs takes one key scan of the whole archive, or of just the given fetch ``dates``.
    For scheduled loads, ``StreamingIngest`` reads only new files instead, and still loads late-arriving runs.
    """
    systems = select_systems(read_registry(spark, registry_path), system_keys)
    payloads = read_archive(spark, archive_path)
    return load(
        Lake(spark, lake_root),
        payloads if dates is None else on_dates(payloads, dates),
        systems,
        retry_failed,
    )


def load(
    lake: Lake, payloads: DataFrame, systems: DataFrame, retry_failed: bool = False
) -> LoadResult:
    """Load the runs of ``systems`` that are not yet in the lake's run log.

    With ``retry_failed``, runs logged as failed are retried, for example after the archive was repaired.
    Previously written rows are kept, and the new outcome is logged under the next ``attempt``.
    """
    return _load_runs(
        lake,
        payloads,
        _get_distinct_runs(payloads).join(systems, "system_key", "left_semi"),
        retry_failed,
    )


def _get_distinct_runs(payloads: DataFrame) -> DataFrame:
    """Return the distinct run keys, validating the archive's date partitions because loads use them for pruning."""
    if "date" in payloads.columns:
        error_message = (
            "the archive's date folders must be the UTC dates of snapshot_ts"
        )
        payloads = payloads.filter(
            assert_true(col("date") == utc_date(), error_message).isNull()
        )
    return payloads.select(RUN_KEY).distinct()


def _load_runs(
    lake: Lake, payloads: DataFrame, landed_runs: DataFrame, retry_failed: bool = False
) -> LoadResult:
    with working_folder(lake.spark, "ingest") as scratch_dir:
        runs = materialize(landed_runs, scratch_dir).withColumn("attempt", lit(1))
        if files.exists(lake.spark, lake.path(RUN_LOG)):
            latest_attempts = get_latest_attempts(
                lake.read(RUN_LOG, dates=collect_distinct_dates(runs))
            ).withColumnRenamed("attempt", "tried")
            is_pending = (
                col("tried").isNull()
                | lit(retry_failed) & col("failed_step").isNotNull()
            )
            next_attempt = coalesce(col("tried") + 1, "attempt").alias("attempt")
            runs = materialize(
                runs.join(latest_attempts, RUN_KEY, "left")
                .filter(is_pending)
                .select(*RUN_KEY, next_attempt),
                scratch_dir,
            )
        return attempt_runs(
            lake,
            payloads,
            runs.withColumn("repaired_ts", lit(None).cast("timestamp")),
            scratch_dir,
        )


def attempt_runs(
    lake: Lake, payloads: DataFrame, runs: DataFrame, scratch_dir: str
) -> LoadResult:
    """Load the materialized ``runs`` and log each with its ``attempt`` and ``repaired_ts``."""
    scope = _LoadScope.of(runs)
    if not scope.dates:
        return LoadResult()
    with ExitStack() as stack:
        # Partition discovery slows down with every system, so overlap it with parsing to keep the executors busy.
        parsed, existing_keys = run_concurrently(
            lake.spark,
            lambda: stack.enter_context(
                examined_documents(lake, scope.select(payloads), runs)
            ),
            lambda: _get_existing_keys(lake, scope),
        )
        if fits_broadcast(runs):
            runs = runs.hint("broadcast")
        outcomes = admission.decide_run_outcomes(
            parsed.join(runs, RUN_KEY, "left_semi"), *existing_keys
        )
        # The decisions depend on the lake's state before this load, so they must never be recomputed.
        decisions = materialize(outcomes.join(runs, RUN_KEY), scratch_dir)
        result, *_ = run_concurrently(
            lake.spark,
            lambda: _summarize_decisions(decisions),
            lambda: _write_accepted_documents(
                lake, STATUS, parsed, decisions.select("status_row_id")
            ),
            lambda: _write_accepted_documents(
                lake, INFORMATION, parsed, decisions.select("info_row_id")
            ),
            lambda: _quarantine_failures(
                lake, payloads, parsed, decisions, scope.dates
            ),
        )
        # Runs with conflicting keys share a system and a date. Writing them to one file logs them atomically.
        lake.write(RUN_LOG, decisions.repartitionByRange("date", "system_key"))
    if result.failed_runs:
        log.warning(
            "%d of %d runs are quarantined in %s",
            result.failed_runs,
            result.runs,
            lake.path(QUARANTINE),
        )
    return result


def _get_existing_keys(lake: Lake, scope: _LoadScope) -> list[DataFrame]:
    """Return the tick and day keys claimed by stored rows or by a logged attempt, which may have written no rows."""
    run_log = lake.read(RUN_LOG, dates=scope.dates)
    keys_by_flag = {
        "status_stored": admission.get_existing_ticks(
            lake.read(STATUS, scope.systems, scope.dates)
        ),
        "info_stored": admission.get_existing_days(
            lake.read(INFORMATION, scope.systems, scope.dates)
        ),
    }
    return [
        keys.withColumn("logged", lit(False)).union(
            run_log.filter(stored_flag).select(*keys.columns, lit(True))
        )
        for stored_flag, keys in keys_by_flag.items()
    ]


def _summarize_decisions(decisions: DataFrame) -> LoadResult:
    totals = decisions.agg(
        count("*"), count("failed_step"), F.sum("status_rows"), F.sum("info_rows")
    )
    return LoadResult(*totals.first())


def _write_accepted_documents(
    lake: Lake, feed: str, parsed: DataFrame, row_ids: DataFrame
) -> None:
    """Write the accepted documents. They are shuffled whole and flattened only in the write task."""
    accepted_ids = with_join_hint(row_ids.toDF("row_id").dropna())
    feed_documents = parsed.filter(col("feed_name") == feed)
    accepted = feed_documents.join(
        accepted_ids, col("facts.row_id") == col("row_id"), "left_semi"
    )
    lake.write(
        feed,
        with_partition_columns(flatten_stations(lake.gather(feed, accepted), feed)),
    )


def _quarantine_failures(
    lake: Lake,
    payloads: DataFrame,
    parsed: DataFrame,
    decisions: DataFrame,
    dates: list[date],
) -> None:
    """Quarantine each failed attempt once, with the failed step's document if there is one.

    Invalid documents are retained during parsing. Only valid ones missing from their run's feed list are re-read.
    """
    failed = decisions.filter(col("failed_step").isNotNull()).withColumnRenamed(
        "failed_step", "feed_name"
    )
    columns = [*DOCUMENT_KEY, "body", "fetch_error"]
    failed_documents = parsed.filter("faulty").select(columns)
    unlisted = failed.filter(col("reason") == "not_listed").select(DOCUMENT_KEY)
    scope = _LoadScope.of(unlisted)
    if scope.dates:
        failed_documents = failed_documents.union(
            scope.select(payloads)
            .join(with_join_hint(unlisted), DOCUMENT_KEY, "left_semi")
            .select(columns)
        )
    new_failures = failed.select(_FAILURE_COLUMNS).join(
        failures(lake, dates), _FAILURE_COLUMNS, "left_anti"
    )
    lake.append(
        QUARANTINE,
        new_failures.join(
            failed_documents.dropDuplicates(DOCUMENT_KEY).hint("merge"),
            DOCUMENT_KEY,
            "left",
        ),
    )


def build_load_schedule(payloads: DataFrame) -> DataFrame:
    """Return each run with its ``load_date``, the UTC date on which its last row landed."""
    return payloads.groupBy(RUN_KEY).agg(
        utc_date(F.max("landed_ts")).alias("load_date")
    )


def backfill_by_day(
    lake: Lake, payloads: DataFrame, systems: DataFrame, schedule: DataFrame
) -> dict[date, LoadResult]:
    """Backfill from an archive with one load per ``load_date``, producing the same lake as a daily job would.

    A late-arriving run goes to the partition of its fetch time, unless a newer run has already claimed its key.
    """
    results = {}
    for (load_date,) in sorted(schedule.select("load_date").distinct().collect()):
        scheduled_runs = schedule.filter(col("load_date") == load_date).select(RUN_KEY)
        results[load_date] = _load_runs(
            lake, payloads, scheduled_runs.join(systems, "system_key", "left_semi")
        )
    return results


def get_latest_attempts(run_log: DataFrame) -> DataFrame:
    """Return the latest attempt of each run in the run log."""
    superseded = run_log.filter(col("attempt") > 1).select(
        *RUN_KEY, (col("attempt") - 1).alias("attempt")
    )
    return run_log.join(superseded, superseded.columns, "left_anti")


def summarize_runs(lake: Lake) -> DataFrame:
    """Aggregate each run's attempts into a row count and skip flag per feed, plus the step that still fails."""
    latest_attempt = F.max(
        struct("attempt", "status_skipped", "info_skipped", "failed_step")
    )
    aggregations = [latest_attempt["failed_step"].alias("failed_step")]
    for step in ("status", "info"):
        is_skipped = latest_attempt[f"{step}_skipped"] & ~bool_or(f"{step}_stored")
        aggregations += [
            F.sum(f"{step}_rows").alias(f"{step}_rows"),
            is_skipped.alias(f"{step}_skipped"),
        ]
    return (
        lake.read(RUN_LOG)
        .groupBy(RUN_KEY)
        .agg(*aggregations)
        .select(RUN_SUMMARY_SCHEMA.names)
    )


def failures(lake: Lake, dates: Collection[date] | None = None) -> DataFrame:
    """Read every quarantined attempt with its reason and document. A null ``attempt`` defaults to 1."""
    return lake.read(QUARANTINE, dates=dates).fillna({"attempt": 1})


def open_failures(lake: Lake) -> DataFrame:
    """Return the unresolved :func:`failures`, those from each run's latest attempt."""
    latest_attempts = get_latest_attempts(lake.read(RUN_LOG)).withColumnRenamed(
        "failed_step", "feed_name"
    )
    return failures(lake).join(latest_attempts, _FAILURE_COLUMNS, "left_semi")


def get_attempt_history(lake: Lake) -> DataFrame:
    """Return each attempt's outcome, the size of the document it failed on, and whether it is ``still_open``."""
    document_sizes = failures(lake).select(
        *_FAILURE_COLUMNS, octet_length("body").cast("long").alias("body_bytes")
    )
    is_latest = col("attempt") == F.max("attempt").over(Window.partitionBy(*RUN_KEY))
    return (
        lake.read(RUN_LOG)
        .withColumns(
            {
                "feed_name": col("failed_step"),
                "still_open": is_latest & col("failed_step").isNotNull(),
            }
        )
        .join(document_sizes, _FAILURE_COLUMNS, "left")
        .select(
            *RUN_KEY,
            "attempt",
            *RUN_SUMMARY_SCHEMA.names[len(RUN_KEY) :],
            "reason",
            "body_bytes",
            "still_open",
        )
    )
