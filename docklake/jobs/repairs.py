"""Retry failed runs with resubmitted documents, without modifying the archive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct

from docklake.jobs.ingest import (
    LoadResult,
    attempt_runs,
    get_latest_attempts,
    open_failures,
)
from docklake.operators.joins import with_join_hint, bloom_filter_join
from docklake.operators.periods import collect_distinct_dates, on_dates
from docklake.schemas import DOCUMENT_KEY, REPAIR_SCHEMA, RUN_KEY, STATUS
from docklake.sources.lake import RUN_LOG, Lake
from docklake.sources.scratch import materialize, working_folder
from docklake.sources.tables import read_archive, read_table


@dataclass(frozen=True)
class ReplayResult:
    """The counts logged by the new attempts, and the number of runs still failed across the whole lake."""

    loaded: LoadResult
    open_failures: int


def replay_archive(
    spark: SparkSession, archive: str, repairs: str, lake_root: str
) -> ReplayResult:
    """Run :func:`replay` on the tables at the given paths."""
    return replay(
        Lake(spark, lake_root),
        read_archive(spark, archive),
        read_table(spark, repairs, REPAIR_SCHEMA),
    )


def replay(lake: Lake, payloads: DataFrame, repairs: DataFrame) -> ReplayResult:
    """Retry each failed run that has a repair newer than any already attempted. Other repairs are ignored.

    A feed's latest repair replaces the run's document, even if it is also invalid. The exception is a status document
    that an earlier attempt stored or skipped: it is kept, so ``repairs`` should include the earlier repairs as well.
    The attempt starts from discovery and follows the normal load rules. Replaying the same repairs is idempotent.
    """
    run_log = lake.read(RUN_LOG, dates=collect_distinct_dates(repairs))
    with working_folder(lake.spark, "repairs") as scratch_dir:
        runs = materialize(_get_runs_to_retry(run_log, repairs), scratch_dir)
        is_applicable = (
            (col("feed_name") != STATUS)
            | col("settled").isNull()
            | expr("handed_in <= settled.repaired_ts")
        )
        replacements = materialize(
            repairs.withColumnRenamed("repaired_ts", "handed_in")
            .join(with_join_hint(runs), RUN_KEY)
            .filter(is_applicable)
            .groupBy(DOCUMENT_KEY)
            .agg(max_by("body", "handed_in").alias("body")),
            scratch_dir,
        )
        originals = (
            bloom_filter_join(
                on_dates(payloads, collect_distinct_dates(runs)),
                runs.select(RUN_KEY),
                RUN_KEY,
                "left_semi",
            )
            .join(
                with_join_hint(replacements.select(DOCUMENT_KEY)),
                DOCUMENT_KEY,
                "left_anti",
            )
            .select(*DOCUMENT_KEY, "body", "fetch_error")
        )
        documents = materialize(
            originals.unionByName(replacements, allowMissingColumns=True), scratch_dir
        )
        load_result = attempt_runs(lake, documents, runs.drop("settled"), scratch_dir)
    return ReplayResult(load_result, open_failures(lake).count())


def _get_runs_to_retry(run_log: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the runs to retry, with their next ``attempt`` and latest ``repaired_ts``.

    ``settled`` is the first attempt that stored or skipped the status document, if any.
    """
    latest_repairs = repairs.groupBy(RUN_KEY).agg(F.max("repaired_ts").alias("newest"))
    failed_after_status = run_log.filter(
        col("failed_step").isNotNull() & (col("status_stored") | col("status_skipped"))
    )
    first_status_completion = failed_after_status.groupBy(RUN_KEY).agg(
        F.min(struct("attempt", "repaired_ts")).alias("settled")
    )
    return (
        get_latest_attempts(run_log)
        .filter(col("failed_step").isNotNull())
        .join(latest_repairs, RUN_KEY)
        .filter("repaired_ts IS NULL OR newest > repaired_ts")
        .select(
            *RUN_KEY,
            (col("attempt") + 1).alias("attempt"),
            col("newest").alias("repaired_ts"),
        )
        .join(first_status_completion, RUN_KEY, "left")
    )
