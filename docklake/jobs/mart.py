"""Build an analytics mart from the raw lake, with one row per station and local day.

::

    <output>/edition=<number>/staged/rejected=false/        clean rows, one per station and tick
    <output>/edition=<number>/staged/rejected=true/         rejected rows, with their rule violations
    <output>/edition=<number>/station_days/local_date=<day>/
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if

from docklake.functions.clock import utc_date
from docklake.jobs.derived import write_by_validity
from docklake.operators import cleaning, enrichment
from docklake.operators.activity import flow_aggregates
from docklake.operators.series import compute_reading_deltas
from docklake.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STATION_KEY,
    STRING,
    table_schema,
)
from docklake.session import run_concurrently
from docklake.sources import files
from docklake.sources.editions import EditionStore
from docklake.sources.scratch import materialize, working_folder
from docklake.sources.tables import read_table

STATION_DAY_SCHEMA = table_schema(
    system_key=STRING,
    station_id=STRING,
    local_date=DATE,
    is_local=BOOLEAN,
    name=STRING,
    capacity=INT,
    region_id=STRING,
    raw_rows=LONG,
    rejected_rows=LONG,
    clean_rows=LONG,
    mean_bikes=DOUBLE,
    empty_share=DOUBLE,
    inflow=LONG,
    outflow=LONG,
)


class ReconciliationError(RuntimeError):
    """The result does not account for every input row, and was not published."""


def build_station_days(
    status: DataFrame, information: DataFrame, registry: DataFrame, output: str
) -> DataFrame:
    """Deduplicate, clean and enrich the raw tables, publish the result as a new edition and read it back.

    The edition is published only if the null-id, duplicate, rejected and clean row counts add up to the input
    count. Until then, and after any failure, readers see the previous edition.
    """
    spark = status.sparkSession
    with EditionStore(spark, output).draft() as draft_dir, working_folder(
        spark, "mart"
    ) as scratch_dir:
        validated = cleaning.with_rule_violations(
            cleaning.deduplicate(status), information
        )
        staged = write_by_validity(validated, f"{draft_dir}/staged")
        daily_stats = materialize(station_days(staged, registry), scratch_dir)
        enriched = enrichment.with_details_as_of(daily_stats, information).select(
            STATION_DAY_SCHEMA.names
        )
        writer = enriched.hint("rebalance", "local_date").write.partitionBy(
            "local_date"
        )
        run_concurrently(
            spark,
            lambda: writer.parquet(f"{draft_dir}/station_days", compression="zstd"),
            lambda: _reconcile_row_counts(status, daily_stats),
        )
    return read_station_days(spark, output)


def read_station_days(spark: SparkSession, output: str) -> DataFrame:
    return read_table(
        spark,
        files.escape_glob(f"{EditionStore(spark, output).newest()}/station_days"),
        STATION_DAY_SCHEMA,
    )


def station_days(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate counts of all staged rows, and availability and flows of clean rows, per station and local date.

    Systems without a valid time zone fall back to the UTC date, with ``is_local`` false. A delta is attributed to
    the day of its later reading, and ``snapshot_ts`` is that of the day's latest row.
    """
    is_rejected = col("rejected")
    readings = compute_reading_deltas(staged.filter(~is_rejected)).select(
        *STATION_KEY, "snapshot_ts", "bikes", "change"
    )
    staged_rows = staged.select(*STATION_KEY, "snapshot_ts", "copies", "rejected")
    return (
        enrichment.with_local_time(
            staged_rows.unionByName(readings, allowMissingColumns=True), registry
        )
        .groupBy(
            *STATION_KEY,
            coalesce("local_date", utc_date()).alias("local_date"),
            col("local_date").isNotNull().alias("is_local"),
        )
        .agg(
            F.sum("copies").alias("raw_rows"),
            count_if(is_rejected).alias("rejected_rows"),
            count_if(~is_rejected).alias("clean_rows"),
            avg("bikes").alias("mean_bikes"),
            avg((col("bikes") == 0).cast("int")).alias("empty_share"),
            *flow_aggregates(),
            F.max("snapshot_ts").alias("snapshot_ts"),
        )
    )


def _reconcile_row_counts(status: DataFrame, daily_stats: DataFrame) -> None:
    input_rows, rows_with_id = status.agg(count("*"), count("station_id")).first()
    totals = daily_stats.agg(
        F.sum("raw_rows"), F.sum("rejected_rows"), F.sum("clean_rows")
    ).first()
    raw, rejected, clean = (total or 0 for total in totals)
    row_counts = {
        "without id": input_rows - rows_with_id,
        "repeated": raw - rejected - clean,
        "rejected": rejected,
        "clean": clean,
    }
    if sum(row_counts.values()) != input_rows or min(row_counts.values()) < 0:
        raise ReconciliationError(
            f"the input has {input_rows} rows, but the result accounts for {row_counts}"
        )
