"""Derived tables stored alongside the lake. Each job takes the table's directory and returns the table."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, greatest

from docklake.functions.clock import SECONDS_PER_MINUTE, add_seconds
from docklake.operators import activity, cleaning, dimensions, estimates
from docklake.operators.joins import salted_join
from docklake.operators.periods import collect_distinct_dates
from docklake.operators.series import MAX_STEP_MINUTES, filter_valid_stock
from docklake.schemas import LONG, RUN_KEY, STATUS_SCHEMA, table_schema
from docklake.session import temporary_setting
from docklake.sources.editions import EditionStore
from docklake.sources.files import escape_glob
from docklake.sources.scratch import materialize
from docklake.sources.tables import read_table
from docklake.sources.versioned import VersionedTable

DEDUPLICATED_SCHEMA = table_schema(STATUS_SCHEMA, feed_stamp=LONG, copies=LONG)


def stage_deduplicated(status: DataFrame, root: str) -> DataFrame:
    """Rebuild the deduplicated staging table, with exactly one row per station and feed update."""
    table = VersionedTable(status.sparkSession, root, DEDUPLICATED_SCHEMA)
    table.replace(cleaning.deduplicate(status))
    return table.read()


def quarantine_implausible_rows(
    status: DataFrame, information: DataFrame, root: str
) -> tuple[DataFrame, DataFrame]:
    """Publish a new version containing the valid rows, unchanged, and the rejected rows with their rule violations."""
    versions = EditionStore(status.sparkSession, root)
    with versions.draft() as staging_dir:
        schema = write_by_validity(
            cleaning.with_rule_violations(status, information), f"{staging_dir}/rows"
        ).schema
    rows = read_table(
        status.sparkSession, escape_glob(f"{versions.newest()}/rows"), schema
    )
    return rows.filter(~col("rejected")).select(status.columns), rows.filter(
        "rejected"
    ).drop("rejected")


def write_by_validity(validated: DataFrame, output_dir: str) -> DataFrame:
    """Write validated rows to a new directory in one pass, partitioned by ``rejected``, and read them all back."""
    flagged = validated.withColumn("rejected", greatest(*cleaning.PLAUSIBILITY_RULES))
    # Allow more concurrent writers than output partitions, so that tasks do not have to sort their rows by partition.
    with temporary_setting(
        validated.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"
    ):
        flagged.write.partitionBy("rejected").parquet(output_dir, compression="zstd")
    return read_table(validated.sparkSession, escape_glob(output_dir), flagged.schema)


def merge_station_history(information: DataFrame, root: str) -> DataFrame:
    """Merge full station snapshots into the versioned station dimension. Each system must be loaded in time order."""
    table = VersionedTable(information.sparkSession, root, dimensions.HISTORY_SCHEMA)
    table.replace(dimensions.merge_listings(table.read(), information))
    return table.read()


def upsert_current_state(status: DataFrame, root: str) -> DataFrame:
    """Upsert status rows into the table of each station's latest state. Rows may arrive out of order."""
    table = VersionedTable(status.sparkSession, root, dimensions.CURRENT_SCHEMA)
    table.replace(dimensions.merge_current_state(table.read(), status))
    return table.read()


def refresh_daily_activity(
    new_status: DataFrame,
    read_status: Callable[[Collection[date]], DataFrame],
    root: str,
) -> DataFrame:
    """Incrementally refresh the daily per-system summary for the rows in ``new_status``.

    A reading affects its own date, and the next date if a step starting from it could cross midnight. Only those
    partitions are overwritten. ``read_status`` returns all status rows for the given dates, including the new ones.
    """
    table = VersionedTable(
        new_status.sparkSession,
        root,
        activity.DAILY_ACTIVITY_SCHEMA,
        partition_by="date",
    )
    step_bounds = explode(
        array(
            "snapshot_ts",
            add_seconds("snapshot_ts", MAX_STEP_MINUTES * SECONDS_PER_MINUTE),
        )
    )
    affected_dates = collect_distinct_dates(
        filter_valid_stock(new_status).select(step_bounds.alias("snapshot_ts"))
    )
    if affected_dates:
        input_dates = {
            day - timedelta(days=lookback)
            for day in affected_dates
            for lookback in (0, 1)
        }
        table.replace(
            activity.compute_daily_activity(read_status(input_dates)).filter(
                col("date").isin(affected_dates)
            ),
            affected_dates,
        )
    return table.read()


def write_daily_sketches(status: DataFrame, root: str) -> DataFrame:
    """Write sketches for the complete UTC days in ``status``, overwriting those date partitions."""
    table = VersionedTable(
        status.sparkSession, root, estimates.SKETCH_SCHEMA, partition_by="date"
    )
    table.replace(
        estimates.build_daily_sketches(status), collect_distinct_dates(status)
    )
    return table.read()


def extract_sample(
    status: DataFrame, root: str, downsample_factor: int = 10, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Sample snapshots and write all their rows unchanged. Return the extract and the weighted snapshots."""
    table = VersionedTable(status.sparkSession, root, STATUS_SCHEMA)
    sampled_snapshots = materialize(
        estimates.sample_snapshots(status, downsample_factor, seed)
    )
    table.replace(
        salted_join(status, sampled_snapshots.select(RUN_KEY), RUN_KEY, "left_semi")
    )
    return table.read(), sampled_snapshots
