"""Station dimension tables, maintained incrementally by merging in each new batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, row_number, struct, when

from docklake.operators.cleaning import TIE_BREAKERS
from docklake.operators.joins import lookup_side, splittable
from docklake.operators.series import drop_null_station_ids
from docklake.schemas import (
    DETAIL_COLUMNS,
    DETAILS_SCHEMA,
    INT,
    RUN_KEY,
    STATION_KEY,
    STATUS_SCHEMA,
    STRING,
    TIMESTAMP,
    table_schema,
)

HISTORY_SCHEMA = table_schema(
    table_schema(
        system_key=STRING,
        station_id=STRING,
        version=INT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        ended_by=STRING,
    ),
    DETAILS_SCHEMA,
)
CURRENT_SCHEMA = table_schema(STATUS_SCHEMA, first_seen=TIMESTAMP)


def get_latest_capacities(information: DataFrame) -> DataFrame:
    """Return the latest positive ``capacity`` for each station."""
    latest_capacity = F.max(struct("snapshot_ts", "capacity"))["capacity"]
    return (
        drop_null_station_ids(information)
        .filter(col("capacity") > 0)
        .groupBy(STATION_KEY)
        .agg(latest_capacity.alias("capacity"))
    )


def merge_listings(history: DataFrame, information: DataFrame) -> DataFrame:
    """Merge new information snapshots into the SCD Type 2 station dimension.

    A version stays open while consecutive snapshots of its system list the station with the same details. It is
    closed as ``changed`` or ``removed`` at the first snapshot that does not. Open versions enter the merge as an
    extra snapshot at the system's watermark, its last recorded change. The merge is idempotent: snapshots up to
    the watermark are ignored, and any later ones that were already merged contained no changes.
    """
    last_change = F.max(coalesce("valid_to", "valid_from"))
    watermarks = splittable(
        history.groupBy("system_key").agg(last_change.alias("mark"))
    )
    new_rows = information.join(watermarks, "system_key", "left").filter(
        "mark IS NULL OR snapshot_ts > mark"
    )
    snapshots = new_rows.select(RUN_KEY).union(watermarks).distinct()
    next_snapshot_ts = lead("snapshot_ts").over(
        Window.partitionBy("system_key").orderBy("snapshot_ts")
    )

    details = struct(*DETAIL_COLUMNS).alias("details")
    open_versions = history.filter(col("valid_to").isNull()).join(
        watermarks, "system_key"
    )
    staged_rows = (
        drop_null_station_ids(new_rows)
        .groupBy(*STATION_KEY, "snapshot_ts")
        .agg(F.max(details).alias("details"))
        .withColumn("valid_from", col("snapshot_ts"))
        .unionByName(
            open_versions.select(
                *STATION_KEY, col("mark").alias("snapshot_ts"), details, "valid_from"
            )
        )
        .join(lookup_side(snapshots.withColumn("valid_to", next_snapshot_ts)), RUN_KEY)
    )

    station_window = Window.partitionBy(*STATION_KEY).orderBy("snapshot_ts")
    end_reason = (
        when(col("valid_to").isNull(), None)
        .when(
            ~lead("snapshot_ts").over(station_window).eqNullSafe(col("valid_to")),
            "removed",
        )
        .when(lead("details").over(station_window) != col("details"), "changed")
    )
    is_version_start = (row_number().over(station_window) == 1) | lag("ended_by").over(
        station_window
    ).isNotNull()
    versions = (
        staged_rows.withColumn("ended_by", end_reason)
        .withColumn("valid_from", when(is_version_start, col("valid_from")))
        .withColumn("valid_from", F.max("valid_from").over(station_window))
        .filter(col("ended_by").isNotNull() | col("valid_to").isNull())
        .select(*STATION_KEY, "valid_from", "valid_to", "ended_by", "details.*")
    )
    return (
        versions.unionByName(
            history.filter(col("valid_to").isNotNull()).drop("version")
        )
        .withColumn(
            "version",
            row_number().over(Window.partitionBy(*STATION_KEY).orderBy("valid_from")),
        )
        .select(HISTORY_SCHEMA.names)
    )


def merge_current_state(current: DataFrame, status: DataFrame) -> DataFrame:
    """Upsert status rows into the current state, keeping each station's latest row and earliest ``first_seen``.

    Both are min/max aggregates over existing and new rows, so the merge is idempotent and order-independent.
    """
    updates = drop_null_station_ids(status).select(
        *STATUS_SCHEMA.names, col("snapshot_ts").alias("first_seen")
    )
    return (
        updates.unionByName(current)
        .groupBy("station_id", "system_key")
        .agg(
            F.max(struct("snapshot_ts", *TIE_BREAKERS)).alias("row"),
            F.min("first_seen").alias("first_seen"),
        )
        .select("*", "row.*")
        .select(CURRENT_SCHEMA.names)
    )
