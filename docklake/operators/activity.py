"""Bike movements inferred from changes in stock.

Feeds do not publish trips. An increase between two readings implies at least that many arrivals and a decrease
at least that many departures, so every metric here is a lower bound. Rebalancing moves are included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from docklake.functions.clock import is_within_minutes
from docklake.operators.joins import with_join_hint
from docklake.operators.series import (
    MAX_STEP_MINUTES,
    compute_reading_deltas,
    build_reading_timeline,
)
from docklake.schemas import (
    DATE,
    LONG,
    STATION_KEY,
    STATION_DAY_KEY,
    STRING,
    SYSTEM_DAY_KEY,
    table_schema,
)
from docklake.sources.scratch import materialize

DAILY_ACTIVITY_SCHEMA = table_schema(
    system_key=STRING,
    date=DATE,
    stations=LONG,
    readings=LONG,
    empty_readings=LONG,
    inflow=LONG,
    outflow=LONG,
)

# A change of at least this many bikes between readings is more likely rebalancing than rider activity.
MIN_REBALANCING_BIKES = 10


def flow_aggregates() -> list[Column]:
    """Return the ``inflow`` and ``outflow`` aggregate expressions over the ``change`` column."""
    change, zero = col("change"), lit(0)
    return [
        F.sum(greatest(change, zero)).alias("inflow"),
        F.sum(greatest(-change, zero)).alias("outflow"),
    ]


def net_flow(status: DataFrame) -> DataFrame:
    """Count intervals (``steps``), arrivals and departures per station and UTC date.

    Each interval is assigned to the date of its later reading.
    """
    return (
        compute_reading_deltas(status)
        .filter(col("change").isNotNull())
        .groupBy(STATION_DAY_KEY)
        .agg(count("*").alias("steps"), *flow_aggregates())
        .withColumn("net_flow", col("inflow") - col("outflow"))
    )


def compute_daily_activity(status: DataFrame) -> DataFrame:
    """Count stations, readings, empty readings, arrivals and departures per system and UTC date."""
    sums = [
        F.sum(name).alias(name)
        for name in ["readings", "empty_readings", "inflow", "outflow"]
    ]
    return (
        compute_reading_deltas(status)
        .groupBy(STATION_DAY_KEY)
        .agg(
            count("*").alias("readings"),
            count_if(col("bikes") == 0).alias("empty_readings"),
            *flow_aggregates(),
        )
        .groupBy(SYSTEM_DAY_KEY)
        .agg(count("*").alias("stations"), *sums)
    )


def detect_stock_jumps(
    status: DataFrame, min_bikes: int = MIN_REBALANCING_BIKES
) -> DataFrame:
    """Find changes of at least ``min_bikes`` between consecutive readings, which suggest rebalancing.

    A jump that is ``reverted`` in the next reading is more likely a feed glitch.
    """
    return (
        build_reading_timeline(status)
        .withColumn("change", col("bikes") - col("previous_bikes"))
        .filter(
            is_within_minutes("previous_ts", "snapshot_ts", MAX_STEP_MINUTES)
            & (F.abs("change") >= min_bikes)
        )
        .select(
            *STATION_KEY,
            "snapshot_ts",
            "previous_ts",
            col("previous_bikes").alias("bikes_before"),
            col("bikes").alias("bikes_after"),
            when(col("change") > 0, "delivery").otherwise("pickup").alias("direction"),
            col("next_bikes").eqNullSafe(col("previous_bikes")).alias("reverted"),
        )
    )


def busiest_stations(status: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each system's ``top_k`` stations by turnover per UTC date, with their share and previous-day rank.

    No task sorts all of a system's stations: Spark pushes the top-k limit below the shuffle, and each top
    station's previous rank is computed by counting the stations ranked ahead of it.
    """
    turnover = (col("inflow") + col("outflow")).alias("turnover")
    active_stations = materialize(
        net_flow(status).select(*STATION_DAY_KEY, turnover).filter(col("turnover") > 0)
    )
    previous_day = active_stations.withColumn("date", date_add("date", 1))
    rank_window = Window.partitionBy(*SYSTEM_DAY_KEY).orderBy(
        desc("turnover"), "station_id"
    )
    top_stations = materialize(
        active_stations.withColumn("day_rank", row_number().over(rank_window))
        .filter(col("day_rank") <= top_k)
        .join(
            active_stations.groupBy(SYSTEM_DAY_KEY).agg(
                F.sum("turnover").alias("total")
            ),
            SYSTEM_DAY_KEY,
        )
        .join(
            previous_day.withColumnRenamed("turnover", "previous_turnover"),
            STATION_DAY_KEY,
            "left",
        )
    )

    turnover_diff = col("rival_turnover") - col("previous_turnover")
    previous_ranks = (
        previous_day.withColumnsRenamed(
            {"station_id": "rival_id", "turnover": "rival_turnover"}
        )
        .join(with_join_hint(top_stations), SYSTEM_DAY_KEY)
        .filter(
            (turnover_diff > 0)
            | ((turnover_diff == 0) & (col("rival_id") <= col("station_id")))
        )
        .groupBy(STATION_DAY_KEY)
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_stations.join(previous_ranks, STATION_DAY_KEY, "left").select(
        *SYSTEM_DAY_KEY,
        "day_rank",
        "station_id",
        "turnover",
        (col("turnover") / col("total")).alias("turnover_share"),
        "previous_rank",
    )
