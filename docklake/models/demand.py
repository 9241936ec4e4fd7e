"""Estimate rentals and returns that were lost because a station was empty or full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, try_divide, when

from docklake.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND, micros_between
from docklake.operators.activity import MIN_REBALANCING_BIKES
from docklake.operators.dimensions import get_latest_capacities
from docklake.operators.enrichment import (
    is_weekend,
    with_local_time_parts,
    with_zone_or_utc,
)
from docklake.operators.joins import lookup_side
from docklake.operators.series import (
    MAX_STEP_MINUTES,
    build_daily_series,
    steps,
    nullify_invalid_count,
    filter_valid_stock,
)
from docklake.schemas import STATION_KEY
from docklake.sources.scratch import materialize

# Demand type -> (stock column it consumes, stockout state that blocks it, sign of the change in bike count).
_DEMAND_TYPES = {"rentals": ("bikes", "empty", -1), "returns": ("docks", "full", 1)}
_SLOT_COLUMNS = ["local_hour", "weekend"]
# Weight of the system-wide prior rate, in equivalent hours of station observations.
_PRIOR_HOURS = 1.0


def estimate_unmet_demand(
    status: DataFrame,
    information: DataFrame,
    registry: DataFrame,
    min_daily_loss: float = 1.0,
) -> DataFrame:
    """Return each station's empty and full hours, estimated ``lost_rentals`` and ``lost_returns``, and ``advice``.

    Demand is unobserved during a stockout, so it is imputed from the station's rate while available in the same
    local hour and day type (weekday or weekend). Sparse estimates are shrunk toward the system's per-dock rate
    for that hour. Rebalancing moves and out-of-service periods are excluded. Rentals and returns between two
    polls cancel out, so the losses are lower bounds.

    ``advice`` is ``add_bikes`` or ``add_docks`` if the corresponding loss reaches ``min_daily_loss`` per observed
    day, ``enlarge`` if both do, and otherwise ``none``.
    """
    slots = materialize(_aggregate_demand_by_slot(status, information, registry))
    system_rates = slots.groupBy("system_key", *_SLOT_COLUMNS).agg(
        *[
            try_divide(
                F.sum(demand), F.sum(col(f"{demand}_hours") * col("size"))
            ).alias(f"{demand}_per_dock")
            for demand in _DEMAND_TYPES
        ]
    )

    def estimate_loss(demand: str, stockout_state: str) -> Column:
        prior = coalesce(col(f"{demand}_per_dock") * col("size"), lit(0.0))
        rate = (col(demand) + _PRIOR_HOURS * prior) / (
            col(f"{demand}_hours") + _PRIOR_HOURS
        )
        return F.sum(rate * col(f"{stockout_state}_hours")).alias(f"lost_{demand}")

    loss_threshold = min_daily_loss * col("observed_hours") / 24
    needs_bikes = col("lost_rentals") >= loss_threshold
    needs_docks = col("lost_returns") >= loss_threshold
    advice = (
        when(needs_bikes & needs_docks, "enlarge")
        .when(needs_bikes, "add_bikes")
        .when(needs_docks, "add_docks")
        .otherwise("none")
    )
    return (
        slots.join(lookup_side(system_rates), ["system_key", *_SLOT_COLUMNS])
        .groupBy(STATION_KEY)
        .agg(
            F.max("capacity").alias("capacity"),
            *[
                F.sum(name).alias(name)
                for name in [
                    "observed_hours",
                    "empty_hours",
                    "full_hours",
                    *_DEMAND_TYPES,
                ]
            ],
            *[
                estimate_loss(demand, stockout_state)
                for demand, (_, stockout_state, _) in _DEMAND_TYPES.items()
            ],
        )
        .withColumn("advice", advice)
    )


def _aggregate_demand_by_slot(
    status: DataFrame, information: DataFrame, registry: DataFrame
) -> DataFrame:
    """Aggregate served demand, available hours and stockout hours by station, local hour and day type."""
    value_columns = {
        "bikes": col("num_bikes_available"),
        "docks": nullify_invalid_count("num_docks_available"),
        "closed": least("is_installed", "is_renting", "is_returning").eqNullSafe(False),
    }
    readings = filter_valid_stock(status).withColumns(value_columns)
    daily_series = with_zone_or_utc(
        build_daily_series(
            readings, STATION_KEY, *value_columns, margin_minutes=MAX_STEP_MINUTES
        ),
        registry,
    )
    in_service = (
        steps(daily_series, *value_columns)
        .filter(~col("closed") & ~col("next_closed"))
        .withColumn(
            "hours",
            micros_between("snapshot_ts", "next_ts")
            / (SECONDS_PER_HOUR * MICROS_PER_SECOND),
        )
    )
    hours = col("hours")
    change = col("next_bikes") - col("bikes")
    aggregates = [
        F.sum(hours).alias("observed_hours"),
        F.max(col("bikes") + coalesce("docks", lit(0))).alias("docks_seen"),
    ]
    for demand, (stock, stockout_state, sign) in _DEMAND_TYPES.items():
        # An interval with a stockout at only one endpoint counts as a stockout for half its duration.
        stockout_share = (
            sum(
                col(endpoint).eqNullSafe(0).cast("int")
                for endpoint in (stock, f"next_{stock}")
            )
            / 2
        )
        is_rider_activity = F.abs(change) < MIN_REBALANCING_BIKES
        aggregates += [
            F.sum(hours * stockout_share).alias(f"{stockout_state}_hours"),
            F.sum(
                when(is_rider_activity, hours * (1 - stockout_share)).otherwise(0)
            ).alias(f"{demand}_hours"),
            F.sum(
                when(is_rider_activity & (change * sign > 0), F.abs(change)).otherwise(
                    0
                )
            ).alias(demand),
        ]
    return (
        with_local_time_parts(in_service)
        .groupBy(*STATION_KEY, "local_hour", is_weekend())
        .agg(*aggregates)
        .join(get_latest_capacities(information), STATION_KEY, "left")
        .withColumn("size", coalesce("capacity", "docks_seen"))
    )
