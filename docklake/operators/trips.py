"""A gravity model of trips between stations, fitted to their inferred departures and arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    dense_rank,
    exp,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from docklake.functions.geometry import cube
from docklake.operators.activity import flow_aggregates
from docklake.operators.proximity import (
    SITE_KEY,
    join_within_radius,
    get_station_positions,
)
from docklake.operators.series import compute_reading_deltas
from docklake.schemas import STATION_KEY
from docklake.session import get_shuffle_partitions
from docklake.sources.scratch import materialize, working_folder

# Checkpoint interval for the scaling factors. Bounds the plan size and the work lost when an executor fails.
_ITERATIONS_PER_CHECKPOINT = 4
# A tile holds at most STATIONS_PER_TILE stations of one system, from a grid cell _TILE_WIDTH radii wide.
STATIONS_PER_TILE = 256
_TILE_WIDTH = 4


def flow_matrix(
    status: DataFrame,
    information: DataFrame,
    radius: float = 2_000.0,
    decay_m: float = 1_000.0,
    sweeps: int = 20,
) -> DataFrame:
    """Estimate ``trips`` from each station to every other station in the same system within ``radius``.

    Trips are initialized to ``exp(-distance / decay_m)``. Each sweep of iterative proportional fitting scales
    them to the origins' outflow and then to the destinations' inflow.
    """
    flows = compute_reading_deltas(status).groupBy(STATION_KEY).agg(*flow_aggregates())
    stations = materialize(
        _with_tiles(flows.join(get_station_positions(information), STATION_KEY), radius)
    )
    pairs = materialize(
        join_within_radius(
            stations.filter("outflow > 0"),
            stations.filter("inflow > 0"),
            radius,
            ["system_key"],
        )
        .filter("a.station_id != b.station_id")
        .select(
            "system_key",
            col("a.station_id").alias("origin_id"),
            col("b.station_id").alias("destination_id"),
            "distance_m",
            exp(-col("distance_m") / decay_m).alias("trips"),
            "a.outflow",
            "b.inflow",
            struct("a.tile", "a.node").alias("origin"),
            struct("b.tile", "b.node").alias("destination"),
        )
    )
    return _fit_marginals(pairs, sweeps).drop(
        "outflow", "inflow", "origin", "destination"
    )


def _with_tiles(stations: DataFrame, radius: float) -> DataFrame:
    """Assign each station a unique ``node`` id and a spatial ``tile``. Tiling affects only performance."""
    cell_key = [
        col("system_key"),
        cube(struct(*SITE_KEY), _TILE_WIDTH * max(radius, 1.0)),
    ]
    index_in_cell = (
        row_number().over(
            Window.partitionBy(*cell_key).orderBy(*SITE_KEY, "station_id")
        )
        - 1
    )
    tile = xxhash64(*cell_key, floor(index_in_cell / STATIONS_PER_TILE))
    return stations.withColumn("tile", tile).withColumn(
        "node", monotonically_increasing_id()
    )


def _fit_marginals(pairs: DataFrame, sweeps: int) -> DataFrame:
    """Fit one scaling factor per origin and per destination, and multiply each pair's initial value by both.

    The pairs are partitioned once by each endpoint's tile and are not reshuffled between iterations. A station's
    factor is shuffled once per tile that contains its neighbours, regardless of how many neighbours it has.
    """
    partitions = get_shuffle_partitions(pairs.sparkSession)
    origins = _build_adjacency_lists(
        pairs, "origin", "destination", "outflow", partitions
    ).persist()
    destinations = _build_adjacency_lists(
        pairs, "destination", "origin", "inflow", partitions
    ).persist()
    origin_factors, destination_factors = (
        df.withColumn("factor", lit(1.0)) for df in (origins, destinations)
    )
    try:
        with working_folder(pairs.sparkSession, "trips") as scratch_dir:
            for iteration in range(1, sweeps + 1):
                origin_factors = _rescale(origins, destination_factors, partitions)
                if iteration == sweeps:
                    origin_factors = materialize(origin_factors)
                elif iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                    origin_factors = materialize(origin_factors, scratch_dir)
                destination_factors = _rescale(destinations, origin_factors, partitions)
            destination_factors = materialize(destination_factors)
    finally:
        origins.unpersist()
        destinations.unpersist()
    for endpoint, factors in {
        "origin": origin_factors,
        "destination": destination_factors,
    }.items():
        joined = pairs.join(
            factors.select("node", "factor").hint("merge"),
            col(endpoint)["node"] == col("node"),
        )
        pairs = joined.withColumn("trips", col("trips") * col("factor")).select(
            pairs.columns
        )
    return pairs


def _build_adjacency_lists(
    pairs: DataFrame, endpoint_col: str, neighbour_col: str, total: str, partitions: int
) -> DataFrame:
    """Return one row per station in ``endpoint_col``, with its ``total``, its ``links`` and its neighbours' tiles.

    Each link references a neighbour by ``slot``: its index among all neighbours of the tile, ordered by node id.
    """
    slot = (
        dense_rank().over(Window.partitionBy("tile").orderBy(f"{neighbour_col}.node"))
        - 1
    )
    return (
        pairs.select(f"{endpoint_col}.*", neighbour_col, "trips", total)
        .repartition(partitions, "tile")
        .withColumn("slot", slot)
        .groupBy("tile", "node")
        .agg(
            F.max(total).alias("total"),
            collect_list(struct("slot", "trips")).alias("links"),
            collect_set(f"{neighbour_col}.tile").alias("partner_tiles"),
        )
    )


def _rescale(stations: DataFrame, partners: DataFrame, partitions: int) -> DataFrame:
    """Compute the ``factor`` that scales each station's trips to its total, given the factors of its ``partners``."""
    factors_by_tile = (
        partners.select(explode("partner_tiles").alias("tile"), "node", "factor")
        .repartition(partitions, "tile")
        .groupBy("tile")
        .agg(
            sort_array(collect_list(struct("node", "factor")))["factor"].alias(
                "factors"
            )
        )
    )
    trips = aggregate(
        "links",
        lit(0.0),
        lambda acc, link: acc + link["trips"] * col("factors")[link["slot"]],
    )
    factor = (col("total") / trips).alias("factor")
    return stations.join(factors_by_tile.hint("shuffle_hash"), "tile").select(
        "node", "partner_tiles", factor
    )
