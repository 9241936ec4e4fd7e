"""Plan short van moves from stations with a bike surplus to stations with a deficit."""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lead,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from docklake.functions.geometry import cube, to_whole_metres
from docklake.functions.kernels import move_greedily
from docklake.operators.dimensions import get_latest_capacities
from docklake.operators.joins import salted_join, splittable
from docklake.operators.proximity import (
    SITE_KEY,
    join_within_radius,
    get_station_positions,
)
from docklake.operators.series import filter_valid_stock
from docklake.schemas import DOUBLE, INT, RUN_KEY, STATION_KEY, STRING, table_schema
from docklake.sources.scratch import materialize, working_folder
from docklake.sources.tables import empty_table

ROUTES_PER_TASK = 500_000
# Minimum tile width, as a multiple of the maximum move distance.
_TILE_WIDTH = 4
_TASK_KEY = ["system_key", "tile"]
_ENDPOINT_ALIASES = {"from": "a", "to": "b"}
_ROUTE_SORT_COLUMNS = ["metres", "from_id", "to_id"]
_MOVE_SCHEMA = table_schema(
    system_key=STRING, from_id=STRING, to_id=STRING, bikes=INT, distance_m=DOUBLE
)


def compute_station_balances(status: DataFrame, information: DataFrame) -> DataFrame:
    """Return each geolocated station's ``balance`` (bikes minus half its capacity) in its system's latest snapshot."""
    latest_snapshots = status.groupBy("system_key").agg(
        F.max("snapshot_ts").alias("snapshot_ts")
    )
    stock = (
        salted_join(
            filter_valid_stock(status),
            materialize(latest_snapshots),
            RUN_KEY,
            "left_semi",
        )
        .groupBy(STATION_KEY)
        .agg(F.max("num_bikes_available").alias("bikes"))
    )
    stations = get_station_positions(information).join(
        get_latest_capacities(information), STATION_KEY
    )
    balance = (col("bikes") - floor(col("capacity") / 2)).alias("balance")
    return stock.join(stations, STATION_KEY).select(*STATION_KEY, *SITE_KEY, balance)


def plan_moves(
    balances: DataFrame, radius: float = 2_000.0, routes_per_task: int = ROUTES_PER_TASK
) -> DataFrame:
    """Greedily match surpluses with deficits in the same system within ``radius``, nearest first.

    Pairs are ordered by distance in whole metres, then by station ids, and each moves the smaller of the
    remaining surplus and deficit. The order is sequential but only matters locally, so each pass partitions the
    map into tiles. Of its first ``routes_per_task`` routes, a tile resolves those that no other tile can affect,
    reading at most ``2 * routes_per_task`` stations. Tile boundaries shift between passes. The result is
    identical to that of a sequential run.
    """
    spark = balances.sparkSession
    rng = random.Random(0)
    move_batches = [empty_table(spark, _MOVE_SCHEMA)]
    with working_folder(spark, "rebalancing") as scratch_dir:
        stations = materialize(
            _with_site_ids(balances.where("balance != 0")), scratch_dir
        )
        sites = stations.where("station_id = site")
        endpoints = [
            sites.where(condition).select("system_key", "site", *SITE_KEY)
            for condition in ("balance > 0", "balance < 0")
        ]
        route_cols = {
            "from_id": col("a.site"),
            "to_id": col("b.site"),
            "metres": to_whole_metres(),
        }
        routes = materialize(
            join_within_radius(*endpoints, radius, ["system_key"]).withColumns(
                route_cols
            ),
            scratch_dir,
        )
        while not routes.isEmpty():
            route_batch = materialize(
                _select_route_batch(routes, radius, rng.random(), routes_per_task),
                scratch_dir,
            )
            move_batches.append(
                materialize(
                    _compute_pass_moves(route_batch, stations, 2 * routes_per_task),
                    scratch_dir,
                )
            )
            stations = materialize(
                _apply_moves(move_batches[-1], stations).where("balance != 0"),
                scratch_dir,
            )
            routes = materialize(_filter_open_routes(routes, stations), scratch_dir)
        return materialize(reduce(lambda acc, moves: acc.union(moves), move_batches))


def _with_site_ids(balances: DataFrame) -> DataFrame:
    """Add a ``site`` id: the minimum station id among those with the same system, position and balance sign."""
    flagged = balances.withColumn("gives", col("balance") > 0)
    group_keys = ["system_key", *SITE_KEY, "gives"]
    site_ids = flagged.groupBy(group_keys).agg(F.min("station_id").alias("site"))
    return flagged.join(splittable(site_ids), group_keys).drop("gives")


def _select_route_batch(
    routes: DataFrame, radius: float, grid_offset: float, batch_size: int
) -> DataFrame:
    """Select the first ``batch_size`` routes with an endpoint in each tile. ``more`` flags possible truncation.

    Tiles widen as a system's remaining routes decrease, so fewer routes cross tile boundaries. The limit is
    first applied per salt bucket, so that no single task has to sort all routes of a skewed tile.
    """
    load_factor = col("count") / batch_size
    tile_width = _TILE_WIDTH * radius * (1 + _TILE_WIDTH / load_factor) ** 2
    num_buckets = ceil(sqrt(load_factor))
    tiled = (
        routes.join(splittable(routes.groupBy("system_key").count()), "system_key")
        .select(
            "system_key",
            *_ROUTE_SORT_COLUMNS,
            "distance_m",
            *[
                col(alias)["site"].alias(f"{side}_site")
                for side, alias in _ENDPOINT_ALIASES.items()
            ],
            *[
                xxhash64(cube(col(alias), tile_width, grid_offset)).alias(
                    f"{side}_tile"
                )
                for side, alias in _ENDPOINT_ALIASES.items()
            ],
            pmod(xxhash64("from_id", "to_id"), num_buckets).alias("heat"),
        )
        .withColumn("tile", explode(array_distinct(array("from_tile", "to_tile"))))
    )
    candidates = _limit_per_group(
        tiled, [*_TASK_KEY, "heat"], _ROUTE_SORT_COLUMNS, batch_size
    )
    return _limit_per_group(
        candidates, _TASK_KEY, _ROUTE_SORT_COLUMNS, batch_size
    ).withColumn("more", col("turn") == batch_size)


def _compute_pass_moves(
    route_batch: DataFrame, stations: DataFrame, max_stations: int
) -> DataFrame:
    """Compute the moves of one pass. Each tile receives the lowest-id stations of the sites it contains."""
    local_endpoints = array(
        *[
            when(col(f"{side}_tile") == col("tile"), col(f"{side}_site"))
            for side in _ENDPOINT_ALIASES
        ]
    )
    tile_sites = route_batch.select(
        *_TASK_KEY, explode(local_endpoints).alias("site")
    ).distinct()
    site_window = Window.partitionBy("system_key", "site").orderBy("station_id")
    ranked = stations.join(tile_sites, ["system_key", "site"]).withColumns(
        {
            "place": F.row_number().over(site_window),
            "more": lead("station_id").over(site_window).isNotNull(),
        }
    )
    columns = [*_TASK_KEY, "site", "station_id", "balance", "more"]
    # Re-alias the columns to avoid ambiguous references, since they share lineage with the routes.
    tile_stations = (
        _limit_per_group(ranked, _TASK_KEY, ["place", "station_id"], max_stations)
        .select(columns)
        .toDF(*columns)
    )
    return (
        route_batch.groupBy(_TASK_KEY)
        .cogroup(tile_stations.groupBy(_TASK_KEY))
        .applyInPandas(move_greedily, _MOVE_SCHEMA)
    )


def _limit_per_group(
    df: DataFrame, group_keys: list[str], order: list[str], limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn("turn", row_number).where(col("turn") <= limit)


def _filter_open_routes(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep routes with a station remaining at both sites, setting ``from_id`` and ``to_id`` to the lowest ids."""
    min_station_ids = splittable(
        stations.groupBy("system_key", "site").agg(F.min("station_id"))
    )
    for side, alias in _ENDPOINT_ALIASES.items():
        keyed = routes.drop(f"{side}_id").withColumn("site", col(alias)["site"])
        routes = keyed.join(
            min_station_ids.toDF("system_key", "site", f"{side}_id"),
            ["system_key", "site"],
        ).drop("site")
    return routes


def _apply_moves(moves: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the station balances after applying ``moves``."""
    net_received = (
        moves.unpivot(
            ["system_key", "bikes"], ["from_id", "to_id"], "end", "station_id"
        )
        .groupBy(STATION_KEY)
        .agg(
            F.sum(
                when(col("end") == "to_id", col("bikes")).otherwise(-col("bikes"))
            ).alias("received")
        )
    )
    balance = (col("balance") + coalesce("received", lit(0))).alias("balance")
    return stations.join(net_received, STATION_KEY, "left").select(
        *STATION_KEY, *SITE_KEY, "site", balance
    )
