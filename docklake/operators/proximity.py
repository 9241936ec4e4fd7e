"""Station locations, spatial joins, nearest-neighbour search and clustering.

A *site* is a distinct (lat, lon) position. Unless the result is itself a list of pairs, searches run on sites,
so that co-located stations cost no more than a single station.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from docklake.functions.clock import (
    SECONDS_PER_HOUR,
    is_within_minutes,
    periods_since_epoch,
)
from docklake.functions.geometry import (
    AXES,
    to_cartesian,
    cube,
    distance_m,
    is_valid_position,
    to_whole_metres,
)
from docklake.operators.components import connected_components
from docklake.operators.joins import bucket_join, splittable, with_shards
from docklake.operators.series import drop_null_station_ids
from docklake.schemas import STATION_KEY
from docklake.sources.scratch import materialize

SITE_KEY = ["lat", "lon"]

# Floating-point tolerance, applied wherever a grid or bounding box is only a pre-filter.
_TOLERANCE_M = 0.001
# Maximum number of nearest-neighbour search radii. Each is a quarter of the previous one.
_SEARCH_LEVELS = 5
# Width of the spatial blocks in which clusters are first computed, as a multiple of the link distance.
_BLOCK_WIDTH = 100
# Maximum cell offset along each axis for a link as long as a grid cell's diagonal.
_MAX_CELL_OFFSET = 2


def get_geolocated_stations(information: DataFrame) -> DataFrame:
    """Return each station's latest valid position and when it was first and last listed, with or without one."""
    position = when(
        is_valid_position(col("lat"), col("lon")),
        struct(-unix_micros("snapshot_ts"), *SITE_KEY),
    )
    return (
        drop_null_station_ids(information)
        .groupBy(STATION_KEY)
        .agg(
            F.min(position).alias("position"),
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
        )
        .filter(col("position").isNotNull())
        .select(*STATION_KEY, "position.lat", "position.lon", "first_seen", "last_seen")
    )


def get_station_positions(information: DataFrame) -> DataFrame:
    return get_geolocated_stations(information).select(*STATION_KEY, *SITE_KEY)


def join_within_radius(
    left: DataFrame, right: DataFrame, radius: Column | float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join rows on ``keys`` within ``radius`` metres, returning structs ``a`` and ``b`` and their ``distance_m``.

    Implemented as an equi-join on 3D grid cells two radii wide: each left row probes the cells that overlap its
    search range, at most eight. If ``radius`` is a column, it must be one of the join keys.
    """
    padded_radius = radius + _TOLERANCE_M
    cell_size = 2 * padded_radius

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            struct(*[column for column in df.columns if column not in keys]).alias(
                name
            ),
        )

    probes = pack_as_struct(left, "a").withColumns(to_cartesian(col("a")))
    for axis in AXES:
        cell_range = sequence(
            floor((col(axis) - padded_radius) / cell_size),
            floor((col(axis) + padded_radius) / cell_size),
        )
        probes = probes.withColumn(axis, explode(cell_range))
    candidates = (
        pack_as_struct(right, "b")
        .withColumn("cube", cube(col("b"), cell_size))
        .select(*keys, "b", "cube.*")
    )
    return (
        bucket_join(probes, candidates, [*AXES, *keys], col("b"))
        .select(*keys, "a", "b", distance_m(col("a"), col("b")).alias("distance_m"))
        .filter(col("distance_m") <= radius)
    )


def nearest_stations(
    information: DataFrame, k: int = 3, radius: float = 1_000.0
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours within ``radius``, across all systems.

    Neighbours are ranked by distance in whole metres, then by station key. Only the first ``k + 1`` stations
    of a site can be in a result, and each site's search radius adapts to the local density. This keeps the
    cost linear in dense areas.
    """
    stations = materialize(get_station_positions(information))
    site_window = Window.partitionBy(*SITE_KEY).orderBy(*STATION_KEY)
    ranked = stations.withColumn("rank", row_number().over(site_window))
    eligible = materialize(ranked.filter(col("rank") <= k + 1).drop("rank"))

    radii = [radius] + [
        radius / 4**level for level in range(1, _SEARCH_LEVELS) if radius / 4**level > 2
    ]
    candidates = eligible.withColumn("radius", explode(lit(radii)))
    neighbour = struct(
        to_whole_metres(),
        col("b.system_key").alias("neighbor_system"),
        col("b.station_id").alias("neighbor_id"),
        "distance_m",
    )
    site_neighbours = (
        join_within_radius(
            _compute_search_radii(candidates, k + 1, radius),
            candidates,
            col("radius"),
            ["radius"],
        )
        .select("a.*", neighbour.alias("neighbour"))
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy(*SITE_KEY).orderBy("neighbour")),
        )
        .filter(col("rank") <= k + 1)
        .groupBy(SITE_KEY)
        .agg(sort_array(collect_list("neighbour")).alias("shortlist"))
    )

    def is_other_station(entry: Column) -> Column:
        return (entry["neighbor_system"] != col("system_key")) | (
            entry["neighbor_id"] != col("station_id")
        )

    return (
        stations.join(splittable(site_neighbours), SITE_KEY)
        .select(
            *STATION_KEY,
            posexplode(F.slice(F.filter("shortlist", is_other_station), 1, k)).alias(
                "index", "entry"
            ),
        )
        .select(
            *STATION_KEY,
            (col("index") + 1).alias("neighbor_rank"),
            "entry.neighbor_system",
            "entry.neighbor_id",
            "entry.distance_m",
        )
    )


def _compute_search_radii(
    candidates: DataFrame, min_stations: int, max_radius: float
) -> DataFrame:
    """Return each site's smallest ``radius`` guaranteed to contain ``min_stations``, or else ``max_radius``.

    A radius qualifies if the site's own grid cell, whose diagonal is one metre shorter, contains that many
    stations. The one-metre margin keeps every station that ties with them in whole metres within range.
    """
    cell_size = (col("radius") - 1 - _TOLERANCE_M) / math.sqrt(3)
    candidate_cells = candidates.select(
        *SITE_KEY, "radius", cube(struct(*SITE_KEY), cell_size).alias("cube")
    )
    dense_cells = (
        candidate_cells.groupBy("radius", "cube")
        .count()
        .filter(col("count") >= min_stations)
    )
    return (
        candidate_cells.join(splittable(dense_cells), ["radius", "cube"], "left")
        .groupBy(SITE_KEY)
        .agg(
            F.min(
                when(col("count").isNotNull(), col("radius")).otherwise(max_radius)
            ).alias("radius")
        )
    )


def cluster_service_areas(information: DataFrame, link_m: float = 500.0) -> DataFrame:
    """Cluster stations across all systems by single linkage, with a maximum link distance of ``link_m``.

    Each cluster is identified by its minimum station key. All stations in a grid cell with a diagonal of
    ``link_m`` are linked, so the graph has one node per cell and bounded degree, regardless of station density.
    No table is broadcast, because each grows with the station count and is far larger in memory than on disk.
    """
    cell_size = (link_m - _TOLERANCE_M) / math.sqrt(3)
    stations = materialize(
        get_station_positions(information).withColumn(
            "cube", cube(struct(*SITE_KEY), cell_size)
        )
    )
    sites = stations.select("cube", *SITE_KEY).distinct()
    coordinates = to_cartesian(struct(*SITE_KEY))
    bounding_box = struct(
        *[F.min(value).alias(f"min_{axis}") for axis, value in coordinates.items()],
        *[F.max(value).alias(f"max_{axis}") for axis, value in coordinates.items()],
    )
    cells = stations.groupBy("cube").agg(
        bounding_box.alias("box"),
        F.min(struct(*STATION_KEY)).alias("least"),
        count("*").alias("stations"),
    )
    cells = materialize(cells.withColumn("node", monotonically_increasing_id()))

    labels = connected_components(_find_linked_cells(cells, sites, link_m)).hint(
        "merge"
    )
    labelled = cells.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    clusters = labelled.groupBy("component").agg(
        F.min("least").alias("name"), F.sum("stations").alias("cluster_size")
    )
    return (
        stations.join(labelled.select("cube", "component").hint("merge"), "cube")
        .join(splittable(clusters).hint("merge"), "component")
        .select(
            *STATION_KEY,
            col("name.system_key").alias("cluster_system"),
            col("name.station_id").alias("cluster_station"),
            "cluster_size",
        )
    )


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Pair each ``cube`` and ``node`` with every ``other`` node in link range and that node's bounding ``box``.

    Cells are joined on coarser buckets ``2 * _MAX_CELL_OFFSET`` cells wide. Each cell probes eight buckets.
    """

    def bucket_index(axis: str, offset: int = 0) -> Column:
        return floor((col("cube")[axis] + offset) / (2 * _MAX_CELL_OFFSET))

    probes = cells.select("cube", "node")
    is_in_range = col("node") != col("other")
    for axis in AXES:
        probes = probes.withColumn(
            axis,
            explode(
                array(
                    bucket_index(axis, -_MAX_CELL_OFFSET),
                    bucket_index(axis, _MAX_CELL_OFFSET),
                )
            ),
        )
        is_in_range &= (
            F.abs(col("cube")[axis] - col("other_cube")[axis]) <= _MAX_CELL_OFFSET
        )
    bucket_cols = [bucket_index(axis).alias(axis) for axis in AXES]
    candidates = cells.select(
        *bucket_cols, col("cube").alias("other_cube"), col("node").alias("other"), "box"
    )
    return (
        probes.join(candidates.hint("merge"), list(AXES))
        .filter(is_in_range)
        .select("cube", "node", "other", "box")
    )


def _find_linked_cells(cells: DataFrame, sites: DataFrame, link_m: float) -> DataFrame:
    """Return an edge (``a``, ``b``) for each pair of grid cells connected by at least one link.

    Sites are pre-filtered by distance to the other cell's bounding box, and the semi-join stops at the first
    match, so site pairs are never emitted. Comparisons between dense cells are sharded across tasks.
    """
    squared_gaps = [
        greatest(
            col(f"box.min_{axis}") - value, value - col(f"box.max_{axis}"), lit(0.0)
        )
        ** 2
        for axis, value in to_cartesian(struct(*SITE_KEY)).items()
    ]
    candidate_sites = materialize(
        sites.join(_find_candidate_cell_pairs(cells).hint("merge"), "cube")
        .filter(sum(squared_gaps) <= (link_m + _TOLERANCE_M) ** 2)
        .select("node", "other", struct(*SITE_KEY).alias("site"))
    )
    left = candidate_sites.filter("node < other").toDF("a", "b", "site")
    right = candidate_sites.filter("node > other").toDF("b", "a", "site")
    left, right = with_shards(left, right, ["a", "b"], col("site"))
    right = right.toDF(*[f"far_{name}" for name in right.columns]).hint("merge")
    same_shard = expr("a = far_a AND b = far_b AND shard = far_shard")
    is_link = same_shard & (distance_m(col("site"), col("far_site")) <= link_m)
    block = xxhash64(cube(col("site"), _BLOCK_WIDTH * link_m)).alias("block")
    return left.join(right, is_link, "left_semi").select("a", "b", block).distinct()


def resolve_stable_ids(
    information: DataFrame, radius: float = 50.0, hours: int = 72
) -> DataFrame:
    """Map renumbered stations to the id under which their location was first listed.

    A station succeeds another in the same system if it appears within ``radius`` metres and at most ``hours``
    after the other was last listed. Stations that close, or open, at the same site and time are grouped into
    one event, so a bulk renumbering links each station to its event instead of producing a cross product.
    """
    stations = materialize(
        get_geolocated_stations(information).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    event_key = ["system_key", *SITE_KEY, "kind", "ts"]
    station_events = stations.unpivot(
        ["system_key", *SITE_KEY, "node"], ["last_seen", "first_seen"], "kind", "ts"
    )
    events = materialize(
        station_events.groupBy(event_key).agg(F.min("node").alias("leader"))
    )

    period = periods_since_epoch("ts", hours * SECONDS_PER_HOUR)
    closings = events.filter("kind = 'last_seen'").withColumn(
        "period", explode(array(period, period + 1))
    )
    openings = events.filter("kind = 'first_seen'").withColumn("period", period)
    successor_pairs = join_within_radius(
        closings, openings, radius, ["system_key", "period"]
    ).filter(
        (col("a.ts") < col("b.ts")) & is_within_minutes("a.ts", "b.ts", hours * 60)
    )
    successor_pairs = materialize(successor_pairs)
    matched_events = splittable(
        successor_pairs.select("system_key", inline(array("a", "b"))).distinct()
    )
    memberships = station_events.join(matched_events, event_key).select(
        "node", "leader", "system_key"
    )
    edges = successor_pairs.select("a.leader", "b.leader", "system_key").union(
        memberships
    )

    labels = connected_components(edges.toDF("a", "b", "block"))
    labelled = stations.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    stable_ids = labelled.groupBy("component").agg(
        F.min(struct("first_seen", "station_id"))["station_id"].alias("lasting_id"),
        count("*").alias("id_count"),
    )
    return labelled.join(splittable(stable_ids), "component").select(
        *STATION_KEY, "first_seen", "last_seen", "lasting_id", "id_count"
    )
