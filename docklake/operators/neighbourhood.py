"""Bike availability across neighbouring stations.

Neighbours are joined once per day, on their daily series, and their snapshots are matched inside the joined
row. This shuffles one row per pair and day instead of one per pair and snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline_outer,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from docklake.functions.geometry import to_whole_metres
from docklake.operators.joins import with_join_hint, lookup_side, splittable
from docklake.operators.proximity import (
    SITE_KEY,
    join_within_radius,
    get_station_positions,
)
from docklake.operators.series import (
    build_daily_readings,
    get_hourly_stock,
    explode_series,
)
from docklake.schemas import STATION_KEY, SYSTEM_DAY_KEY
from docklake.sources.scratch import materialize

WALKING_RADIUS_M = 500.0


def _explode_common_timestamps(rows: DataFrame, left: str, right: str) -> DataFrame:
    """Explode to one row per timestamp in both arrays, with its index ``i`` in ``left`` and ``j`` in ``right``."""

    def indexes(ts_column: str) -> Column:
        return sequence(lit(0), size(ts_column) - 1)

    index_maps = [
        map_from_arrays(ts_column, indexes(ts_column)) for ts_column in (left, right)
    ]
    all_pairs = map_values(
        map_zip_with(*index_maps, lambda _, i, j: struct(i.alias("i"), j.alias("j")))
    )
    common_pairs = F.filter(
        all_pairs, lambda pair: pair["i"].isNotNull() & pair["j"].isNotNull()
    )
    aligned_pairs = arrays_zip(indexes(left).alias("i"), indexes(right).alias("j"))
    # Use a separate column so the matching is evaluated once and the arrays are not copied for every timestamp.
    matched = rows.withColumn(
        "common", when(col(left) == col(right), aligned_pairs).otherwise(common_pairs)
    )
    return matched.select(*rows.columns, inline_outer("common")).dropna(subset="i")


def find_fallback_stations(
    status: DataFrame, information: DataFrame, radius: float = WALKING_RADIUS_M
) -> DataFrame:
    """For each zero-bike reading, find the system's nearest station within ``radius`` with a bike in that snapshot.

    Distances are compared in whole metres, with ties broken by lowest id. ``bikes_nearby`` sums all candidates.
    """
    site_columns = ["system_key", *SITE_KEY]
    positions = get_station_positions(information)
    sites = positions.groupBy(site_columns).agg(
        F.min("station_id").alias("site"), (count("*") > 1).alias("shared")
    )
    stations = materialize(positions.join(splittable(sites), site_columns))
    nearby_sites = join_within_radius(
        stations, stations.filter("station_id = site"), radius, ["system_key"]
    ).select(
        "system_key",
        "a.station_id",
        "b.site",
        "distance_m",
        to_whole_metres().alias("metres"),
    )

    daily_readings = build_daily_readings(status)
    supply = _aggregate_site_supply(
        daily_readings.join(with_join_hint(stations.drop(*SITE_KEY)), STATION_KEY)
    )
    j = col("j")
    candidate = struct(
        "metres",
        coalesce(col("first_ids")[j], "site").alias("fallback_id"),
        col("first_bikes")[j].alias("fallback_bikes"),
        "distance_m",
    )
    # A station always matches its own site, so the inner joins preserve readings without any candidate.
    return (
        _get_stockout_timestamps(daily_readings)
        .join(lookup_side(nearby_sites), STATION_KEY)
        .join(supply.hint("merge"), ["site", *SYSTEM_DAY_KEY])
        .withColumn("snapshot_ts", explode("empty_ts"))
        .withColumn("j", array_position("site_ts", col("snapshot_ts")) - 1)
        .filter(j >= 0)
        .groupBy("snapshot_ts", *STATION_KEY)
        .agg(
            F.min(when(col("site_bikes")[j] > 0, candidate)).alias("best"),
            F.sum(col("site_bikes")[j]).alias("bikes_nearby"),
        )
        .select(
            *STATION_KEY,
            "snapshot_ts",
            "best.fallback_id",
            "best.fallback_bikes",
            "best.distance_m",
            "bikes_nearby",
        )
    )


def _get_stockout_timestamps(daily_readings: DataFrame) -> DataFrame:
    """Reduce each daily series to its zero-bike timestamps (``empty_ts``), which is all the neighbour join needs."""
    empty_ts = F.filter(
        arrays_zip("snapshot_ts", "bikes"), lambda reading: reading["bikes"] == 0
    )["snapshot_ts"]
    return daily_readings.filter(array_contains("bikes", 0)).select(
        *STATION_KEY, "date", empty_ts.alias("empty_ts")
    )


def _aggregate_site_supply(daily_readings: DataFrame) -> DataFrame:
    """Build daily series per site: total bikes, plus the id and bike count of its lowest-id non-empty station.

    A single-station site reuses that station's series unchanged and needs no ids.
    """
    site_day_key = ["site", *SYSTEM_DAY_KEY]
    single_station_sites = daily_readings.filter("NOT shared").select(
        *site_day_key,
        col("snapshot_ts").alias("site_ts"),
        col("bikes").alias("site_bikes"),
        col("bikes").alias("first_bikes"),
    )
    first_available = F.min(when(col("bikes") > 0, struct("station_id", "bikes")))
    series_columns = ["site_ts", "site_bikes", "first_bikes", "first_ids"]
    multi_station_sites = (
        explode_series(daily_readings.filter("shared"), "bikes")
        .groupBy(*site_day_key, col("snapshot_ts").alias("site_ts"))
        .agg(
            F.sum("bikes").alias("site_bikes"),
            first_available["bikes"].alias("first_bikes"),
            first_available["station_id"].alias("first_ids"),
        )
        .groupBy(site_day_key)
        .agg(sort_array(collect_list(struct(*series_columns))).alias("points"))
        .select(*site_day_key, *[f"points.{name}" for name in series_columns])
    )
    return single_station_sites.unionByName(
        multi_station_sites, allowMissingColumns=True
    )


def compute_neighbour_correlation(
    status: DataFrame, information: DataFrame, radius: float = WALKING_RADIUS_M
) -> DataFrame:
    """Compute the Pearson correlation of simultaneous readings for each same-system station pair within ``radius``.

    The result is null if either station's readings have zero variance. Integer sums make that check exact.
    """
    stations = materialize(get_station_positions(information))
    pairs = (
        join_within_radius(stations, stations, radius, ["system_key"])
        .filter("a.station_id < b.station_id")
        .select(
            "system_key",
            *[col(side)["station_id"].alias(f"station_{side}") for side in "ab"],
            "distance_m",
        )
    )
    daily_readings = build_daily_readings(status)

    def alias_series(side: str) -> DataFrame:
        return daily_readings.withColumnsRenamed(
            {
                "station_id": f"station_{side}",
                "snapshot_ts": f"ts_{side}",
                "bikes": side,
            }
        )

    def comoment(x: Column, y: Column) -> Column:
        """Return the population covariance multiplied by the squared count."""
        totals = count("*"), F.sum(x), F.sum(y), F.sum(x * y)
        n, sum_x, sum_y, sum_xy = (total.cast("decimal(18,0)") for total in totals)
        return (n * sum_xy - sum_x * sum_y).cast("double")

    a = col("a")[col("i")]
    b = col("b")[col("j")]
    return (
        alias_series("a")
        .join(lookup_side(pairs), ["system_key", "station_a"])
        .join(alias_series("b").hint("merge"), ["station_b", *SYSTEM_DAY_KEY])
        .transform(_explode_common_timestamps, "ts_a", "ts_b")
        .groupBy(pairs.columns)
        .agg(
            count("*").alias("shared_snapshots"),
            try_divide(comoment(a, b), sqrt(comoment(a, a) * comoment(b, b))).alias(
                "correlation"
            ),
        )
    )


def grid_supply(
    status: DataFrame, information: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Count stations, bikes and empty stations per grid cell and UTC hour, using each station's last reading per hour."""
    cells = get_station_positions(information).select(
        *STATION_KEY,
        floor(col("lat") * cells_per_degree).cast("int").alias("cell_y"),
        floor(col("lon") * cells_per_degree).cast("int").alias("cell_x"),
    )
    return (
        get_hourly_stock(
            build_daily_readings(status).join(lookup_side(cells), STATION_KEY)
        )
        .groupBy("cell_y", "cell_x", "hour_ts")
        .agg(
            count("*").alias("stations"),
            F.sum("bikes").alias("bikes"),
            count_if(col("bikes") == 0).alias("empty_stations"),
        )
    )
