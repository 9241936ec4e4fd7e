"""Compare spatial operators with brute force on dense, co-located, polar and antimeridian coordinates.

Per-task limits are lowered so that small systems are partitioned the same way as very large ones.
"""

import math
import random
from itertools import product

import pytest

from docklake.operators import joins, proximity, rebalancing
from docklake.operators.components import connected_components
from docklake.plans import geography
from docklake.plans.sql import build_duckdb_sql
from docklake.schemas import DOUBLE, LONG, STRING, table_schema
from docklake.sources.dataset import Dataset
from tests.builders import (
    at,
    info_row,
    info_table,
    north,
    status_row,
    status_table,
    table,
    values,
)
from tests.comparison import assert_same_rows, run_duckdb
from tests.messy import generate_nearby_position, write_dataset

BALANCE_SCHEMA = table_schema(
    system_key=STRING, station_id=STRING, lat=DOUBLE, lon=DOUBLE, balance=LONG
)
MOVE_COLUMNS = ["system_key", "from_id", "to_id", "bikes"]


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    rng = random.Random(2)
    centres = [(48.0, 11.0), (0.001, 180.0), (89.995, 30.0), (-45.0, 45.0)]
    rows = [
        info_row(
            str(rng.random()),
            at(days=rng.choice([0, 3, 7, 8])),
            rng.choice("ab"),
            **generate_nearby_position(rng, *area),
        )
        for area in product(centres, [0, 1, 20, 300, 4000])
        for _ in range(30)
    ]
    return write_dataset(tmp_path_factory.mktemp("crowded"), station_information=rows)


@pytest.mark.parametrize(
    "name", ["nearest_stations", "station_clusters", "station_identity"]
)
def test_spatial_search_is_exact_in_dense_areas(spark, crowded, monkeypatch, name):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 7)
    assert_same_rows(
        getattr(geography, name)(spark, crowded),
        run_duckdb(crowded, build_duckdb_sql(name)),
    )


def test_station_chain_splits_into_clusters_where_gap_exceeds_max_distance(spark):
    offsets_metres = [499.9 * step for step in range(60)] + [499.9 * 59 + 500.1]
    rows = [
        info_row(f"{99 - index}", **north(distance))
        for index, distance in enumerate(offsets_metres)
    ]
    clusters_df = proximity.cluster_service_areas(info_table(spark, rows))
    assert set(values(clusters_df, "cluster_station", "cluster_size")) == {
        ("40", 60),
        ("39", 1),
    }


@pytest.mark.parametrize("edges_per_task", [1, 50, 10_000])
def test_connected_components_of_long_path_star_and_self_loop(spark, edges_per_task):
    path = random.Random(3).sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *[(-1, -leaf) for leaf in range(2, 100)],
        (-1, -2),
        (500, 500),
    ]
    schema = table_schema(a=LONG, b=LONG, block=LONG)
    edges_df = table(
        spark, schema, [{"a": a, "b": b, "block": a % 3} for a, b in edges]
    )
    nodes_by_component = {}
    for node, component in values(
        connected_components(edges_df, edges_per_task), "node", "component"
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(-99, 0)),
        list(range(150)),
        [500],
    ]


def compute_moves_brute_force(stations):
    def to_unit_vector(station):
        lat = math.radians(station["lat"])
        lon = math.radians(station["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    pairs = []
    for source, target in product(stations, stations):
        if (
            source["system_key"] == target["system_key"]
            and source["balance"] > 0 > target["balance"]
        ):
            metres = (
                2
                * 6_371_000
                * math.asin(
                    math.dist(to_unit_vector(source), to_unit_vector(target)) / 2
                )
            )
            if metres <= 2000:
                pairs.append(
                    (
                        round(metres),
                        source["station_id"],
                        target["station_id"],
                        source["system_key"],
                    )
                )
    remaining = {
        (station["system_key"], station["station_id"]): abs(station["balance"])
        for station in stations
    }
    moves = []
    for _, source, target, system in sorted(pairs):
        if bikes := min(remaining[system, source], remaining[system, target]):
            remaining[system, source] -= bikes
            remaining[system, target] -= bikes
            moves.append((system, source, target, bikes))
    return sorted(moves)


@pytest.mark.parametrize("routes_per_task", [150, rebalancing.ROUTES_PER_TASK])
def test_rebalancing_plan_matches_brute_force(spark, routes_per_task):
    rng = random.Random(4)
    line_positions = [north(700 * step) for step in range(200)] * 2
    cluster_positions = [
        generate_nearby_position(rng, (-17.0, 180.0), metres)
        for metres in (0, 1, 2000)
        for _ in range(40)
    ]
    stations = [
        {
            "system_key": rng.choice("aaab"),
            "station_id": str(rng.random()),
            "balance": rng.randint(-9, 9),
            **position,
        }
        for position in line_positions + cluster_positions
    ]
    moves_df = rebalancing.plan_moves(
        table(spark, BALANCE_SCHEMA, stations), routes_per_task=routes_per_task
    )
    assert values(moves_df, *MOVE_COLUMNS) == compute_moves_brute_force(stations)


@pytest.mark.parametrize(("spacing", "limit"), [(0.001, 12_000), (0, 100)])
def test_task_size_limit_holds_when_all_stations_are_within_one_metre(
    spark, monkeypatch, spacing, limit
):
    original_move_greedily = rebalancing.move_greedily

    def move_with_limit_check(routes, stations):
        if len(routes) > limit or len(stations) > 2 * limit:
            raise MemoryError(
                f"{len(routes)} routes and {len(stations)} stations in one task"
            )
        return original_move_greedily(routes, stations)

    monkeypatch.setattr(rebalancing, "move_greedily", move_with_limit_check)
    rng = random.Random(5)
    stations = [
        {
            "system_key": "a",
            "station_id": str(rng.random()),
            "balance": rng.randint(1, 9) * (-1) ** step,
        }
        | north(spacing * step + 0.6 * (step % 7 == 0))
        for step in range(400)
    ]
    moves_df = rebalancing.plan_moves(
        table(spark, BALANCE_SCHEMA, stations), routes_per_task=limit
    )
    assert values(moves_df, *MOVE_COLUMNS) == compute_moves_brute_force(stations)


def test_rebalancing_plan_matches_brute_force_on_sample_dataset(spark, datasets):
    dataset = Dataset(spark, str(datasets / "sf0.01"))
    stations = (
        rebalancing.compute_station_balances(dataset.status, dataset.information)
        .toArrow()
        .to_pylist()
    )
    assert (
        values(geography.rebalancing_plan(spark, dataset.folder), *MOVE_COLUMNS)
        == compute_moves_brute_force(stations)
        != []
    )


def test_balance_requires_latest_snapshot_reading_capacity_and_position(spark):
    latest_bike_counts = {"a": 9, "placeholder": 255, "dockless": 1, "nowhere": 1}
    status_rows = [
        status_row(at(30), bikes, station)
        for station, bikes in latest_bike_counts.items()
    ]
    status_rows += [status_row(at(30), 2), status_row(at(0), 1, "gone")]
    status_rows += [
        status_row(at(0), 1, system="blank"),
        status_row(at(30), 1, None, "blank"),
    ]
    info_rows = [
        info_row(station, capacity=4, **north(0))
        for station in ("a", "placeholder", "gone")
    ]
    info_rows += [info_row("a", at(days=1), capacity=capacity) for capacity in (6, 7)]
    info_rows += [
        info_row("a", at(days=2), capacity=0),
        info_row("a", system="blank", capacity=4, **north(0)),
    ]
    info_rows += [
        info_row("dockless", **north(0)),
        info_row("nowhere", capacity=4, lat=0.0, lon=0.0),
    ]
    balances_df = rebalancing.compute_station_balances(
        status_table(spark, status_rows), info_table(spark, info_rows)
    )
    assert values(balances_df, "system_key", "station_id", "balance") == [
        ("town", "a", 6)
    ]
