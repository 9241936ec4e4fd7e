"""Test named queries on small datasets with hand-computed results, covering ties and boundary conditions."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from typing import NamedTuple

import pytest

from docklake import plans
from docklake.plans.defaults import CHECK_TIME
from docklake.schemas import DISCOVERY, INFORMATION, STATUS
from tests.builders import (
    START,
    at,
    info_row,
    north,
    payload,
    run,
    station_body,
    status_row,
    values,
)
from tests.messy import write_dataset

MONDAY, TUESDAY = at().date(), at(days=1).date()
BASE_EPOCH_SECONDS = int(at().timestamp())
TOWN_REGISTRY = [{"system_key": "town", "timezone": "Europe/Berlin"}]


class QueryCase(NamedTuple):
    columns: str
    expected: list[tuple]
    tables: dict[str, list[dict]]


def make_case(
    columns, *expected, status=(), information=(), payloads=(), registry=TOWN_REGISTRY
):
    tables = {
        STATUS: status,
        INFORMATION: information,
        "payloads": payloads,
        "feed_systems": registry,
    }
    return QueryCase(columns, list(expected), tables)


def make_discovery_body(url):
    return json.dumps({"data": {"feeds": [{"name": STATUS, "url": url}]}})


def polls(station, bike_counts, start_ts=START, **more):
    return [
        status_row(start_ts + timedelta(hours=poll_index / 2), bikes, station, **more)
        for poll_index, bikes in enumerate(bike_counts)
    ]


def make_timestamped_status_row(minute, feed_ts, station="a", **more):
    return status_row(at(minute), station=station, feed_last_updated=feed_ts, **more)


# Three rows with the same key, two with a null key, and IDs that differ only in case. The latest row's age rounds up to 121 minutes.
QUALITY_CHECK_ROWS = (
    [make_timestamped_status_row(0, 5)] * 3
    + [make_timestamped_status_row(0, None, None)] * 2
    + [make_timestamped_status_row(0, 5, "A")]
)
QUALITY_CHECK_ROWS += [
    status_row(CHECK_TIME - timedelta(minutes=120, seconds=1), system="Town")
]

# The unreadable and invalid documents below are intentionally malformed.
CASES = {
    "select_systems": make_case(
        "system_key selection runs documents last_ts",
        ("007", "disabled", 0, 0, None),
        ("7", "unregistered", 1, 1, at(0)),
        ("town", "enabled", 2, 4, at(5)),
        payloads=run(at(0)) * 2
        + [payload(STATUS, None, at(5)), payload(STATUS, "{}", system="7")],
        registry=[*TOWN_REGISTRY, {"system_key": "007", "enabled": False}],
    ),
    "new_status_ticks": make_case(
        "date feed_stamp snapshot_ts station_rows skipped",
        (MONDAY, 6, at(3), 0, 1),
        (TUESDAY, 5, at(days=1), 1, 0),
        status=[make_timestamped_status_row(0, 5), make_timestamped_status_row(7, 0)],
        payloads=[
            payload(STATUS, station_body({}, tick=5), at(1)),
            payload(STATUS, station_body("null", tick=6), at(2)),
            payload(STATUS, station_body(tick=6), at(3)),
            *[payload(STATUS, station_body({}, tick=6), at(4))] * 2,
            payload(STATUS, station_body({}), at(7, microseconds=999_999)),
            payload(STATUS, station_body({}, tick=5), at(days=1)),
        ],
    ),
    "daily_information": make_case(
        "date snapshot_ts station_rows skipped",
        (TUESDAY, at(1, days=1), 2, 1),
        information=[info_row(None)],
        payloads=[
            payload(INFORMATION, station_body({}), at(days=1, microseconds=-1)),
            payload(INFORMATION, station_body({"lat": "north"}), at(days=1)),
            payload(INFORMATION, station_body({}, {}), at(1, days=1)),
            *[payload(INFORMATION, station_body(), at(2, days=1))] * 2,
        ],
    ),
    "ingest_late_arrivals": make_case(
        "snapshot_ts load_date status_rows status_skipped info_rows",
        (at(0), TUESDAY, 0, True, 0),
        (at(1), TUESDAY, 1, False, 0),
        (at(2), MONDAY, 1, False, 1),
        payloads=[
            row | {"landed_ts": at(days=1)} for row in run(at(0), 5)[:1] + run(at(1), 4)
        ]
        + run(at(0), 5)[1:]
        + run(at(2), 5),
    ),
    "status_not_empty": make_case(
        "observed passed severity", (7, True, "error"), status=QUALITY_CHECK_ROWS
    ),
    "status_grain_unique": make_case(
        "observed passed severity", (2, False, "error"), status=QUALITY_CHECK_ROWS
    ),
    "station_id_not_null": make_case(
        "observed passed severity", (2, False, "error"), status=QUALITY_CHECK_ROWS
    ),
    "raw_freshness": make_case(
        "observed passed severity", (121, False, "warn"), status=QUALITY_CHECK_ROWS
    ),
    "systems_reporting": make_case(
        "observed passed severity", (2, True, "warn"), status=QUALITY_CHECK_ROWS
    ),
    "report_store": make_case(
        "generated_at position observed report_passed is_latest",
        *[
            (at(days=1), position, observed, True, False)
            for position, observed in enumerate([1, 0, 0, 1440, 1], 1)
        ],
        *[
            (at(days=2), position, observed, False, True)
            for position, observed in enumerate([2, 1, 0, 1440, 1], 1)
        ],
        status=[
            make_timestamped_status_row(0, 5),
            make_timestamped_status_row(1440, 5),
        ],
    ),
    "feed_outages": make_case(
        "first_ts last_ts documents fetch_failures first_error recovered_ts",
        (at(0), at(days=3), 2, 1, None, at(days=4)),
        (at(days=5), at(days=5), 1, 1, "refused", None),
        payloads=[
            *[payload(STATUS, "[]", at(0))] * 2,
            payload(DISCOVERY, "{}", at(1)),
            payload(STATUS, "{}", at(days=3), fetch_error=""),
            payload(STATUS, "{}", at(days=4)),
            payload(STATUS, None, at(days=5), fetch_error="refused"),
        ],
    ),
    "feed_url_changes": make_case(
        "snapshot_ts url previous_ts previous_url",
        (at(days=3), "b", at(days=1), "a"),
        (at(days=4), "a", at(days=3), "b"),
        payloads=[
            payload(DISCOVERY, make_discovery_body(url), at(days=day))
            for day, url in enumerate(["a", "a", None, "b", "a"])
        ],
    ),
    "polling_yield": make_case(
        "polls readable_polls ticks ttl fresh_share sampled_share",
        (4, 3, 2, 60, 2 / 3, 2 / 4),
        payloads=[
            payload(STATUS, f'{{"last_updated":{feed_ts},"ttl":{ttl}}}', at(minute))
            for minute, (feed_ts, ttl) in enumerate(
                [(5, 0), (5, 90), (6, 60), ("cut", 1)]
            )
        ],
    ),
    "collection_gaps": make_case(
        "gap_start gap_seconds missed_polls",
        (at(60), 4500, 2),
        (at(135), 3600, 1),
        status=[
            status_row(ts, station=None)
            for ts in (at(0), at(60), at(135), at(195, microseconds=1))
        ],
    ),
    "feed_clock_audit": make_case(
        "snapshots unstamped in_millis ahead backwards median_lag max_lag",
        (7, 2, 1, 1, 2, 65.0, 170),
        status=[
            make_timestamped_status_row(minute, BASE_EPOCH_SECONDS + offset_seconds)
            for minute, offset_seconds in [(0, 30), (0, 30), (0, -10), (2, 0), (3, 10)]
        ]
        + [
            make_timestamped_status_row(4, feed_ts)
            for feed_ts in (None, -1, 100_000_000_000)
        ],
    ),
    "station_reconciliation": make_case(
        "date station_id side row_count whole_day_missing",
        (MONDAY, "a", "status_only", 2, False),
        (MONDAY, "a ", "information_only", 1, False),
        (TUESDAY, "b", "information_only", 1, True),
        status=polls("a", [1, 1]) + polls("b", [1]) + polls(None, [1]),
        information=[info_row("a "), info_row("b"), info_row("b", at(days=1))],
    ),
    "column_profile": make_case(
        "null_count zero_count distinct_count min_value max_value mean_value",
        (0, 0, 1, 2**63 - 1, 2**63 - 1, 2.0**63),
        (1, 1, 2, -6, 0, -3.0),
        (2, 0, 1, 1, 1, 1.0),
        *[(3, 0, 0, None, None, None)] * 7,
        status=[
            make_timestamped_status_row(0, 2**63 - 1, **overrides)
            for overrides in ({"bikes": 0}, {"bikes": -6}, {"is_renting": True})
        ],
    ),
    "status_grain_duplicates": make_case(
        "feed_last_updated row_count snapshots variants cause",
        (None, 3, 1, 2, "one_snapshot"),
        (0, 2, 2, 1, "no_stamp"),
        (5, 2, 2, 1, "midnight"),
        (6, 2, 2, 1, "refetched"),
        status=[
            make_timestamped_status_row(0, None, None, bikes=bikes)
            for bikes in (None, None, 1)
        ]
        + [
            make_timestamped_status_row(*pair)
            for pair in [
                (0, 0),
                (1440, 0),
                (1439, 5),
                (1440, 5),
                (0, 6),
                (1439, 6),
                (0, 7),
            ]
        ],
    ),
    "status_deduplicated": make_case(
        "feed_stamp snapshot_ts last_reported num_bikes_available is_renting copies",
        (5, at(0), 2, 1, False, 5),
        (BASE_EPOCH_SECONDS + 60, at(1), None, None, None, 2),
        status=[
            make_timestamped_status_row(1440, 5, last_reported=9, bikes=9),
            make_timestamped_status_row(0, 5, last_reported=1, bikes=9),
            make_timestamped_status_row(0, 5, last_reported=2, is_renting=True),
            make_timestamped_status_row(0, 5, last_reported=2, bikes=1),
            make_timestamped_status_row(
                0, 5, last_reported=2, bikes=1, is_renting=False
            ),
            make_timestamped_status_row(1, 0),
            make_timestamped_status_row(1, None, bikes=3),
        ],
    ),
    "status_plausibility": make_case(
        "station_id negative_count ebikes_above_bikes above_capacity renting_uninstalled reported_ahead",
        *[
            (station, *[station == failing_station for failing_station in "abcde"])
            for station in "abcde"
        ],
        status=[
            make_timestamped_status_row(0, 5, "a", num_docks_disabled=-1),
            make_timestamped_status_row(0, 5, "b", bikes=1, num_ebikes_available=2),
            make_timestamped_status_row(
                0, 5, "c", bikes=2**31 - 1, num_docks_available=2**31 - 1
            ),
            make_timestamped_status_row(0, 5, "d", is_renting=True, is_installed=False),
            make_timestamped_status_row(0, 5, "e", last_reported=6),
            make_timestamped_status_row(
                1,
                5,
                "c",
                bikes=4,
                num_ebikes_available=4,
                num_docks_available=6,
                last_reported=5,
            ),
            make_timestamped_status_row(
                1440,
                0,
                "c",
                bikes=99,
                num_docks_available=0,
                is_renting=True,
                last_reported=6,
            ),
        ],
        information=[info_row("c", capacity=3), info_row("c", capacity=10)],
    ),
    "busiest_stations": make_case(
        "date day_rank station_id turnover turnover_share previous_rank",
        *[
            (MONDAY, rank, station, 2, 1 / 6, None)
            for rank, station in enumerate("Zabcd", 1)
        ],
        (TUESDAY, 1, "e", 3, 1.0, 6),
        status=[
            row
            for station in "abcdeZ"
            for row in polls(station, [1, 2, 1], at(hours=21))
        ]
        + polls("idle", [4, 4])
        + [
            status_row(at(days=1), 4, "e"),
            status_row(at(days=1, microseconds=1), 9, "a"),
        ],
    ),
    "weekly_profile": make_case(
        "system_key local_weekday local_hour readings days mean_bikes median_bikes empty_share",
        ("town", 7, 2, 4, 1, 3.0, 1.5, 0.25),
        status=polls("a", [0, 1, 2, 9, 255], at().replace(month=10, day=25))
        + polls("a", [1], system="unregistered"),
    ),
    "region_rollup": make_case(
        "level region_id date readings stations mean_bikes",
        ("all", None, None, 3, 1, 2.0),
        ("day", None, TUESDAY, 1, 1, 4.0),
        ("day", "north", MONDAY, 2, 1, 1.0),
        ("region", None, None, 1, 1, 4.0),
        ("region", "north", None, 2, 1, 1.0),
        ("system", None, None, 3, 1, 2.0),
        status=polls("a", [0, 2, 4], at(hours=23)),
        information=[
            info_row("a", region_id=region) for region in ("South", "north", None)
        ],
    ),
    "grid_supply": make_case(
        "cell_y cell_x hour_ts stations bikes empty_stations",
        (-1, 0, at(0), 2, 5, 1),
        (-1, 0, at(60), 1, 7, 0),
        status=polls("a", [9, 0, 7]) + polls("b", [5, 255]) + polls("unplaced", [1]),
        information=[
            *[info_row(station, lat=-0.001, lon=0.009) for station in "ab"],
            info_row("a", lat=5.0, lon=5.0),
            *[
                info_row(station, at(days=1), lat=0.0, lon=0.0)
                for station in ("b", "unplaced")
            ],
        ],
    ),
    "nearest_stations": make_case(
        "station_id neighbor_rank neighbor_id",
        *[("a", 1, "b"), ("a", 2, "c"), ("b", 1, "a"), ("c", 1, "a")],
        information=[
            info_row(station, **north(metres))
            for station, metres in zip("abcd", (0, 600.4, -599.6, 1_600.5))
        ],
    ),
    "station_identity": make_case(
        "station_id lasting_id id_count",
        *[
            ("at once", "at once", 1),
            ("far", "far", 1),
            ("late", "late", 1),
            ("new", "old", 2),
            ("old", "old", 2),
        ],
        information=[
            info_row("old", at(0), **north(0)),
            info_row("at once", at(0), **north(-10)),
            info_row("new", at(hours=72), **north(49.9)),
            info_row("far", at(hours=73), **north(100.1)),
            info_row("late", at(hours=144, microseconds=1), **north(49.9)),
        ],
    ),
    # With equal marginal totals, the 100 m and 900 m trip estimates preserve the ratio of their initial weights.
    "flow_matrix": make_case(
        "origin_id destination_id trips",
        *[
            (*pair, 4 / (1 + math.exp(-0.8 if pair in ("ac", "bd") else 0.8)))
            for pair in ("ac", "ad", "bc", "bd")
        ],
        status=[
            row
            for station in "abcde"
            for row in polls(station, [4, 0] if station in "ab" else [0, 4])
        ],
        information=[
            info_row(station, **north(metres))
            for station, metres in zip("abcde", (0, 1_000, 100, 900, 3_001))
        ],
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Yield futures keyed by query name. Queries run concurrently because planning dominates on tables this small."""

    def run_query(name, dataset_dir):
        result_df = plans.catalog()[name](
            spark, write_dataset(dataset_dir, **CASES[name].tables)
        )
        return values(result_df, *CASES[name].columns.split())

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(answers, name):
    def with_float_tolerance(row):
        return tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )

    assert answers[name].result() == [
        with_float_tolerance(row) for row in CASES[name].expected
    ]
