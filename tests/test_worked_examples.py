"""Test operator boundary conditions and tie-breaking on small datasets with hand-computed results."""

from datetime import date

import pytest

from docklake.operators import (
    activity,
    availability,
    cleaning,
    coverage,
    enrichment,
    integrity,
    neighbourhood,
)
from docklake.operators.feed_audit import find_snapshot_conflicts
from docklake.schemas import STATUS
from tests.builders import (
    at,
    payloads_from_bodies,
    info_row,
    info_table,
    north,
    registry_table,
    station_body,
    status_row,
    status_table,
    values,
)


def make_half_hourly_rows(station, bike_counts):
    return [
        status_row(at(30 * poll_index), bikes, station)
        for poll_index, bikes in enumerate(bike_counts)
    ]


def test_system_is_stale_once_age_exceeds_two_hours(spark):
    status_df = status_table(
        spark,
        [status_row(at(1), system="fresh"), status_row(at(seconds=59), system="stale")],
    )
    registry_df = registry_table(spark, fresh=None, stale=None, silent=None)
    result_df = integrity.check_system_freshness(status_df, registry_df, at(121))
    assert values(result_df, "system_key", "state", "age_minutes") == [
        ("fresh", "fresh", 120),
        ("silent", "silent", None),
        ("stale", "stale", 121),
    ]


def test_outlier_detection_uses_minimum_iqr_of_one_bike(spark):
    status_df = status_table(
        spark, make_half_hourly_rows("a", [10] * 20 + [6, 7, 13, 14, 999])
    )
    assert values(
        cleaning.find_bike_count_outliers(status_df), "bikes", "q1", "q3"
    ) == [(6, 10, 10), (14, 10, 10), (999, 10, 10)]


def test_canonical_spelling_is_chosen_by_station_count_then_code_point(spark):
    spellings = [
        ("a", "dock"),
        ("a", "dock"),
        ("b", "Dock "),
        ("c", "e  rack"),
        ("d", "e  rack"),
        ("e", "E rack"),
    ]
    result_df = cleaning.canonicalize_station_types(
        info_table(
            spark,
            [
                info_row(station, station_type=spelling)
                for station, spelling in spellings
            ],
        )
    )
    assert set(values(result_df, "category", "preferred")) == {
        ("dock", "Dock "),
        ("e rack", "e  rack"),
    }


def test_fallback_is_chosen_by_distance_in_whole_metres_then_lowest_id(spark):
    offsets_m = {
        "home": 0,
        "z": 99.6,
        "b": -100.4,
        "a": -100.4,
        "edge": 499.9,
        "beyond": 500.1,
    }
    bike_counts = {
        "home": [0, 0, 0],
        "z": [1, 1, 0],
        "b": [2, 2, None],
        "a": [4, 0, 255],
        "edge": [8, 8],
        "beyond": [9] * 3,
    }
    information_df = info_table(
        spark,
        [info_row(station, **north(metres)) for station, metres in offsets_m.items()],
    )
    status_df = status_table(
        spark,
        [
            row
            for station, counts in bike_counts.items()
            for row in make_half_hourly_rows(station, counts)
        ],
    )
    result_df = neighbourhood.find_fallback_stations(status_df, information_df).filter(
        "station_id = 'home'"
    )
    assert values(
        result_df,
        "fallback_id",
        "fallback_bikes",
        "distance_m",
        "bikes_nearby",
        order="snapshot_ts",
    ) == [
        ("a", 4, pytest.approx(100.4), 15),
        ("b", 2, pytest.approx(100.4), 11),
        (None, None, None, 0),
    ]


def test_correlation_uses_shared_snapshots_and_is_null_for_zero_variance(spark):
    bike_counts = {
        "a": [1, 2, 3, 50],
        "b": [6, 4, 2],
        "c": [7, 7, 7, 7],
        "apart": [None] * 4 + [1],
    }
    information_df = info_table(
        spark, [info_row(station, **north(0)) for station in bike_counts]
    )
    status_df = status_table(
        spark,
        [
            row
            for station, counts in bike_counts.items()
            for row in make_half_hourly_rows(station, counts)
        ],
    )
    result_df = neighbourhood.compute_neighbour_correlation(status_df, information_df)
    assert values(
        result_df, "station_a", "station_b", "shared_snapshots", "correlation"
    ) == [
        ("a", "b", 3, -1),
        ("a", "c", 4, None),
        ("b", "c", 3, None),
    ]


def test_net_flow_assigns_cross_midnight_delta_to_later_day_and_skips_gaps_over_two_hours(
    spark,
):
    rows = [
        status_row(at(hours=22), 5),
        status_row(at(hours=24), 8),
        status_row(at(hours=24), 999),
    ]
    rows += [status_row(at(hours=25), 7), status_row(at(hours=27, microseconds=1), 0)]
    flow_df = activity.net_flow(status_table(spark, rows))
    assert values(flow_df, "date", "steps", "inflow", "outflow") == [
        (date(2026, 3, 3), 2, 3, 1)
    ]


def test_jump_is_reverted_by_next_reading_regardless_of_time_gap(spark):
    rows = make_half_hourly_rows("a", [3, 12, 22]) + [status_row(at(days=9), 12)]
    jumps_df = activity.detect_stock_jumps(status_table(spark, rows))
    assert values(jumps_df, "bikes_before", "bikes_after", "direction", "reverted") == [
        (12, 22, "delivery", True)
    ]


def test_bikes_out_uses_inclusive_one_day_lookback(spark):
    rows = [
        status_row(at(), 9),
        status_row(at(days=1), 4),
        status_row(at(days=1, microseconds=1), 3),
    ]
    assert values(
        availability.compute_fleet_totals(status_table(spark, rows)),
        "bikes_out",
        order="snapshot_ts",
    ) == [0, 5, 1]


def test_dropout_is_measured_in_missed_snapshots_not_elapsed_time(spark):
    station_by_minute = {
        0: None,
        30: "a",
        60: None,
        90: None,
        5000: "a",
        9000: "a",
        9030: None,
    }
    status_df = status_table(
        spark,
        [
            status_row(at(minute), station=station)
            for minute, station in station_by_minute.items()
        ],
    )
    result_df = coverage.find_station_dropouts(status_df)
    assert values(result_df, "last_seen", "back_ts", "missed_snapshots") == [
        (at(30), at(5000), 2),
        (at(9000), None, 1),
    ]


def test_enrichment_uses_details_from_later_same_day_but_not_next_day(spark):
    information_df = info_table(
        spark,
        [info_row("a", at(days=1, hours=23), capacity=10), info_row("a", at(days=5))],
    )
    status_df = status_table(
        spark, [status_row(at(days=day), 15) for day in (0, 1, 4, 5)]
    )
    result_df = enrichment.with_station_details(status_df, information_df)
    assert values(result_df, "fill_ratio", order="snapshot_ts") == [
        None,
        1.5,
        1.5,
        None,
    ]


def test_retry_conflicts_only_if_parsed_rows_differ_as_a_multiset(spark):
    station = {"station_id": 1, "is_renting": 1}
    null_id_station = {"station_id": None}
    equivalent_station = {"is_renting": "Yes", "station_id": "1", "extra": 0}
    retry_bodies = [
        station_body(*stations, tick=5)
        for stations in (
            [station, null_id_station],
            [null_id_station, equivalent_station],
            [station, station, station],
            [],
        )
    ]
    result_df = find_snapshot_conflicts(
        payloads_from_bodies(spark, STATUS, retry_bodies)
    )
    assert values(result_df, "snapshot_ts", "kept_ts", "only_kept", "only_later") == [
        (at(2), at(0), 1, 2),
        (at(3), at(0), 2, 0),
    ]
