import re

from docklake.operators import neighbourhood
from tests.builders import (
    at,
    info_row,
    info_table,
    north,
    status_row,
    status_table,
    values,
)
from tests.scaling.measures import get_final_plan


def test_neighbour_join_shuffles_only_empty_station_timestamps(spark):
    readings = [
        (0, 0, "a"),
        (30, 5, "a"),
        (60, 0, "a"),
        (30, 1, "b"),
        (45, 2, "b"),
        (50, 3, "b"),
        (60, 4, "b"),
    ]
    status_df = status_table(
        spark,
        [status_row(at(minute), bikes, station) for minute, bikes, station in readings],
    )
    info_df = info_table(
        spark, [info_row("a", **north(0)), info_row("b", **north(100))]
    )
    fallback_df = neighbourhood.find_fallback_stations(status_df, info_df)
    pair_exchanges = re.findall(
        r"\) Exchange\nInput .*date#.*metres#.*", get_final_plan(fallback_df)
    )
    assert pair_exchanges and not any(
        re.search(r"\bbikes#", exchange) for exchange in pair_exchanges
    )
    assert values(fallback_df, "snapshot_ts", "fallback_id", "bikes_nearby") == [
        (at(0), None, 0),
        (at(60), "b", 4),
    ]
