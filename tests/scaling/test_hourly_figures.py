import re

from docklake.streaming.availability import compute_hourly_availability
from tests.builders import at, status_row, status_table, values
from tests.scaling.measures import get_final_plan


def test_hourly_aggregation_does_not_collect_or_sort_readings(spark):
    rows = [
        status_row(at(), 0),
        status_row(at(), 4),
        status_row(at(30), 0),
        status_row(at(), 5, "b"),
    ]
    hourly_df = compute_hourly_availability(
        status_table(spark, [*rows, status_row(at(60), 1)])
    )
    metrics = values(
        hourly_df,
        "readings",
        "stations",
        "empty_readings",
        "mean_bikes",
        order="hour_ts",
    )
    assert metrics == [(3, 2, 1, 3.0), (1, 1, 0, 1.0)]
    assert not re.search("ObjectHashAggregate|Sort", get_final_plan(hourly_df))
