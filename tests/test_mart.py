from datetime import date

import pytest

from docklake.jobs import mart
from docklake.operators import cleaning
from tests.builders import (
    at,
    info_row,
    info_table,
    registry_table,
    status_row,
    status_table,
    values,
)
from tests.comparison import assert_same_rows

# Midnight in Tokyo is at 15:00 UTC.
STATUS_ROWS = [
    *[status_row(at(hours=14), 4)] * 3,
    status_row(at(30, hours=14), 0),
    status_row(at(hours=15), 9, num_docks_available=2),
    status_row(at(30, hours=15), 3),
    status_row(at(hours=16), 3, None),
    status_row(at(hours=23), -1, system="zoneless"),
]
INFORMATION_ROWS = [
    info_row("a", name="Quay", capacity=10),
    info_row("a", at(days=1), name="Pier"),
]
EXPECTED_DAILY_ROWS = [
    ("town", "a", date(2026, 3, 2), True, "Quay", 10, None, 4, 0, 2, 2.0, 0.5, 0, 4),
    ("town", "a", date(2026, 3, 3), True, "Quay", 10, None, 2, 1, 1, 3.0, 0.0, 3, 0),
    (
        "zoneless",
        "a",
        date(2026, 3, 2),
        False,
        None,
        None,
        None,
        1,
        1,
        0,
        None,
        None,
        0,
        0,
    ),
]


def test_mart_aggregates_by_local_date_and_publishes_only_if_row_counts_reconcile(
    spark, tmp_path, monkeypatch
):
    def build_mart():
        information = info_table(spark, INFORMATION_ROWS)
        registry = registry_table(spark, town="Asia/Tokyo")
        return mart.build_station_days(
            status_table(spark, STATUS_ROWS), information, registry, str(tmp_path)
        )

    initial_df = build_mart()
    assert values(initial_df, *initial_df.columns) == EXPECTED_DAILY_ROWS
    rejected_df = spark.read.parquet(
        str(tmp_path / "edition=000001/staged/rejected=true")
    )
    assert values(rejected_df, "num_bikes_available", "above_capacity") == [
        (-1, False),
        (9, True),
    ]
    assert_same_rows(build_mart(), initial_df)

    deduplicate = cleaning.deduplicate
    monkeypatch.setattr(
        cleaning, "deduplicate", lambda status: deduplicate(status.distinct())
    )
    with pytest.raises(mart.ReconciliationError):
        build_mart()
    assert_same_rows(mart.read_station_days(spark, str(tmp_path)), initial_df)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "edition=000001",
        "edition=000002",
    ]
