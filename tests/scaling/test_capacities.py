from docklake.operators import cleaning, joins
from tests.builders import at, info_row, info_table, status_row, status_table, values
from tests.scaling.measures import history, count_shuffled_rows


def test_capacity_join_shuffles_only_days_above_capacity(spark, settings):
    settings({joins.BROADCAST_LIMIT_SETTING: "1"})
    outlier_rows = [
        status_row(at(1), 2**31 - 1, station, num_docks_available=9)
        for station in ("7", "unlisted", None)
    ]
    rows = history() + outlier_rows
    info_df = info_table(
        spark,
        [info_row(station, capacity=10) for station in (None, *map(str, range(50)))],
    )
    flagged_df = cleaning.with_rule_violations(status_table(spark, rows), info_df)
    assert 0 < count_shuffled_rows(flagged_df) < len(rows) / 10
    assert flagged_df.count() == len(rows)
    assert values(flagged_df.filter("above_capacity"), "station_id", "snapshot_ts") == [
        ("7", at(1))
    ]
