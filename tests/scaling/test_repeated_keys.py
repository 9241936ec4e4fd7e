from docklake.operators import integrity, joins
from tests.builders import at, status_row, status_table, values
from tests.scaling.measures import history, count_shuffled_rows


def test_full_rows_are_shuffled_only_for_duplicate_keys(spark, settings):
    settings({joins.BROADCAST_LIMIT_SETTING: "1"})
    rows = history()
    null_key_rows = [
        status_row(at(minute), 1, None, feed_last_updated=None) for minute in range(3)
    ]
    duplicates_df = integrity.repeated_keys(
        status_table(spark, rows + rows[:1] + null_key_rows)
    )
    assert 0 < count_shuffled_rows(duplicates_df) < len(rows) / 10
    assert values(duplicates_df, "station_id", "row_count", "cause") == [
        (None, 3, "no_stamp"),
        ("0", 2, "one_snapshot"),
    ]
