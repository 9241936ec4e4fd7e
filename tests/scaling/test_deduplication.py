from pyspark.sql import functions as F

from docklake.operators import cleaning
from tests.builders import status_table, values
from tests.scaling.measures import history, count_shuffled_rows


def test_unique_rows_are_not_shuffled(spark):
    rows = history()
    deduplicated_df = cleaning.deduplicate(status_table(spark, rows + rows[:5]))
    assert count_shuffled_rows(deduplicated_df) == 0
    assert values(deduplicated_df, "copies") == [1] * (len(rows) - 5) + [2] * 5


def test_hash_collisions_do_not_merge_distinct_keys(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: (F.hash(*columns) % 3).cast("long")
    )
    rows = history(5, 4)
    assert values(
        cleaning.deduplicate(status_table(spark, rows + rows[:1])), "copies"
    ) == [1] * 19 + [2]
