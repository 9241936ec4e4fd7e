from docklake.operators import cleaning, joins
from tests.builders import info_row, info_table, status_table
from tests.scaling.measures import history, count_shuffled_rows


def test_valid_rows_are_staged_without_shuffle(spark, settings):
    settings({joins.BROADCAST_LIMIT_SETTING: "1"})
    rows = history()
    info_df = info_table(
        spark, [info_row(str(i), capacity=10 if i else 3) for i in range(50)]
    )
    staged_df = cleaning.with_rule_violations(
        cleaning.deduplicate(status_table(spark, rows + rows[:5])), info_df
    )
    assert 0 < count_shuffled_rows(staged_df) < len(rows) / 10
    assert tuple(
        staged_df.selectExpr(
            "count(*)", "sum(copies)", "count_if(above_capacity)"
        ).first()
    ) == (2400, 2405, 48)
