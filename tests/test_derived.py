"""Incrementally maintained tables must match a full recomputation."""

from datetime import date
from functools import partial

from pyspark.sql.functions import input_file_name

from docklake.jobs import derived
from docklake.operators import activity, dimensions
from docklake.operators.periods import collect_distinct_dates, on_dates
from docklake.plans.sql import build_duckdb_sql
from docklake.schemas import STATUS, STATUS_SCHEMA
from docklake.sources.dataset import Dataset
from docklake.sources.lake import Lake
from docklake.sources.tables import empty_table
from tests.builders import at, info_row, info_table, status_row, status_table, values
from tests.comparison import assert_same_rows, run_duckdb


def test_history_tracks_changes_removals_and_reappearances(spark, tmp_path):
    names = ["Quay", "Quay", "Pier", None, "Pier", "Quay"]
    rows = [
        info_row("a" if name else None, at(days=2 * day), name=name)
        for day, name in enumerate(names)
    ]
    history_df = derived.merge_station_history(info_table(spark, rows), str(tmp_path))
    assert values(
        history_df, "version", "name", "valid_from", "valid_to", "ended_by"
    ) == [
        (1, "Quay", at(days=0), at(days=4), "changed"),
        (2, "Pier", at(days=4), at(days=6), "removed"),
        (3, "Pier", at(days=8), at(days=10), "changed"),
        (4, "Quay", at(days=10), None, None),
    ]


def test_history_is_independent_of_batch_boundaries_and_replays(spark, messy, tmp_path):
    info_df = Dataset(spark, messy).information
    dates = collect_distinct_dates(info_df)
    for batch_dates in [dates[:1], dates[1:4], dates[3:6], dates[6:], dates[1:4]]:
        history_df = derived.merge_station_history(
            on_dates(info_df, batch_dates), str(tmp_path)
        )
    assert_same_rows(history_df, run_duckdb(messy, build_duckdb_sql("station_history")))


def test_current_state_keeps_entire_latest_row_regardless_of_arrival_order(
    spark, tmp_path
):
    latest_rows = [
        status_row(at(60), None, last_reported=2),
        status_row(at(60), 9, last_reported=1),
    ]
    older_rows = [
        status_row(at(0), 5),
        status_row(at(0), 1, "gone"),
        status_row(at(90), 1, None),
    ]
    for rows in (latest_rows, older_rows, latest_rows):
        current_df = derived.upsert_current_state(
            status_table(spark, rows), str(tmp_path)
        )
    assert values(
        current_df, "station_id", "num_bikes_available", "snapshot_ts", "first_seen"
    ) == [
        ("a", None, at(60), at(0)),
        ("gone", 1, at(0), at(0)),
    ]


def test_current_state_is_independent_of_batch_order(spark, messy, tmp_path):
    status_df = Dataset(spark, messy).status
    for batch_df in status_df.randomSplit([1.0, 1.0, 1.0], seed=1):
        current_df = derived.upsert_current_state(batch_df, str(tmp_path))
    assert_same_rows(
        current_df,
        dimensions.merge_current_state(
            empty_table(spark, dimensions.CURRENT_SCHEMA), status_df
        ),
    )


def test_refresh_overwrites_next_date_partition_only_if_new_rows_can_affect_it(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))

    def append_and_refresh(rows):
        batch_df = status_table(spark, rows)
        lake.append(STATUS, batch_df)
        summary_df = derived.refresh_daily_activity(
            batch_df, partial(lake.read, STATUS, None), str(tmp_path / "summary")
        )
        assert_same_rows(summary_df, activity.compute_daily_activity(lake.read(STATUS)))
        return set(
            values(summary_df.withColumn("file", input_file_name()), "date", "file")
        )

    initial_files = append_and_refresh(
        [status_row(at(days=day), 5) for day in range(4)]
    )
    files_after_noon = append_and_refresh([status_row(at(days=1, hours=12), 0)])
    files_after_night = append_and_refresh([status_row(at(days=1, hours=22), 8)])
    assert {day for day, _ in files_after_noon - initial_files} == {date(2026, 3, 3)}
    assert {day for day, _ in files_after_night - files_after_noon} == {
        date(2026, 3, 3),
        date(2026, 3, 4),
    }
    append_and_refresh([status_row(at(days=1, hours=22), 8)])


def test_union_of_clean_and_quarantined_rows_equals_input(spark, messy, tmp_path):
    dataset = Dataset(spark, messy)
    clean_df, quarantine_df = derived.quarantine_implausible_rows(
        dataset.status, dataset.information, str(tmp_path)
    )
    assert not clean_df.isEmpty()
    assert_same_rows(
        clean_df.union(quarantine_df.select(STATUS_SCHEMA.names)), dataset.status
    )


def test_staging_table_rebuild_is_idempotent(spark, messy, tmp_path):
    first_df, second_df = (
        derived.stage_deduplicated(Dataset(spark, messy).status, str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
