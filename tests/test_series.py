"""Tests that partitioning time series by day does not affect results."""

from datetime import UTC, datetime

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead

from docklake.operators import availability, enrichment, series
from docklake.schemas import STATION_KEY
from docklake.sources.dataset import Dataset
from tests.builders import at, registry_table, status_row, status_table, values
from tests.comparison import assert_same_rows


def test_timeline_matches_single_window_per_station(spark, messy):
    status = Dataset(spark, messy).status
    aliases = {
        "snapshot_ts": "ts",
        "num_bikes_available": "num_bikes_available",
        "is_renting": "is_renting",
    }
    value_columns = list(aliases)[1:]
    station_window = Window.partitionBy(*STATION_KEY).orderBy("snapshot_ts")
    expected = (
        status.groupBy(*STATION_KEY, "snapshot_ts")
        .agg(*[F.max(name).alias(name) for name in value_columns])
        .withColumns(
            {
                f"previous_{alias}": lag(name).over(station_window)
                for name, alias in aliases.items()
            }
        )
        .withColumns(
            {
                f"next_{alias}": lead(name).over(station_window)
                for name, alias in aliases.items()
            }
        )
    )
    daily_df = series.build_daily_series(status, STATION_KEY, *value_columns)
    assert_same_rows(
        series.build_timeline(daily_df, STATION_KEY, *value_columns).drop("date"),
        expected,
    )


def test_stockout_episode_spans_days_and_splits_only_on_gaps_over_two_hours(spark):
    end_ts = at(days=3)
    rows = [status_row(at(hours=hours), 0) for hours in range(0, 73, 2)]
    rows += [status_row(at(hours=5), None), status_row(at(hours=7), -1)]
    after_gap_ts = at(days=3, hours=2, microseconds=1)
    rows += [
        status_row(after_gap_ts, 0),
        status_row(at(days=3, hours=3), 0),
        status_row(at(days=3, hours=3), 999),
    ]
    episodes = availability.find_stockout_episodes(status_table(spark, rows))
    assert values(episodes, "first_ts", "last_ts", "snapshots", "recovered_ts") == [
        (at(), end_ts, 37, None),
        (after_gap_ts, after_gap_ts, 1, at(days=3, hours=3)),
    ]


def test_pre_epoch_timestamps_split_at_correct_day_boundary(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 29, 59, 500_000, UTC),
        datetime(1970, 1, 1, 0, 10, tzinfo=UTC),
    ]
    status = status_table(spark, [status_row(ts, 1) for ts in timestamps])
    assert values(
        availability.compute_service_time(status), "date", "rentable_seconds"
    ) == [
        (timestamps[0].date(), 1801),
        (timestamps[1].date(), 600),
    ]
    assert [ts.minute for ts in values(enrichment.resample(status), "grid_ts")] == [
        30,
        0,
    ]


def test_both_occurrences_of_dst_overlap_are_flagged_ambiguous(spark):
    registry = registry_table(
        spark,
        berlin="Europe/Berlin",
        howe="Australia/Lord_Howe",
        offset="+01:00",
        low="utc",
    )
    cases = [
        ("berlin", "2026-03-29 00:59", "01:59", 60, False),
        ("berlin", "2026-03-29 01:00", "03:00", 120, False),
        ("berlin", "2026-10-24 23:59", "01:59", 120, False),
        ("berlin", "2026-10-25 00:00", "02:00", 120, True),
        ("berlin", "2026-10-25 01:59", "02:59", 60, True),
        ("berlin", "2026-10-25 02:00", "03:00", 60, False),
        ("howe", "2027-04-03 14:29", "01:29", 660, False),
        ("howe", "2027-04-03 14:30", "01:30", 660, True),
        ("howe", "2027-04-03 15:29", "01:59", 630, True),
        ("low", "2028-01-01 00:00", None, None, None),
        ("offset", "2028-01-02 00:00", None, None, None),
        ("unregistered", "2028-01-03 00:00", None, None, None),
    ]
    rows = [
        status_row(datetime.fromisoformat(f"{utc}Z"), system=system)
        for system, utc, *_ in cases
    ]
    local_time_df = enrichment.with_local_time(status_table(spark, rows), registry)
    actual = values(
        local_time_df,
        "local_ts",
        "utc_offset_minutes",
        "ambiguous",
        order="snapshot_ts",
    )
    assert [(ts and f"{ts:%H:%M}", *rest) for ts, *rest in actual] == [
        case[2:] for case in cases
    ]
