"""Compare streaming jobs with plain Python references, restarting for each batch and injecting a mid-batch failure."""

import random
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docklake.jobs.ingest import ingest_archive
from docklake.operators.periods import split_by_time
from docklake.operators.registry import SelectionError
from docklake.plans.sql import build_duckdb_sql
from docklake.schemas import FEED_SCHEMAS, INFORMATION, PAYLOAD_SCHEMA, STATUS
from docklake.sources.lake import QUARANTINE, RUN_LOG, Lake
from docklake.sources.versioned import VersionedTable
from docklake.streaming.alerts import StockoutAlerts
from docklake.streaming.availability import HourlyAvailability
from docklake.streaming.base import read_file_stream
from docklake.streaming.breaches import CapacityBreaches
from docklake.streaming.current import CurrentState
from docklake.streaming.health import FeedHealth
from docklake.streaming.ingest import StreamingIngest
from docklake.streaming.monitor import IntegrityMonitor
from docklake.streaming.outages import ServiceOutages
from tests.builders import (
    at,
    write_parquet_file,
    payload,
    status_row,
    status_table,
    values,
)
from tests.comparison import assert_same_rows, run_duckdb
from tests.messy import generate_information_rows, generate_payload_rows, status_rows

ROWS = status_rows(random.Random(7))
OUT_OF_ORDER_BATCHES = [ROWS[0::2], ROWS[1::2][:-3], [], ROWS[1::2][-3:]]


def split_into_chronological_batches(rows, num_batches=3):
    timestamps = sorted({row["snapshot_ts"] for row in rows})
    batch_id_by_ts = {
        ts: index * num_batches // len(timestamps)
        for index, ts in enumerate(timestamps)
    }
    return [
        [row for row in rows if batch_id_by_ts[row["snapshot_ts"]] == batch_id]
        for batch_id in range(num_batches)
    ]


def readings(rows):
    max_bikes_by_key = {}
    for row in rows:
        if row["station_id"] is not None and row["num_bikes_available"] in range(255):
            key = row["system_key"], row["station_id"], row["snapshot_ts"]
            max_bikes_by_key[key] = max(
                max_bikes_by_key.get(key, 0), row["num_bikes_available"]
            )
    return sorted(max_bikes_by_key.items())


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    def run_job(job_cls, *batches_per_feed, fail_on_table):
        """Write and process each feed's batches. The second batch fails once, before writing ``fail_on_table``."""
        original_replace = VersionedTable.replace

        def replace_or_fail(table, *args, **kwargs):
            if table.root.endswith(fail_on_table):
                raise InterruptedError
            original_replace(table, *args, **kwargs)

        for batch_index, batch in enumerate(zip(*batches_per_feed)):
            streams = [
                read_file_stream(
                    spark, write_parquet_file(tmp_path / feed, schema, rows), schema
                )
                for (feed, schema), rows in zip(FEED_SCHEMAS.items(), batch)
            ]
            if batch_index == 1:
                with monkeypatch.context() as patched, pytest.raises(
                    StreamingQueryException
                ):
                    patched.setattr(VersionedTable, "replace", replace_or_fail)
                    job_cls(spark, str(tmp_path / "job")).drain(*streams)
            job_cls(spark, str(tmp_path / "job")).drain(*streams)
        result_df = job_cls(spark, str(tmp_path / "job")).result()
        return values(result_df, *result_df.columns)

    return run_job


def test_hourly_availability_counts_late_and_duplicate_rows_once(replay):
    readings_by_hour = defaultdict(list)
    for (system, station, ts), bikes in readings(ROWS):
        readings_by_hour[system, ts.replace(minute=0, second=0, microsecond=0)].append(
            (station, bikes)
        )
    expected = []
    for key, hour_readings in sorted(readings_by_hour.items()):
        stations, bikes = zip(*hour_readings)
        expected.append(
            (
                *key,
                len(bikes),
                len(set(stations)),
                bikes.count(0),
                pytest.approx(fmean(bikes)),
            )
        )
    assert (
        replay(HourlyAvailability, OUT_OF_ORDER_BATCHES, fail_on_table="hours")
        == expected
    )


def test_current_state_keeps_latest_snapshot_per_station(replay):
    timestamps_by_station = defaultdict(list)
    for row in ROWS:
        if row["station_id"] is not None:
            timestamps_by_station[row["system_key"], row["station_id"]].append(
                row["snapshot_ts"]
            )
    actual = replay(CurrentState, OUT_OF_ORDER_BATCHES, fail_on_table="stations")
    assert sorted(
        (system, station, first_ts, last_ts)
        for system, last_ts, _, station, *_, first_ts in actual
    ) == [
        (*key, min(timestamps), max(timestamps))
        for key, timestamps in sorted(timestamps_by_station.items())
    ]


def test_integrity_monitor_detects_duplicates_across_batches(replay):
    expected = []
    for system in sorted({row["system_key"] for row in ROWS}):
        system_rows = [row for row in ROWS if row["system_key"] == system]
        key_counts = Counter(
            (row["station_id"], row["feed_last_updated"]) for row in system_rows
        )
        null_ids = sum(row["station_id"] is None for row in system_rows)
        duplicate_keys = sum(count > 1 for count in key_counts.values())
        expected.append(
            (
                system,
                len(system_rows),
                null_ids,
                duplicate_keys,
                max(row["snapshot_ts"] for row in system_rows),
                False,
            )
        )
    batches = [
        [*OUT_OF_ORDER_BATCHES[0], status_row(at(), system="~intact")],
        *OUT_OF_ORDER_BATCHES[1:],
    ]
    assert replay(IntegrityMonitor, batches, fail_on_table="keys") == [
        *expected,
        ("~intact", 1, 0, 0, at(), True),
    ]


def test_late_reports_are_merged_into_outage_sessions(replay):
    outage_rows = [
        row
        for row in ROWS
        if row["is_renting"] is False and row["station_id"] is not None
    ]
    sessions = []
    for *station_key, ts in sorted(
        {
            (row["system_key"], row["station_id"], row["snapshot_ts"])
            for row in outage_rows
        }
    ):
        if (
            sessions
            and sessions[-1][:2] == station_key
            and ts - sessions[-1][3] <= timedelta(minutes=60)
        ):
            sessions[-1][3:] = ts, sessions[-1][4] + 1
        else:
            sessions.append([*station_key, ts, ts, 1])
    assert replay(
        ServiceOutages, OUT_OF_ORDER_BATCHES, fail_on_table="reports"
    ) == list(map(tuple, sessions))


def test_alerts_track_open_stockouts_across_batches(replay):
    timestamps = sorted(row["snapshot_ts"] for row in ROWS)
    rows = ROWS + [status_row(ts, 0, "always empty") for ts in timestamps[::100]]
    rows += [
        status_row(timestamps[0], 0, "long silent"),
        status_row(timestamps[-1], 0, "long silent"),
    ]
    empty_since = {}
    active_alerts = set()
    expected = []
    for (*key, ts), bikes in readings(rows):
        station_key = tuple(key)
        if bikes:
            start_ts = empty_since.pop(station_key, None)
            if station_key in active_alerts:
                active_alerts.remove(station_key)
                expected.append((*station_key, ts, "cleared", start_ts))
        elif (
            ts - empty_since.setdefault(station_key, ts) >= timedelta(hours=2)
            and station_key not in active_alerts
        ):
            active_alerts.add(station_key)
            expected.append((*station_key, ts, "raised", empty_since[station_key]))
    assert (
        replay(
            StockoutAlerts,
            split_into_chronological_batches(rows),
            fail_on_table="open_spells",
        )
        == expected
    )


def test_late_snapshot_neither_clears_nor_raises_alerts(replay):
    def make_snapshot(minute, bikes_a, bikes_b):
        return [
            status_row(at(minute), bikes_a, "a"),
            status_row(at(minute), bikes_b, "b"),
        ]

    batches = [
        make_snapshot(0, 0, 1) + make_snapshot(120, 0, 1),
        make_snapshot(30, 5, 0),
        make_snapshot(180, 2, 0),
    ]
    assert replay(StockoutAlerts, batches, fail_on_table="progress") == [
        ("town", "a", at(120), "raised", at(0)),
        ("town", "a", at(180), "cleared", at(0)),
    ]


def test_future_timestamp_suppresses_only_its_stations_alerts_and_skipped_rows_are_reported(
    spark, tmp_path, replay
):
    stockout_rows = [
        status_row(at(minute), 0, station) for minute in (0, 180) for station in "ab"
    ]
    batches = [[status_row(at(days=30), 1, "a")], stockout_rows[:2], stockout_rows[2:]]
    assert replay(StockoutAlerts, batches, fail_on_table="open_spells") == [
        ("town", "b", at(180), "raised", at(0))
    ]
    skipped_df = StockoutAlerts(spark, str(tmp_path / "job")).passed_over()
    assert values(skipped_df, "station_id", "snapshot_ts") == [
        ("a", at(0)),
        ("a", at(180)),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_feed_health_counts_all_documents_despite_clock_skew_and_late_arrival(
    spark, tmp_path, order
):
    future_ts = at(days=30)
    week_ago_ts = at(days=-7)
    pre_epoch_ts = at().replace(year=1969)
    batches = [
        [payload(STATUS, "{}", future_ts, "fast clock"), payload(STATUS, "{}", at(1))],
        [payload(STATUS, "<html>", at(minute)) for minute in (2, 3, 3)]
        + [payload(STATUS, "{}", at(1))],
        [
            payload(STATUS, None, week_ago_ts, fetch_error="timed out"),
            payload(STATUS, "{}", pre_epoch_ts),
        ],
    ]
    for batch_index in order:
        job = FeedHealth(spark, str(tmp_path / "job"))
        job.drain(
            read_file_stream(
                spark,
                write_parquet_file(
                    tmp_path / "archive", PAYLOAD_SCHEMA, batches[batch_index]
                ),
                PAYLOAD_SCHEMA,
            )
        )
    assert values(
        job.result(), "hour_ts", "documents", "unreadable", "fetch_failures"
    ) == [
        (pre_epoch_ts, 1, 0, 0),
        (week_ago_ts, 1, 1, 1),
        (at(0), 3, 2, 0),
        (future_ts, 1, 0, 0),
    ]


def test_duplicates_are_stored_once_and_late_rows_recompute_only_affected_hours(
    spark, tmp_path
):
    recomputed = []

    class HourlyAvailabilitySpy(HourlyAvailability):
        def summarise(self, facts_df):
            recomputed[:] = values(facts_df, "system_key", "snapshot_ts")
            return super().summarise(facts_df)

    job = HourlyAvailabilitySpy(spark, str(tmp_path))
    initial_rows = [
        status_row(at(hours=hour), 1, system=system)
        for hour in range(3)
        for system in "xy"
    ]
    late_rows = [status_row(at(minute), 2, system="x") for minute in (5, 125)]
    for batch_id, rows in enumerate([initial_rows * 3, late_rows]):
        job.apply(job.transform(status_table(spark, rows)), batch_id)
    assert recomputed == [("x", at(minute)) for minute in (0, 5, 120, 125)]
    assert job.facts.read().count() == 8
    assert values(job.result(), "readings") == [1, 1, 1, 1, 2, 2]


def test_outlier_timestamps_do_not_skew_replay_batch_sizes(spark):
    timestamps = [at(minute) for minute in range(28)] + [
        at().replace(year=1971),
        at().replace(year=2999),
    ]
    assert [
        df.count()
        for df in split_by_time(status_table(spark, map(status_row, timestamps)), 3)
    ] == [10, 10, 10]


def test_breach_is_appended_once_regardless_of_feed_arrival_order(replay):
    information_rows = generate_information_rows(random.Random(8))
    capacities = defaultdict(set)
    for row in information_rows:
        if row["station_id"] is not None and row["capacity"] is not None:
            capacities[
                row["system_key"], row["station_id"], row["snapshot_ts"].date()
            ].add(row["capacity"])
    expected = {
        (
            row["system_key"],
            row["station_id"],
            row["snapshot_ts"],
            row["num_bikes_available"],
            capacity,
        )
        for row in ROWS
        for capacity in capacities[
            row["system_key"], row["station_id"], row["snapshot_ts"].date()
        ]
        if row["num_bikes_available"] is not None
        and row["num_bikes_available"] > capacity
    }
    information_batches = [
        information_rows[0::3],
        information_rows[1::3],
        information_rows,
        [],
    ]
    assert replay(
        CapacityBreaches,
        OUT_OF_ORDER_BATCHES,
        information_batches,
        fail_on_table="breaches",
    ) == sorted(expected)


def test_feed_health_deduplicates_documents_and_includes_late_arrivals(
    spark, messy, tmp_path
):
    rows = pq.read_table(f"{messy}/payloads.parquet").to_pylist()
    for batch in (rows[0::2], rows[1::2]):
        job = FeedHealth(spark, str(tmp_path / "job"))
        job.drain(
            read_file_stream(
                spark,
                write_parquet_file(tmp_path / "archive", PAYLOAD_SCHEMA, batch),
                PAYLOAD_SCHEMA,
            )
        )
    states_by_hour = defaultdict(list)
    for row in run_duckdb(messy, build_duckdb_sql("payload_scan")).to_pylist():
        hour = (
            row["snapshot_ts"]
            .astimezone(UTC)
            .replace(minute=0, second=0, microsecond=0)
        )
        states_by_hour[row["system_key"], row["feed_name"], hour].append(row["state"])
    assert values(job.result(), *job.result().columns) == [
        (
            *key,
            len(states),
            len(states) - states.count("readable"),
            states.count("fetch_failed"),
        )
        for key, states in sorted(states_by_hour.items())
    ]


def test_streaming_ingest_matches_batch_ingest_after_batch_replay(
    spark, messy, tmp_path
):
    class FailBeforeCommitIngest(StreamingIngest):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError

    registry_path = f"{messy}/feed_systems.parquet"
    job_args = spark, str(tmp_path / "job"), registry_path, str(tmp_path / "streamed")
    for batch_index, rows in enumerate(
        split_into_chronological_batches(generate_payload_rows(random.Random(9)))
    ):
        stream_df = read_file_stream(
            spark,
            write_parquet_file(tmp_path / "archive", PAYLOAD_SCHEMA, rows),
            PAYLOAD_SCHEMA,
        )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException):
                FailBeforeCommitIngest(*job_args).drain(stream_df)
        StreamingIngest(*job_args).drain(stream_df)

    ingest_archive(
        spark, str(tmp_path / "archive"), registry_path, str(tmp_path / "at_once")
    )
    for table in (STATUS, INFORMATION, QUARANTINE, RUN_LOG):
        assert_same_rows(
            *[
                Lake(spark, str(tmp_path / name)).read(table)
                for name in ("streamed", "at_once")
            ]
        )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    schema = FEED_SCHEMAS[STATUS]
    job = CurrentState(spark, str(tmp_path / "job"))
    landing_dir = write_parquet_file(
        tmp_path / "landed", schema, [status_row(at(0), 1)]
    )
    write_parquet_file(tmp_path / "landed" / "_next", schema, [status_row(at(30), 2)])
    query = job.start(read_file_stream(spark, landing_dir, schema), every="1 second")
    try:
        query.processAllAvailable()
        assert values(job.result(), "num_bikes_available") == [1]
        (tmp_path / "landed" / "_next").rename(tmp_path / "landed" / "next")
        # Call twice: the first call can return after a trigger that listed the directory just before the rename.
        for _ in range(2):
            query.processAllAvailable()
        assert values(job.result(), "num_bikes_available") == [2]
    finally:
        query.stop()


def test_streaming_ingest_fails_fast_on_unknown_system(spark, messy, tmp_path):
    registry_path = f"{messy}/feed_systems.parquet"
    with pytest.raises(SelectionError):
        StreamingIngest(
            spark,
            str(tmp_path / "job"),
            registry_path,
            str(tmp_path / "lake"),
            ["nowhere"],
        )
    assert not list(tmp_path.iterdir())
