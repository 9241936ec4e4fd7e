"""Tests for the ingest job. Malformed documents are intentional test inputs."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from docklake.jobs import ingest
from docklake.jobs.ingest import LoadResult
from docklake.operators.joins import BROADCAST_LIMIT_SETTING
from docklake.operators.registry import SelectionError
from docklake.schemas import (
    DISCOVERY,
    INFORMATION,
    PAYLOAD_SCHEMA,
    REGISTRY_SCHEMA,
    RUN_KEY,
    STATUS,
)
from docklake.sources.lake import QUARANTINE, RUN_LOG, Lake
from tests.builders import (
    ABSENT,
    at,
    read_data_files,
    discovery_body,
    info_row,
    info_table,
    write_parquet_file,
    payload_table,
    run,
    station_body,
    status_row,
    status_table,
    values,
)
from tests.comparison import assert_same_rows

TABLES = [STATUS, INFORMATION, QUARANTINE, RUN_LOG]
OUTCOME_COLUMNS = [
    "status_rows",
    "status_skipped",
    "info_rows",
    "info_skipped",
    "failed_step",
]
MIDNIGHT = 24 * 60

BOTH_STORED = (1, False, 1, False, None)
STATUS_STORED = (1, False, 0, True, None)
BOTH_SKIPPED = (0, True, 0, True, None)
STATUS_FAILED = (0, False, 0, False, STATUS)


def make_invalid_body(feed_ts=None):
    return station_body("null", tick=feed_ts)


# Each scenario uses its own system key. A step is (minute, feed timestamp, body overrides, expected outcome).
SCENARIOS = {
    "retry_with_other_content": [
        (0, 5, {}, BOTH_STORED),
        (1, 5, {STATUS: station_body({}, {}, tick=5)}, BOTH_SKIPPED),
        (2, 6, {}, STATUS_STORED),
    ],
    "tick_on_both_sides_of_midnight": [
        (MIDNIGHT - 0.1, 5, {}, BOTH_STORED),
        (MIDNIGHT, 5, {}, BOTH_STORED),
    ],
    "unstamped_feed": [
        (0, None, {}, BOTH_STORED),
        (0.01, 0, {}, BOTH_SKIPPED),
        (1, 0, {}, STATUS_STORED),
    ],
    "stationless_documents_take_their_keys": [
        (
            0,
            5,
            {STATUS: station_body(tick=5), INFORMATION: "{}"},
            (0, False, 0, False, None),
        ),
        (1, 5, {}, BOTH_SKIPPED),
    ],
    "invalid_document_takes_nothing": [
        (0, 5, {STATUS: make_invalid_body(5)}, STATUS_FAILED),
        (1, 5, {}, BOTH_STORED),
        (2, 5, {STATUS: make_invalid_body(5)}, BOTH_SKIPPED),
        (3, 5, {STATUS: "<html>"}, STATUS_FAILED),
    ],
    "information_matters_only_until_stored": [
        (0, 5, {INFORMATION: ABSENT}, (1, False, 0, False, INFORMATION)),
        (1, 5, {}, (0, True, 1, False, None)),
        (
            2,
            6,
            {DISCOVERY: discovery_body(STATUS), INFORMATION: make_invalid_body()},
            STATUS_STORED,
        ),
    ],
    "unusable_catalogue": [
        (0, 5, {DISCOVERY: '{"data":{}}'}, (0, False, 0, False, DISCOVERY)),
        (1, 5, {DISCOVERY: discovery_body(INFORMATION)}, STATUS_FAILED),
        (2, 5, {DISCOVERY: '{"data":{"en":{}}}'}, STATUS_FAILED),
    ],
}
ARCHIVE = [
    row
    for system, steps in SCENARIOS.items()
    for minute, feed_ts, overrides, _ in steps
    for row in run(at(minute), feed_ts, system, **overrides) * 2
]


def load(lake, rows, **options):
    payloads = payload_table(lake.spark, rows)
    return ingest.load(lake, payloads, payloads.select("system_key"), **options)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    assert load(lake, ARCHIVE) == LoadResult(
        runs=20, failed_runs=6, status_rows=9, info_rows=6
    )
    return lake


@pytest.mark.parametrize("system", SCENARIOS)
def test_runs_are_processed_in_chronological_order(loaded, system):
    runs = ingest.summarize_runs(loaded).filter(col("system_key") == system)
    assert values(runs, *OUTCOME_COLUMNS, order="snapshot_ts") == [
        outcome for *_, outcome in SCENARIOS[system]
    ]


def test_quarantine_preserves_raw_body(loaded):
    valid_status_body = run(at(), 5)[1]["body"]
    assert values(loaded.read(QUARANTINE), "reason", "feed_name", "body") == [
        ("bad_json", STATUS, "<html>"),
        ("bad_shape", STATUS, make_invalid_body(5)),
        ("no_document", INFORMATION, None),
        ("no_feed_list", DISCOVERY, '{"data":{}}'),
        ("not_listed", STATUS, valid_status_body),
        ("not_listed", STATUS, valid_status_body),
    ]


def test_load_is_idempotent(loaded):
    files_before = read_data_files(loaded.root)
    assert load(loaded, ARCHIVE) == LoadResult()
    assert read_data_files(loaded.root) == files_before


@pytest.mark.parametrize("interrupted", TABLES)
def test_next_load_recovers_from_partial_write(spark, tmp_path, loaded, interrupted):
    class InterruptedLake(Lake):
        def write(self, table, df):
            if table != interrupted:
                return super().write(table, df)
            super().write(table, df.filter(col("system_key") < "s"))
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load(InterruptedLake(spark, str(tmp_path)), ARCHIVE)
    lake = Lake(spark, str(tmp_path))
    assert 0 < lake.read(interrupted).count() < loaded.read(interrupted).count()
    load(lake, ARCHIVE)
    for table in TABLES:
        assert_same_rows(lake.read(table), loaded.read(table))


def test_late_arriving_run_after_interrupted_load_does_not_duplicate_snapshot(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    lake.append(
        STATUS, status_table(spark, [status_row(at(10), 1, feed_last_updated=5)])
    )
    load(lake, run(at(0), 5) + run(at(10), 5))
    assert values(lake.read(STATUS), "snapshot_ts") == [at(10)]
    assert values(ingest.summarize_runs(lake), "snapshot_ts", "status_rows") == [
        (at(0), 0),
        (at(10), 1),
    ]


def test_failed_runs_are_reloaded_from_repaired_archive_only_with_retry_failed(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    malformed = [
        row for minute in (1, 2) for row in run(at(minute), **{STATUS: "<html>"})
    ]
    load(lake, run(at(0), 5, **{INFORMATION: ABSENT}) + malformed)
    repaired = run(at(0), 5) + run(at(1), 6) + run(at(2), **{STATUS: "[]"})
    assert load(lake, repaired) == LoadResult()

    assert load(lake, repaired, retry_failed=True).failed_runs == 1
    outcomes = values(
        ingest.summarize_runs(lake), *OUTCOME_COLUMNS, order="snapshot_ts"
    )
    assert outcomes == [BOTH_STORED, STATUS_STORED, STATUS_FAILED]
    assert values(lake.read(STATUS), "snapshot_ts") == [at(0), at(1)]
    assert values(lake.read(QUARANTINE), "attempt", "snapshot_ts") == [
        (1, at(0)),
        (1, at(1)),
        (1, at(2)),
        (2, at(2)),
    ]
    assert values(ingest.open_failures(lake), "snapshot_ts", "reason", "body") == [
        (at(2), "not_object", "[]")
    ]


def test_history_without_run_log_is_used_for_deduplication_and_not_modified(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    history = [
        status_row(at(0), feed_last_updated=5),
        status_row(at(1), feed_last_updated=0),
    ]
    lake.append_feeds(status_table(spark, history), info_table(spark, [info_row(None)]))
    files_before = read_data_files(tmp_path)
    load(lake, run(at(2), 5) + run(at(3), int(at(1).timestamp())) + run(at(4), 6))
    assert values(
        ingest.summarize_runs(lake), *OUTCOME_COLUMNS, order="snapshot_ts"
    ) == [BOTH_SKIPPED] * 2 + [STATUS_STORED]
    assert files_before.items() <= read_data_files(tmp_path).items()


def test_random_batches_match_sequential_processing(spark, tmp_path):
    rng = random.Random(1)
    sizes = [None, None, 0, 1, 2]
    run_specs = [
        (
            rng.randrange(3),
            at(10 * step),
            rng.choice("abcdefgh"),
            rng.randint(1, 4),
            *rng.choices(sizes, k=2),
        )
        for step in range(400)
    ]

    def make_body(size, feed_ts):
        return (
            make_invalid_body(feed_ts)
            if size is None
            else station_body(*[{}] * size, tick=feed_ts)
        )

    lake = Lake(spark, str(tmp_path))
    for batch_id in range(3):
        runs = [
            run(
                ts,
                feed_ts,
                system,
                **{
                    STATUS: make_body(status_size, feed_ts),
                    INFORMATION: make_body(info_size, feed_ts),
                },
            )
            for run_batch_id, ts, system, feed_ts, status_size, info_size in run_specs
            if run_batch_id == batch_id
        ]
        load(lake, [row for rows in runs for row in rows])

    seen_keys, expected = set(), []
    for _, ts, system, feed_ts, status_size, info_size in sorted(run_specs):
        outcome, failed_step = [], None
        partition = system, ts.date()
        for step, key, size in [
            (STATUS, (partition, feed_ts), status_size),
            (INFORMATION, partition, info_size),
        ]:
            if failed_step or key in seen_keys:
                outcome += [0, not failed_step]
            elif size is None:
                outcome, failed_step = [*outcome, 0, False], step
            else:
                outcome += [size, False]
                seen_keys.add(key)
        expected.append((ts, *outcome, failed_step))
    assert values(
        ingest.summarize_runs(lake), "snapshot_ts", *OUTCOME_COLUMNS
    ) == sorted(expected)
    assert lake.read(STATUS).count() == sum(row[1] for row in expected)


def test_large_partition_is_split_only_at_document_boundaries(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.files.maxRecordsPerFile": "10",
        }
    )
    stations = [{"station_id": f"station {i}"} for i in range(200)]
    rows = [
        row
        for minute in range(1, 41)
        for row in run(at(minute), **{STATUS: station_body(*stations, tick=minute)})
    ]
    lake = Lake(spark, str(tmp_path))
    load(lake, rows)
    counts_df = lake.read(STATUS).groupBy(*RUN_KEY, "_metadata.file_name").count()
    assert values(counts_df, "count") == [200] * 40
    assert len(set(values(counts_df, "file_name"))) > 1


@pytest.mark.parametrize("system_keys", [[], ["town", "Town"]])
def test_invalid_selection_raises_before_any_write(spark, tmp_path, system_keys):
    archive = write_parquet_file(tmp_path / "archive", PAYLOAD_SCHEMA, run(at(), 5))
    registry = write_parquet_file(
        tmp_path / "registry",
        REGISTRY_SCHEMA,
        [{"system_key": "town", "enabled": False}],
    )
    with pytest.raises(
        SelectionError, match="'Town'; it has 'town'" if system_keys else "no enabled"
    ):
        ingest.ingest_archive(
            spark, archive, registry, str(tmp_path / "lake"), system_keys
        )
    assert not (tmp_path / "lake").exists()


def test_load_cleans_up_checkpoint_files(spark, loaded):
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("ingest-*"))


def test_load_prunes_lake_and_archive_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    registry = write_parquet_file(
        tmp_path / "registry",
        REGISTRY_SCHEMA,
        [{"system_key": "town"}, {"system_key": "other"}],
    )
    write_parquet_file(
        tmp_path / "archive/date=2026-03-02", PAYLOAD_SCHEMA, run(at(), 5)
    )
    # Intentionally corrupt, so reading any of these partitions would fail.
    corrupt_partitions = [
        f"lake/{feed}/system=town/date=2026-03-01" for feed in (STATUS, INFORMATION)
    ]
    corrupt_partitions += [f"lake/{STATUS}/system=other/date=2026-03-02"]
    corrupt_partitions += [
        f"{table}/date=2026-03-01" for table in (f"lake/{RUN_LOG}", "archive")
    ]
    for partition in corrupt_partitions:
        (tmp_path / partition).mkdir(parents=True)
        (tmp_path / partition / "spoilt.parquet").write_bytes(b"PAR1")
    result = ingest.ingest_archive(
        spark, str(tmp_path / "archive"), registry, lake.root, dates=[at().date()]
    )
    assert result == LoadResult(runs=1, status_rows=1, info_rows=1)


def test_rejects_archive_when_partition_date_differs_from_fetch_date(spark, tmp_path):
    registry = write_parquet_file(
        tmp_path / "registry", REGISTRY_SCHEMA, [{"system_key": "town"}]
    )
    write_parquet_file(
        tmp_path / "archive/date=2026-03-03", PAYLOAD_SCHEMA, run(at(), 5)
    )
    with pytest.raises(Exception, match="date folders"):
        ingest.ingest_archive(
            spark, str(tmp_path / "archive"), registry, str(tmp_path / "lake")
        )
    assert not (tmp_path / "lake").exists()


def test_valid_bodies_are_not_shuffled_with_broadcast_disabled(
    spark, tmp_path, settings
):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    settings(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rng, megabyte = random.Random(2), 2**20
    for minute in range(2 * spark.sparkContext.defaultParallelism):
        padded_body = station_body(
            {"station_id": "a", "ignored": rng.randbytes(megabyte // 2).hex()},
            tick=minute + 1,
        )
        rows = run(at(minute), **{STATUS: padded_body}) + run(
            at(minute + 0.5), **{STATUS: "<html>"}
        )
        archive = write_parquet_file(tmp_path / "archive", PAYLOAD_SCHEMA, rows)
    registry = write_parquet_file(
        tmp_path / "registry", REGISTRY_SCHEMA, [{"system_key": "town"}]
    )
    for retry_failed in (False, True):
        bytes_before = get_shuffle_write_bytes()
        assert ingest.ingest_archive(
            spark, archive, registry, str(tmp_path / "lake"), (), retry_failed
        ).failed_runs
        assert get_shuffle_write_bytes() - bytes_before < megabyte
