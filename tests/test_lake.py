import shutil
from datetime import date

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docklake.jobs.upkeep import check_and_compact
from docklake.operators import inventory
from docklake.schemas import INFORMATION, REGISTRY_SCHEMA, STATUS, STATUS_SCHEMA
from docklake.sources import files
from docklake.sources.dataset import Dataset
from docklake.sources.lake import Lake
from docklake.sources.tables import read_with_schema_evolution, read_registry
from tests.builders import arrow, at, read_data_files, status_row, status_table, values
from tests.comparison import assert_same_rows
from tests.messy import LEGACY_SCHEMA

FIRST_DAY = date(2026, 3, 2)
SECOND_DAY = date(2026, 3, 3)
SYSTEMS = [
    "007",
    "7",
    "",
    "a,b {c}/d=*",
    "".join(map(chr, range(1, 48))) + ":;<=>?[\\]^|~\x7f",
]
ROWS = [
    status_row(at(days=1, microseconds=offset), 3, system=system)
    for system in SYSTEMS
    for offset in (-1, 0, 0)
]


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append(STATUS, status_table(spark, ROWS))
    return lake


def test_writes_zstd_with_utc_microseconds_partitioned_by_system_and_utc_date(
    lake, tmp_path
):
    (path,) = (tmp_path / "station_status/system=007/date=2026-03-03").glob("*.parquet")
    parquet_file = pq.ParquetFile(path)
    assert parquet_file.metadata.num_rows == 2
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert parquet_file.schema_arrow.names == STATUS_SCHEMA.names
    assert parquet_file.schema_arrow.field("snapshot_ts").type == pa.timestamp(
        "us", "UTC"
    )


def test_round_trip_is_lossless_and_duckdb_can_read_lake(spark, lake):
    assert_same_rows(Dataset(spark, lake.root).status, status_table(spark, ROWS))
    relation = duckdb.read_parquet(
        f"{lake.path(STATUS)}/*/*/*.parquet", hive_partitioning=True, union_by_name=True
    )
    assert relation.filter("system = '007' AND date = '2026-03-02'").count(
        "*"
    ).fetchall() == [(1,)]


def test_append_preserves_existing_files_and_is_visible_in_views(spark, lake):
    count_query = "SELECT count(*) FROM raw_station_status WHERE system = :key"
    assert lake.sql(count_query, key="007").first()[0] == 3
    files_before = read_data_files(lake.root)
    lake.append(STATUS, status_table(spark, ROWS))
    assert files_before.items() < read_data_files(lake.root).items()
    assert lake.sql(count_query, key="007").first()[0] == 6
    assert lake.sql("SELECT * FROM raw_station_information").isEmpty()


@pytest.mark.parametrize("system", SYSTEMS)
def test_filtered_read_lists_only_selected_partitions(lake, system):
    df = lake.read(STATUS, [system, "absent"], [FIRST_DAY])
    assert len(df.inputFiles()) == 1
    assert values(df, "system", "system_key", "date") == [(system, system, FIRST_DAY)]


def test_date_filter_avoids_listing_date_partitions(lake, monkeypatch):
    listed, list_names = [], files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda spark, path: listed.append(path) or list_names(spark, path),
    )
    assert len(lake.read(STATUS, ["7"], [FIRST_DAY]).inputFiles()) == 1 and listed == []
    assert len(lake.read(STATUS, dates=[FIRST_DAY]).inputFiles()) == len(
        SYSTEMS
    ) and listed == [lake.path(STATUS)]


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_mixed_schema_partition_is_read_validated_and_compacted_without_data_loss(
    spark, tmp_path, names
):
    folder = tmp_path / "lake/station_status/system=town/date=2026-03-02"
    folder.mkdir(parents=True)
    pq.write_table(
        arrow(LEGACY_SCHEMA, [status_row(at(0), 2**40, ttl=60)]),
        folder / f"{names[0]}.parquet",
    )
    pq.write_table(
        arrow(STATUS_SCHEMA, [status_row(at(1), 3, num_ebikes_available=1)]),
        folder / f"{names[1]}.parquet",
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    files_before = read_data_files(tmp_path / "lake")
    check_result, compaction = check_and_compact(
        lake, str(tmp_path / "reports"), str(tmp_path / "copy"), at(2)
    )
    assert check_result.passed and read_data_files(lake.root) == files_before
    query = "SELECT * FROM raw_station_status"
    for df in (
        lake.sql(query),
        compaction.edition.sql(query),
        read_with_schema_evolution(spark, [str(folder)], STATUS_SCHEMA),
    ):
        assert values(df, "num_bikes_available", "num_ebikes_available", "ttl") == [
            (3, 1, None),
            (2**40, None, 60),
        ]
    assert values(lake.read(STATUS), "num_bikes_available") == [None, 3]


def test_missing_table_or_unmatched_filter_returns_empty_dataframe_with_schema(
    spark, lake, tmp_path
):
    (tmp_path / "bare" / STATUS).mkdir(parents=True)
    for df in [
        lake.read(STATUS, ["absent"]),
        lake.read(STATUS, dates=[]),
        lake.read(STATUS, dates=[date(2000, 1, 1)]),
        Lake(spark, str(tmp_path / "absent")).read(STATUS),
        Lake(spark, str(tmp_path / "bare")).read(STATUS),
    ]:
        assert df.isEmpty()
        assert df.dtypes == lake.read(STATUS).dtypes
    assert lake.read(INFORMATION).columns[-2:] == ["system", "date"]


def test_uncommitted_files_are_neither_read_nor_published(spark, lake, tmp_path):
    partition = "system=7/date=2026-03-02"
    table_dir = tmp_path / STATUS
    # Simulate a killed writer: completed task output from an uncommitted job, and a truncated file.
    shutil.copytree(
        table_dir / partition,
        table_dir / "_temporary/0/task_202603020000_0001_m_000000" / partition,
    )
    for path in (table_dir / "_temporary").rglob("*.parquet"):
        shutil.copy(path, path.with_name("part-of-the-killed-job.parquet"))
    (table_dir / partition / "part-cut-short.tmp").write_bytes(b"PAR1")
    assert lake.read(STATUS).count() == len(ROWS)
    lake.append(STATUS, status_table(spark, ROWS[:1]))
    assert lake.read(STATUS).count() == len(ROWS) + 1


def test_externally_written_files_are_read_by_column_name(spark, tmp_path):
    folder = tmp_path / "station_status/system=town/date=2026-03-02"
    folder.mkdir(parents=True)
    legacy_table = pa.table(
        {
            "station_id": ["a"],
            "retired": [1],
            "snapshot_ts": [at()],
            "system_key": ["town"],
        }
    )
    pq.write_table(legacy_table, folder / "first.parquet")
    pq.write_table(legacy_table.slice(0, 0), folder / "stationless.parquet")
    df = Lake(spark, str(tmp_path)).read(STATUS)
    assert values(df, "system", "station_id", "snapshot_ts", "is_renting") == [
        ("town", "a", at(), None)
    ]


def test_storage_usage_counts_each_file_once(spark, lake, tmp_path):
    lake.append(
        STATUS,
        status_table(
            spark, [status_row(at(minute), system="007") for minute in (0, 1)]
        ),
    )
    total_bytes = sum(
        map(len, read_data_files(tmp_path / "station_status/system=007").values())
    )
    usage_df = inventory.compute_storage_usage(lake.read(STATUS, ["007"]))
    assert values(usage_df, *usage_df.columns) == [
        ("007", 3, 5, total_bytes, total_bytes / 4, total_bytes / 2 * 365)
    ]


def test_schema_merge_is_order_independent(spark, messy):
    paths = [f"{messy}/status_legacy.parquet", f"{messy}/station_status.parquet"]
    merged_df = read_with_schema_evolution(spark, paths, STATUS_SCHEMA)
    assert dict(merged_df.dtypes)["num_bikes_available"] == "bigint"
    assert_same_rows(
        merged_df, read_with_schema_evolution(spark, paths[::-1], STATUS_SCHEMA)
    )


def test_reads_registry_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "registry.yaml"
    path.write_text(
        "owner: ops\nsystems:\n  - {key: 007, name: Trial, enabled: false}\n  - {key: town}\n"
    )
    registry = read_registry(spark, str(path))
    assert registry.schema.simpleString() == REGISTRY_SCHEMA.simpleString()
    assert values(registry, "system_key", "name", "enabled") == [
        ("007", "Trial", False),
        ("town", None, None),
    ]
