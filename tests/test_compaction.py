import pyarrow.compute as pc
import pytest

from docklake.jobs import compaction
from docklake.plans.lake import lake_compaction
from docklake.plans.sql import build_duckdb_sql
from docklake.schemas import STATUS
from docklake.sources import files
from docklake.sources.lake import Lake
from tests.builders import at, read_data_files, status_row, status_table, values
from tests.comparison import assert_same_rows, run_duckdb


def poll(minute):
    large_system_rows = [status_row(at(minute), i, str(i), "large") for i in range(50)]
    return large_system_rows + [status_row(at(minute), None, None, "007")] * 2


@pytest.fixture
def source(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    for minute in range(3):
        lake.append(STATUS, status_table(spark, poll(minute)))
    return lake


def test_compaction_preserves_rows_in_one_file_per_partition_and_republishes_only_on_new_data(
    spark, source, tmp_path
):
    target = str(tmp_path / "copy")
    files_before = read_data_files(source.root)
    result = compaction.compact(source, target)
    assert_same_rows(result.edition.read(STATUS), source.read(STATUS))
    assert values(result.file_counts, "system", "files_before", "files_after") == [
        ("007", 3, 1),
        ("large", 3, 1),
    ]
    assert read_data_files(source.root) == files_before
    assert compaction.compact(source, target).edition.pinned == result.edition.pinned

    source.append(STATUS, status_table(spark, poll(9)))
    compaction.compact(source, target)
    assert_same_rows(
        compaction.get_latest_version(spark, target).read(STATUS), source.read(STATUS)
    )


def test_only_partitions_with_new_data_are_read_and_rewritten(spark, source, tmp_path):
    target = str(tmp_path / "copy")
    source.append(STATUS, status_table(spark, [status_row(at(), system="")]))
    first_result = compaction.compact(source, target)
    files_before = read_data_files(target)
    rows_before = source.read(STATUS).toArrow()
    source.append(STATUS, status_table(spark, [status_row(at(9), system="")]))
    rows_after = source.read(STATUS).toArrow()
    # Corrupt an unchanged partition, preserving file sizes, so that any attempt to read it fails.
    for path, content in read_data_files(f"{source.path(STATUS)}/system=large").items():
        path.write_bytes(bytes(len(content)))

    second_result = compaction.compact(source, target)
    assert (first_result.rewritten, second_result.rewritten) == (3, 1)
    assert sorted(
        path.parent.name for path in read_data_files(target).keys() - files_before
    ) == ["date=2026-03-02", "index"]
    assert_same_rows(second_result.edition.read(STATUS), rows_after)
    assert_same_rows(first_result.edition.read(STATUS), rows_before)
    assert second_result.edition.read(STATUS, [""], [at().date()]).count() == 2


def test_large_partition_is_split_across_tasks(source, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = compaction.compact(source, str(tmp_path / "copy"), rows_per_file=10)
    small_partition_files, large_partition_files = values(
        result.file_counts, "files_after", order="system"
    )
    assert small_partition_files == 1 < large_partition_files <= 3
    assert_same_rows(result.edition.read(STATUS), source.read(STATUS))


def test_compaction_with_row_loss_is_not_published(
    spark, source, tmp_path, monkeypatch
):
    target = str(tmp_path / "copy")
    with monkeypatch.context() as patched, pytest.raises(compaction.CompactionError):
        patched.setattr(compaction, "_regroup", lambda df, *_: df.distinct())
        compaction.compact(source, target)
    assert compaction.get_latest_version(spark, target) is None
    assert_same_rows(
        compaction.compact(source, target).edition.read(STATUS), source.read(STATUS)
    )


def test_retry_ignores_staged_files_from_interrupted_compaction(
    spark, source, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    target = tmp_path / "copy"
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "publish", raise_interrupted)
        compaction.compact(source, str(target))
    assert list(target.rglob("*.parquet")) and not read_data_files(target)
    assert_same_rows(
        compaction.compact(source, str(target)).edition.read(STATUS),
        source.read(STATUS),
    )


def test_messy_dataset_is_compacted_to_one_file_per_partition(spark, messy):
    result_df = lake_compaction(spark, messy)
    expected = run_duckdb(messy, build_duckdb_sql("lake_write")).filter(
        pc.field("table_name") == STATUS
    )
    columns = ["system", "date", "row_count", "snapshots", "total"]
    assert_same_rows(
        result_df.withColumnRenamed("bikes", "total").select(columns),
        expected.select(columns),
    )
    assert set(values(result_df, "files_after")) == {1}
    assert max(values(result_df, "files_before")) == 4
