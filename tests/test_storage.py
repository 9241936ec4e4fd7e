"""Tests for versioned tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from docklake.schemas import INT, STRING, table_schema
from docklake.session import get_checkpoint_dir
from docklake.sources import files, scratch
from docklake.sources.versioned import MAX_FOLDERS, VersionedTable
from tests.builders import read_data_files, table, values

SCHEMA = table_schema(part=INT, text=STRING)


@pytest.fixture
def rows(spark):
    return lambda *pairs: table(
        spark, SCHEMA, [{"part": part, "text": text} for part, text in pairs]
    )


@pytest.fixture
def stored(spark, tmp_path, rows):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by="part")
    assert versioned_table.read().isEmpty()
    versioned_table.append(rows((1, "a"), (2, "b"), (3, "c")), batch_id=0)
    return versioned_table


def test_partition_overwrite_preserves_other_partitions_and_existing_readers(
    stored, rows
):
    snapshot_df = stored.read()
    files_before = read_data_files(stored.root)
    stored.replace(rows((2, "new")), partitions=[2, 3])
    assert values(stored.read(), "part", "text") == [(1, "a"), (2, "new")]
    assert values(stored.read([2, 9]), "text") == ["new"]
    assert values(snapshot_df, "text") == ["a", "b", "c"]
    assert files_before.items() < read_data_files(stored.root).items()


def test_failed_write_leaves_table_unchanged(stored):
    with pytest.raises(Exception, match="out of order"):
        stored.replace(
            stored.read().withColumn(
                "text", raise_error(lit("out of order")).cast("string")
            )
        )
    assert values(stored.read(), "text") == ["a", "b", "c"]


def test_reader_sees_latest_committed_version(spark, stored, rows):
    reader = VersionedTable(spark, stored.root, SCHEMA, partition_by="part")
    assert reader.read().count() == 3
    for text in ("older", "newer"):
        stored.replace(rows((1, text)))
    assert values(reader.read(), "text") == ["newer"]


def test_append_is_idempotent_per_batch_id(stored, rows):
    for batch_id in (0, 1, 1):
        stored.append(rows((1, "more")), batch_id)
    assert values(stored.read([1]), "text") == ["a", "more"]


def test_small_appends_are_compacted_and_deduplicated(stored, rows):
    for batch_id in range(1, 51):
        stored.append(
            rows((1, "a"), (1, str(batch_id))), batch_id, fold=lambda df: df.distinct()
        )
    assert (
        len({Path(path).parent for path in stored.read([1]).inputFiles()})
        <= MAX_FOLDERS
    )
    texts = values(stored.read(), "text")
    assert (
        set(texts) == {"a", "b", "c", *map(str, range(1, 51))}
        and texts.count("a") <= MAX_FOLDERS + 1
    )


def test_load_is_superseded_when_none_of_its_partitions_is_referenced(stored, rows):
    stored.replace(rows((1, "new")), partitions=[1])
    assert stored.superseded() == []
    stored.replace(rows(), partitions=[2, 3])
    assert [Path(path).name[:11] for path in stored.superseded()] == [
        "load=000001",
        "load=000003",
    ]


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomic(spark, str(tmp_path), "name", "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, str(tmp_path), "name", "second")
    assert files.read_text(spark, str(tmp_path / "name")) == "first"


def test_working_folder_is_under_checkpoint_dir_and_cleanup_preserves_siblings(spark):
    output_dir = Path(scratch.create_output_dir(spark, "kept"))
    with scratch.working_folder(spark, "brief") as temp_dir:
        assert scratch.materialize(spark.range(3), temp_dir).count() == 3
    assert (
        Path(temp_dir).parent
        == output_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert output_dir.exists() and not Path(temp_dir).exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
