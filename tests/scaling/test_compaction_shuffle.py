from docklake.jobs import compaction
from docklake.schemas import STATUS
from docklake.sources.lake import Lake, write_partitions
from tests.builders import at, status_row, status_table, values
from tests.comparison import assert_same_rows
from tests.scaling.measures import history, count_shuffled_rows


def test_compaction_shuffles_only_multi_file_partitions(spark, tmp_path, monkeypatch):
    source_lake = Lake(spark, str(tmp_path / "lake"))
    shuffled_row_counts = []
    source_lake.append(
        STATUS, status_table(spark, [*history(), status_row(at(), system="port")])
    )
    source_lake.append(STATUS, status_table(spark, [status_row(at(1), system="port")]))

    def spy_write_partitions(df, *args):
        shuffled_row_counts.append(count_shuffled_rows(df))
        write_partitions(df, *args)

    monkeypatch.setattr(compaction, "write_partitions", spy_write_partitions)
    result = compaction.compact(source_lake, str(tmp_path / "copy"))
    assert shuffled_row_counts == [2]
    assert values(result.file_counts, "system", "files_before", "files_after") == [
        ("port", 2, 1),
        ("town", 1, 1),
    ]
    assert_same_rows(result.edition.read(STATUS), source_lake.read(STATUS))
