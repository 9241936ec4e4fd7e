import pytest

from docklake import session
from docklake.schemas import STATUS, STATUS_SCHEMA
from docklake.sources.lake import Lake
from docklake.sources.tables import read_table
from tests.builders import read_data_files, write_parquet_file
from tests.scaling.measures import history


@pytest.mark.parametrize("as_lake", [False, True])
def test_shuffle_partitions_scale_with_table_size(
    spark, tmp_path, monkeypatch, as_lake
):
    isolated_spark = spark.newSession()
    partition_dir = tmp_path / STATUS / "system=town" / "date=2026-03-02"
    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", 100)
    for _ in range(2):
        path = write_parquet_file(partition_dir, STATUS_SCHEMA, history())
        df = (
            Lake(isolated_spark, str(tmp_path)).read(STATUS)
            if as_lake
            else read_table(isolated_spark, path, STATUS_SCHEMA)
        )
        expected_partitions = (
            sum(map(len, read_data_files(partition_dir).values())) // 100
        )
        assert (
            f", {expected_partitions})"
            in df.groupBy("station_id")
            .count()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert isolated_spark.conf.get("spark.sql.files.maxPartitionBytes") == "8m"


def test_preserves_user_configured_max_partition_bytes(spark, tmp_path):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    read_table(
        isolated_spark,
        write_parquet_file(tmp_path, STATUS_SCHEMA, history(1, 1)),
        STATUS_SCHEMA,
    )
    assert isolated_spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
