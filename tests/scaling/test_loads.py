from pyspark.sql.functions import spark_partition_id

from docklake.jobs import ingest
from docklake.operators import admission
from docklake.schemas import PAYLOAD_SCHEMA
from docklake.sources.lake import Lake
from docklake.sources.tables import read_payloads
from tests.builders import at, read_data_files, write_parquet_file, registry_table, run


def test_single_row_group_spanning_many_splits_is_parsed_on_all_cores(
    spark, tmp_path, monkeypatch, settings
):
    num_cores = spark.sparkContext.defaultParallelism
    original_examine = admission.examine
    task_counts = []
    archive_path = write_parquet_file(
        tmp_path / "archive",
        PAYLOAD_SCHEMA,
        [row for n in range(10 * num_cores) for row in run(at(n), n + 1)],
    )
    (content,) = read_data_files(archive_path).values()
    settings(
        {"spark.sql.files.maxPartitionBytes": str(len(content) // (2 * num_cores))}
    )

    def spy_examine(payloads_df):
        task_counts.append(payloads_df.select(spark_partition_id()).distinct().count())
        return original_examine(payloads_df)

    monkeypatch.setattr(admission, "examine", spy_examine)
    lake = Lake(spark, str(tmp_path / "lake"))
    assert (
        ingest.load(
            lake, read_payloads(spark, archive_path), registry_table(spark, town=None)
        ).status_rows
        == 10 * num_cores
    )
    assert task_counts == [num_cores]
