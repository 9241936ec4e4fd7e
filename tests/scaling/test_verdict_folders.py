from pyspark.sql import DataFrameWriter

from docklake.jobs import derived
from tests.builders import at, info_table, status_row, status_table


def test_partitioned_write_does_not_sort(spark, tmp_path, monkeypatch):
    isolated_spark = spark.newSession()
    original_write = DataFrameWriter.parquet
    plans = []

    def get_write_plan():
        return isolated_spark.sql(
            "EXPLAIN INSERT INTO judged SELECT * FROM judged"
        ).first()[0]

    def write_and_explain(writer, path, **options):
        original_write(writer, path, **options)
        if path.endswith("/rows"):
            isolated_spark.read.parquet(path).createTempView("judged")
            plans.append(get_write_plan())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_explain)
    status_df = status_table(
        isolated_spark, [status_row(at(minute), (-1) ** minute) for minute in range(5)]
    )
    clean_df, quarantine_df = derived.quarantine_implausible_rows(
        status_df, info_table(isolated_spark, []), str(tmp_path)
    )
    assert (clean_df.count(), quarantine_df.count()) == (3, 2)
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]
    assert "Sort" in get_write_plan()
