from pyspark.sql.functions import spark_partition_id

from docklake.schemas import STATUS
from docklake.sources.lake import Lake
from tests.builders import at, status_row, status_table


def test_two_weeks_of_one_system_use_at_most_three_write_tasks(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    status_df = status_table(spark, [status_row(at(days=day)) for day in range(14)])
    repartitioned_df = Lake(spark, str(tmp_path)).gather(STATUS, status_df)
    assert repartitioned_df.columns == [*status_df.columns, "system", "date"]
    assert (
        len(
            {
                partition_id
                for (partition_id,) in repartitioned_df.select(
                    spark_partition_id()
                ).collect()
            }
        )
        <= 3
    )
