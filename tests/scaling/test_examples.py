from pyspark.sql.functions import spark_partition_id

from docklake.models import forecast
from tests.builders import registry_table, status_table
from tests.scaling.measures import history


def test_training_examples_are_partitioned_by_station(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    examples_df = forecast.build_examples(
        status_table(spark, history(10, 4 * 48)), registry_table(spark, town="UTC")
    )
    assert (
        examples_df.select("station_id", spark_partition_id()).distinct().count() == 10
    )
