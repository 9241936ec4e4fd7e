"""Latest state per station, updated incrementally from status rows that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docklake.operators.dimensions import CURRENT_SCHEMA, merge_current_state
from docklake.sources.versioned import VersionedTable
from docklake.streaming.base import StreamJob


class CurrentState(StreamJob):
    """Upserts each batch into a table with one row per station."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.stations = VersionedTable(spark, f"{self.folder}/stations", CURRENT_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stations.replace(
            merge_current_state(self.stations.read(), batch_df), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.stations.read()
