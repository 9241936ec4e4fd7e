"""Streaming ingestion of landed feed documents."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from docklake.jobs.ingest import LoadResult, load, summarize_runs
from docklake.operators.registry import select_systems
from docklake.sources.lake import Lake
from docklake.sources.tables import read_registry
from docklake.streaming.base import StreamJob


class StreamingIngest(StreamJob):
    """Runs the batch ingest on each micro-batch of a payload stream whose files contain complete runs.

    The lake itself holds the state, so late documents are never dropped and replaying a batch is
    idempotent. The registry is reloaded for each batch, so enabling a system does not require a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: str,
        lake_root: str,
        system_keys: Collection[str] = (),
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self.system_keys = system_keys
        self.lake = Lake(spark, lake_root)
        self.loaded = LoadResult()
        # Fail fast on an invalid system selection, before the stream writes its checkpoint.
        self._systems()

    def _systems(self) -> DataFrame:
        return select_systems(
            read_registry(self.spark, self.registry), self.system_keys
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.loaded += load(self.lake, batch_df, self._systems())

    def result(self) -> DataFrame:
        return summarize_runs(self.lake)
