"""Access to the directory of input tables read by the named queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docklake.schemas import FEED_SCHEMAS, INFORMATION, STATUS, STATUS_SCHEMA
from docklake.sources import files
from docklake.sources.compacted import open_lake
from docklake.sources.tables import (
    read_with_schema_evolution,
    read_payloads,
    read_registry,
    read_table,
    ensure_min_partitions,
)


@dataclass(frozen=True)
class Dataset:
    """Input tables, each loaded lazily from the file or directory ``<folder>/<name>.parquet``.

    ``folder`` may also be a lake root, in which case the status and information tables are read from the lake.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @property
    def registry_path(self) -> str:
        yaml_path = f"{self.folder}/feed_systems.yaml"
        return (
            yaml_path
            if files.exists(self.spark, yaml_path)
            else self.path("feed_systems")
        )

    @property
    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.registry_path)

    @property
    def payloads(self) -> DataFrame:
        return read_payloads(self.spark, self.path("payloads"))

    @property
    def payloads_to_parse(self) -> DataFrame:
        return ensure_min_partitions(self.payloads)

    @property
    def status(self) -> DataFrame:
        return self._feed(STATUS)

    @property
    def information(self) -> DataFrame:
        return self._feed(INFORMATION)

    @property
    def legacy_status(self) -> DataFrame:
        return read_with_schema_evolution(
            self.spark, [self.path("status_legacy")], STATUS_SCHEMA
        )

    def _feed(self, table: str) -> DataFrame:
        lake = open_lake(self.spark, str(self.folder))
        if files.exists(self.spark, lake.path(table)):
            return lake.read(table).select(FEED_SCHEMAS[table].names)
        return read_table(self.spark, self.path(table), FEED_SCHEMAS[table])
