"""Hourly aggregates per system that stay exact with late, early or duplicate rows."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_seconds, unix_seconds
from pyspark.sql.types import StructType

from docklake.functions.clock import SECONDS_PER_HOUR, utc_date, utc_hour
from docklake.operators.joins import with_join_hint
from docklake.sources.scratch import materialize, working_folder
from docklake.sources.versioned import VersionedTable
from docklake.streaming.base import StreamJob

_SYSTEM_HOUR = ["system_key", "hour_ts"]


class HourlyJob(StreamJob):
    """Stores narrow ``facts`` partitioned by date and recomputes ``hours`` only for the system-hours a batch affects.

    No watermark is used: it would be shared by all systems, so one bad clock could drop rows from every system.
    """

    fact_schema: StructType
    hour_schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.facts = VersionedTable(
            spark, f"{self.folder}/facts", self.fact_schema, partition_by="date"
        )
        self.hours = VersionedTable(
            spark, f"{self.folder}/hours", self.hour_schema, partition_by="date"
        )

    @abstractmethod
    def fold(self, facts_df: DataFrame) -> DataFrame:
        """Merge duplicate facts."""

    @abstractmethod
    def summarise(self, facts_df: DataFrame) -> DataFrame:
        """Aggregate facts by ``hour_ts``. The input may still contain duplicates."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(self.spark, "hourly") as scratch_dir:
            incoming_df = materialize(self.fold(batch_df), scratch_dir)
            affected_hours_df = materialize(
                incoming_df.select("system_key", utc_hour()).distinct(), scratch_dir
            )
            hour_epoch = unix_seconds("hour_ts")
            dates, min_epoch, max_epoch = affected_hours_df.agg(
                collect_set(utc_date("hour_ts")), F.min(hour_epoch), F.max(hour_epoch)
            ).first()
            if not dates:
                return
            self.facts.append(incoming_df, batch_id, self.fold)
            in_time_range = col("snapshot_ts").between(
                *(
                    timestamp_seconds(lit(bound))
                    for bound in (min_epoch, max_epoch + SECONDS_PER_HOUR)
                )
            )
            affected_hours_df = with_join_hint(affected_hours_df)
            affected_facts_df = (
                self.facts.read(dates)
                .filter(in_time_range)
                .select("*", utc_hour())
                .join(affected_hours_df, _SYSTEM_HOUR, "left_semi")
            )
            recomputed_df = self.summarise(
                affected_facts_df.drop("hour_ts")
            ).withColumn("date", utc_date("hour_ts"))
            unchanged_df = self.hours.read(dates).join(
                affected_hours_df, _SYSTEM_HOUR, "left_anti"
            )
            self.hours.replace(recomputed_df.unionByName(unchanged_df), dates, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read().drop("date")
