"""Integrity metrics per system, updated incrementally without rescanning the full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    floor,
    lit,
    pmod,
    when,
)

from docklake.functions.clock import SECONDS_PER_DAY, MIN_EPOCH_MILLIS
from docklake.operators.joins import salted_join
from docklake.schemas import (
    BOOLEAN,
    INT,
    LONG,
    STATUS_GRAIN,
    STRING,
    TIMESTAMP,
    table_schema,
)
from docklake.sources.scratch import materialize, working_folder
from docklake.sources.versioned import VersionedTable
from docklake.streaming.base import StreamJob

_KEY_SCHEMA = table_schema(
    system_key=STRING,
    station_id=STRING,
    feed_last_updated=LONG,
    seen=LONG,
    stamp_day=INT,
)
_METRICS_SCHEMA = table_schema(
    system_key=STRING,
    row_count=LONG,
    null_ids=LONG,
    repeated_keys=LONG,
    last_ts=TIMESTAMP,
    passed=BOOLEAN,
)
# Day numbers wrap at this limit so that invalid timestamps cannot create an unbounded number of partitions.
_NUM_DAY_PARTITIONS = 4096


def _stamp_day_partition() -> Column:
    """Return the day partition, which depends only on the key and is shared by all systems' current feed updates."""
    feed_timestamp = coalesce("feed_last_updated", lit(0))
    epoch_seconds = when(
        feed_timestamp >= MIN_EPOCH_MILLIS, feed_timestamp / 1000
    ).otherwise(feed_timestamp)
    return (
        pmod(floor(epoch_seconds / SECONDS_PER_DAY), lit(_NUM_DAY_PARTITIONS))
        .cast("int")
        .alias("stamp_day")
    )


def _merge_key_counts(keys: DataFrame) -> DataFrame:
    return keys.groupBy(*STATUS_GRAIN, "stamp_day").agg(F.sum("seen").alias("seen"))


class IntegrityMonitor(StreamJob):
    """Publishes row, null id and duplicate key counts and the latest snapshot time per system after each batch.

    A duplicate can arrive arbitrarily late, so seen keys are stored in a table partitioned by feed timestamp day.
    Each batch looks up only its own feed updates there and adds its deltas to the published metrics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.keys = VersionedTable(
            spark, f"{self.folder}/keys", _KEY_SCHEMA, partition_by="stamp_day"
        )
        self.figures = VersionedTable(spark, f"{self.folder}/figures", _METRICS_SCHEMA)

    def transform(self, status_df: DataFrame) -> DataFrame:
        return status_df.select(*STATUS_GRAIN, "snapshot_ts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.keys.has_batch(batch_id):
            return
        with working_folder(self.spark, "monitor") as scratch_dir:
            key_counts_df = materialize(self._tally(batch_df, scratch_dir), scratch_dir)
            # Write the keys last so that a retried batch is not compared against its own keys.
            self.figures.replace(
                self._updated_figures(key_counts_df), batch_id=batch_id
            )
            # Skip keys already stored as duplicates: they cannot change the duplicate count again.
            key_updates_df = key_counts_df.filter(col("seen") <= 1).withColumn(
                "seen", col("arrived")
            )
            self.keys.append(
                key_updates_df.select("*", _stamp_day_partition()),
                batch_id,
                _merge_key_counts,
            )

    def _tally(self, batch_df: DataFrame, scratch_dir: str) -> DataFrame:
        """For each key in the batch, count its rows in this batch (``arrived``) and in earlier ones (``seen``)."""
        join_keys = ["system_key", "feed_last_updated"]
        feed_updates_df = materialize(
            batch_df.select(join_keys).distinct(), scratch_dir
        )
        stored_keys_df = self.keys.read(
            feed_updates_df.agg(collect_set(_stamp_day_partition())).first()[0]
        )
        matched_keys_df = salted_join(
            stored_keys_df, feed_updates_df, join_keys, "left_semi", nulls_equal=True
        )
        return (
            batch_df.unionByName(matched_keys_df, allowMissingColumns=True)
            .groupBy(STATUS_GRAIN)
            .agg(
                count_if(col("seen").isNull()).alias("arrived"),
                coalesce(F.sum("seen"), lit(0)).alias("seen"),
                F.max("snapshot_ts").alias("last_ts"),
            )
            .filter(col("arrived") > 0)
        )

    def _updated_figures(self, key_counts_df: DataFrame) -> DataFrame:
        batch_count = col("arrived")
        prior_count = col("seen")
        deltas = {
            "row_count": batch_count,
            "null_ids": when(col("station_id").isNull(), batch_count).otherwise(0),
            "repeated_keys": (
                (prior_count <= 1) & (prior_count + batch_count > 1)
            ).cast("long"),
        }
        return (
            key_counts_df.withColumns(deltas)
            .select("system_key", *deltas, "last_ts")
            .unionByName(self.figures.read().drop("passed"))
            .groupBy("system_key")
            .agg(
                *[F.sum(name).alias(name) for name in deltas],
                F.max("last_ts").alias("last_ts"),
            )
            .withColumn("passed", (col("null_ids") == 0) & (col("repeated_keys") == 0))
        )

    def result(self) -> DataFrame:
        return self.figures.read()
