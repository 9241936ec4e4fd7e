"""Detect stations with more bikes than docks by joining the status and information feeds as they arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from docklake.functions.clock import utc_date
from docklake.operators.joins import salted_join
from docklake.schemas import (
    DATE,
    INT,
    STATION_KEY,
    STATION_DAY_KEY,
    STRING,
    TIMESTAMP,
    table_schema,
)
from docklake.session import run_concurrently
from docklake.sources.versioned import VersionedTable
from docklake.streaming.base import StreamJob

_STATION_DAY_SCHEMA = table_schema(system_key=STRING, station_id=STRING, date=DATE)
_STOCK_SCHEMA = table_schema(
    _STATION_DAY_SCHEMA, snapshot_ts=TIMESTAMP, num_bikes_available=INT
)
_CAPACITY_SCHEMA = table_schema(_STATION_DAY_SCHEMA, capacity=INT)
_BREACH_SCHEMA = table_schema(_STOCK_SCHEMA, capacity=INT)


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


class CapacityBreaches(StreamJob):
    """Appends, exactly once, each bike count that exceeds a capacity reported for its station on that UTC date.

    Both sides are stored in date-partitioned tables, so either may arrive arbitrarily late. A watermarked join
    would keep every raw status row in executor state, including duplicates, and drop late capacity records.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.stock = VersionedTable(
            spark, f"{self.folder}/stock", _STOCK_SCHEMA, partition_by="date"
        )
        self.capacities = VersionedTable(
            spark, f"{self.folder}/capacities", _CAPACITY_SCHEMA, partition_by="date"
        )
        self.breaches = VersionedTable(
            spark, f"{self.folder}/breaches", _BREACH_SCHEMA, partition_by="date"
        )

    def transform(self, status_df: DataFrame, information_df: DataFrame) -> DataFrame:
        stock_df = status_df.select(
            *STATION_KEY, utc_date(), "snapshot_ts", "num_bikes_available"
        ).dropna()
        capacities_df = information_df.select(
            *STATION_KEY, utc_date(), "capacity"
        ).dropna()
        return stock_df.unionByName(capacities_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        has_capacity = col("capacity").isNotNull()
        date_rows = (
            batch_df.groupBy("date")
            .agg(bool_or(has_capacity).alias("has_list"))
            .collect()
        )
        dates = [row.date for row in date_rows]
        new_stock_df = batch_df.filter(~has_capacity).select(_STOCK_SCHEMA.names)
        # Reread earlier status rows only for dates with new capacity records.
        candidates_df = new_stock_df.unionByName(
            self.stock.read([row.date for row in date_rows if row.has_list])
        )

        def update_capacities_and_breaches() -> None:
            self.capacities.append(
                batch_df.filter(has_capacity).distinct(), batch_id, _deduplicate
            )
            self.breaches.append(self._new_breaches(candidates_df, dates), batch_id)

        run_concurrently(
            self.spark,
            update_capacities_and_breaches,
            lambda: self.stock.append(new_stock_df.distinct(), batch_id, _deduplicate),
        )

    def _new_breaches(self, stock_df: DataFrame, dates: list[date]) -> DataFrame:
        return (
            salted_join(stock_df, self.capacities.read(dates), STATION_DAY_KEY)
            .filter(col("num_bikes_available") > col("capacity"))
            .distinct()
            .join(self.breaches.read(dates), _BREACH_SCHEMA.names, "left_anti")
        )

    def result(self) -> DataFrame:
        return self.breaches.read().drop("date")
