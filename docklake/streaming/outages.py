"""Incremental sessionization of station outages (not renting) from reports that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from docklake.functions.clock import is_within_minutes, utc_date
from docklake.operators.periods import collect_distinct_dates
from docklake.operators.series import drop_null_station_ids
from docklake.schemas import (
    DATE,
    LONG,
    STATION_KEY,
    STATION_DAY_KEY,
    STRING,
    TIMESTAMP,
    table_schema,
)
from docklake.sources.scratch import materialize, working_folder
from docklake.sources.versioned import VersionedTable
from docklake.streaming.base import StreamJob

SESSION_GAP_MINUTES = 60

_REPORT_SCHEMA = table_schema(
    system_key=STRING, station_id=STRING, snapshot_ts=TIMESTAMP, date=DATE
)
_SESSION_SCHEMA = table_schema(
    system_key=STRING,
    station_id=STRING,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    reports=LONG,
    date=DATE,
)


def _merge_sessions(sessions_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge sessions in each group that overlap or are at most ``SESSION_GAP_MINUTES`` apart."""
    window = Window.partitionBy(*group_keys).orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = ~is_within_minutes(
        max_previous_end, "first_ts", SESSION_GAP_MINUTES
    ).eqNullSafe(True)
    return (
        sessions_df.withColumn("start", when(is_new_session, col("first_ts")))
        .withColumn("start", F.max("start").over(window))
        .groupBy(*group_keys, col("start").alias("first_ts"))
        .agg(F.max("last_ts").alias("last_ts"), F.sum("reports").alias("reports"))
    )


class ServiceOutages(StreamJob):
    """Maintains a table of per-station sessions of reports where ``is_renting`` is false, including open sessions.

    An arbitrarily late report can merge two sessions, which a watermarked session window would not allow.
    Sessions are partitioned by end date, so a batch rewrites only those ending on or after the day before
    its earliest report. Reports are also stored for deduplication.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.reports = VersionedTable(
            spark, f"{self.folder}/reports", _REPORT_SCHEMA, partition_by="date"
        )
        self.sessions = VersionedTable(
            spark, f"{self.folder}/sessions", _SESSION_SCHEMA, partition_by="date"
        )

    def transform(self, status_df: DataFrame) -> DataFrame:
        return (
            drop_null_station_ids(status_df)
            .filter(~col("is_renting"))
            .select(*STATION_KEY, "snapshot_ts", utc_date())
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = collect_distinct_dates(batch_df)
        if not dates or self.reports.has_batch(batch_id):
            return
        lookback_date = (dates[0] - timedelta(days=1)).isoformat()
        affected_partitions = [
            day for day in self.sessions.partitions() if day >= lookback_date
        ]
        with working_folder(self.spark, "outages") as scratch_dir:
            new_reports_df = materialize(
                batch_df.distinct().join(
                    self.reports.read(dates), batch_df.columns, "left_anti"
                ),
                scratch_dir,
            )
            report_ts = col("snapshot_ts")
            new_sessions_df = new_reports_df.withColumns(
                {"first_ts": report_ts, "last_ts": report_ts, "reports": lit(1)}
            )
            candidates_df = _merge_sessions(
                new_sessions_df, STATION_DAY_KEY
            ).unionByName(self.sessions.read(affected_partitions))
            merged_df = _merge_sessions(candidates_df, STATION_KEY).withColumn(
                "date", utc_date("last_ts")
            )
            # Write the reports last so that a retried batch identifies the same reports as new.
            self.sessions.replace(merged_df, affected_partitions, batch_id)
            self.reports.append(new_reports_df, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("date")
