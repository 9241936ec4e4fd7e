"""Alerts for prolonged station stockouts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    lit,
    when,
)

from docklake.functions.clock import SECONDS_PER_MINUTE, add_seconds, utc_date
from docklake.operators.joins import salted_join
from docklake.operators.series import (
    build_reading_timeline,
    sessionize,
    filter_valid_stock,
)
from docklake.schemas import (
    DATE,
    INT,
    STATION_KEY,
    STATION_DAY_KEY,
    STRING,
    TIMESTAMP,
    table_schema,
)
from docklake.sources.scratch import materialize, working_folder
from docklake.sources.versioned import VersionedTable
from docklake.streaming.base import StreamJob

ALERT_AFTER_MINUTES = 120

_STATION_SCHEMA = table_schema(system_key=STRING, station_id=STRING)
_PROGRESS_SCHEMA = table_schema(_STATION_SCHEMA, done_until=TIMESTAMP)
_STOCKOUT_SCHEMA = table_schema(
    _STATION_SCHEMA, empty_since=TIMESTAMP, raised=TIMESTAMP
)
_ALERT_SCHEMA = table_schema(
    _STATION_SCHEMA,
    snapshot_ts=TIMESTAMP,
    event=STRING,
    empty_since=TIMESTAMP,
    date=DATE,
)
_LATE_RECORD_SCHEMA = table_schema(
    _PROGRESS_SCHEMA, snapshot_ts=TIMESTAMP, num_bikes_available=INT, date=DATE
)

log = logging.getLogger(__name__)


def _find_stockout_episodes(zero_stock_df: DataFrame) -> DataFrame:
    """Sessionize zero-stock readings into episodes, with the ``raised`` (alert) and ``ended`` time of each."""
    flagged_df = zero_stock_df.withColumns(
        {
            "opens": ~col("previous_bikes").eqNullSafe(0),
            "closes": ~col("next_bikes").eqNullSafe(0),
        }
    )
    alert_due_ts = add_seconds("first_ts", ALERT_AFTER_MINUTES * SECONDS_PER_MINUTE)
    episodes_df = sessionize(flagged_df, STATION_KEY).select(
        *STATION_KEY,
        col("first_ts").alias("empty_since"),
        alert_due_ts.alias("due"),
        "last_ts",
        col("next_ts").alias("ended"),
        # Only episodes that reach the alert threshold get a join key. Few fit in a day, which limits fan-out.
        when(col("last_ts") >= alert_due_ts, utc_date("first_ts")).alias("date"),
    )
    # The reading before the one that raises an alert is within the threshold, so on the start date or the next day.
    start_dates = array(
        utc_date("previous_ts"),
        utc_date(add_seconds("previous_ts", -ALERT_AFTER_MINUTES * SECONDS_PER_MINUTE)),
    )
    candidates_df = zero_stock_df.filter(col("previous_bikes") == 0).withColumn(
        "date", explode(array_distinct(start_dates))
    )
    join_conditions = [
        col(f"spell.{key}") == col(f"reading.{key}") for key in STATION_DAY_KEY
    ] + [
        col("previous_ts") < col("due"),
        col("snapshot_ts").between(col("due"), col("last_ts")),
    ]
    return (
        episodes_df.alias("spell")
        .join(candidates_df.alias("reading"), join_conditions, "left")
        .select(
            "spell.system_key",
            "spell.station_id",
            "empty_since",
            col("snapshot_ts").alias("raised"),
            "ended",
        )
    )


class StockoutAlerts(StreamJob):
    """Appends an event when a station has been empty for two hours, and another when bikes return.

    ``raised`` is emitted at the first reading at least two hours into a stockout episode, and ``cleared`` at the
    reading that ends that episode. Events cannot be retracted, so a row is skipped as late if an earlier batch had
    a reading for its station with the same or a later timestamp. Late rows are counted in the log and returned by
    :meth:`passed_over`. Clock skew at one station therefore affects no other station and is always reported.

    The state is a high-water mark per station, plus one row per open episode. Open episodes are unioned into the
    next batch as their one or two relevant readings, so each batch is an ordinary query that deduplicates early.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.progress = VersionedTable(
            spark, f"{self.folder}/station_progress", _PROGRESS_SCHEMA
        )
        self.open_spells = VersionedTable(
            spark, f"{self.folder}/open_spells", _STOCKOUT_SCHEMA
        )
        self.alerts = VersionedTable(
            spark, f"{self.folder}/alerts", _ALERT_SCHEMA, partition_by="date"
        )
        self.late_rows = VersionedTable(
            spark,
            f"{self.folder}/passed_over",
            _LATE_RECORD_SCHEMA,
            partition_by="date",
        )

    def transform(self, status_df: DataFrame) -> DataFrame:
        return filter_valid_stock(status_df).select(
            *STATION_KEY, "snapshot_ts", "num_bikes_available"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        progress_df = self.progress.read()
        if not self.open_spells.has_batch(batch_id):
            joined_df = salted_join(batch_df, progress_df, STATION_KEY, "left")
            is_late = (col("snapshot_ts") <= col("done_until")).eqNullSafe(True)
            self._record_late(joined_df.filter(is_late), batch_id)
            self._follow_spells(joined_df.filter(~is_late).drop("done_until"), batch_id)
        combined_df = progress_df.union(batch_df.select(*STATION_KEY, "snapshot_ts"))
        self.progress.replace(
            combined_df.groupBy(STATION_KEY).agg(
                F.max("done_until").alias("done_until")
            ),
            batch_id=batch_id,
        )

    def _record_late(self, late_df: DataFrame, batch_id: int) -> None:
        if count := late_df.count():
            self.late_rows.append(late_df.select("*", utc_date()), batch_id)
            log.warning(
                "%d rows came too late for alerts and are listed in %s",
                count,
                self.late_rows.root,
            )

    def _follow_spells(self, batch_df: DataFrame, batch_id: int) -> None:
        state_ts = explode(array_compact(array("empty_since", "raised"))).alias(
            "snapshot_ts"
        )
        state_readings_df = self.open_spells.read().select(
            *STATION_KEY, state_ts, lit(0).alias("num_bikes_available")
        )
        with working_folder(self.spark, "alerts") as temp_dir:
            zero_stock_df = materialize(
                build_reading_timeline(batch_df.unionByName(state_readings_df)).filter(
                    col("bikes") == 0
                ),
                temp_dir,
            )
            episodes_df = materialize(_find_stockout_episodes(zero_stock_df), temp_dir)
            events_df = (
                episodes_df.filter(col("raised").isNotNull())
                .withColumnRenamed("ended", "cleared")
                .unpivot(
                    [*STATION_KEY, "empty_since"],
                    ["raised", "cleared"],
                    "event",
                    "snapshot_ts",
                )
                .dropna()
                .join(state_readings_df, [*STATION_KEY, "snapshot_ts"], "left_anti")
            )
            # Commit the state last, so that a replayed batch starts from the same open episodes.
            self.alerts.append(events_df.select("*", utc_date()), batch_id)
            self.open_spells.replace(
                episodes_df.filter(col("ended").isNull()), batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("date")

    def passed_over(self) -> DataFrame:
        """Return all late rows, each with its station's high-water mark (``done_until``) at the time it arrived."""
        return self.late_rows.read().drop("date")
