"""Integrity report history, stored as one JSON document per report: ``<root>/report=<UTC time>/*.json``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    inline,
    lit,
    max_by,
    struct,
    substring,
    to_json,
    translate,
)
from pyspark.sql.types import ArrayType

from docklake.functions.clock import timestamp_literal, to_local_timestamp
from docklake.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, table_schema
from docklake.sources import files
from docklake.sources.tables import empty_table

CHECK_SCHEMA = table_schema(
    name=STRING,
    position=INT,
    severity=STRING,
    observed=LONG,
    passed=BOOLEAN,
    detail=STRING,
)
REPORT_SCHEMA = table_schema(
    generated_at=TIMESTAMP, passed=BOOLEAN, checks=ArrayType(CHECK_SCHEMA)
)

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


class ReportStore:
    """Append-only store for integrity reports. Stored reports are immutable."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, reports_df: DataFrame) -> None:
        """Write each row as a separate JSON document."""
        utc_string = to_local_timestamp("generated_at", lit(0)).cast("string")
        compact_ts = translate(substring(utc_string, 1, 19), " -:", "T")
        documents_df = reports_df.select(
            *REPORT_SCHEMA.names,
            timestamp_literal(datetime.now(UTC)).alias("stored_at"),
            concat(compact_ts, lit("Z")).alias("report"),
        )
        writer = files.create_append_writer(documents_df).options(
            ignoreNullFields=False, **_JSON_OPTIONS
        )
        writer.partitionBy("report").json(self.root)

    def history(self) -> DataFrame:
        """Return all reports, deduplicated on ``generated_at`` by keeping the most recently stored."""
        return self._read(self._folders())

    def latest(self) -> DataFrame:
        """Return the report with the latest ``generated_at``, if any. Only the latest partition is read."""
        return self._read(self._folders()[-1:]).orderBy(desc("generated_at")).limit(1)

    def latest_json(self) -> str | None:
        """Return the latest report, if any, as a JSON string for a dashboard or an alerting hook."""
        row = self.latest().select(to_json(struct("*"), _JSON_OPTIONS)).first()
        return row[0] if row else None

    def check_history(self) -> DataFrame:
        """Return one row per report and check, flagging whether the report passed and whether it is the latest."""
        latest_generated_at = self.latest().select("generated_at").scalar()
        return self.history().select(
            "generated_at",
            inline("checks"),
            col("passed").alias("report_passed"),
            (col("generated_at") == latest_generated_at).alias("is_latest"),
        )

    def _folders(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.root)
            if name.startswith("report=")
        ]

    def _read(self, partition_dirs: list[str]) -> DataFrame:
        if not partition_dirs:
            return empty_table(self.spark, REPORT_SCHEMA)
        reader = self.spark.read.schema(
            table_schema(REPORT_SCHEMA, stored_at=TIMESTAMP)
        )
        documents_df = reader.options(
            mode="FAILFAST", pathGlobFilter="*.json", **_JSON_OPTIONS
        ).json([files.escape_glob(f"{self.root}/{name}") for name in partition_dirs])
        last_stored = max_by(struct("passed", "checks"), "stored_at").alias("report")
        return (
            documents_df.groupBy("generated_at")
            .agg(last_stored)
            .select("generated_at", "report.*")
        )
