"""The append-only Parquet lake.

::

    <root>/station_status/system=<key>/date=<UTC day>/*.parquet
    <root>/station_information/system=<key>/date=<UTC day>/*.parquet
    <root>/ingest_runs/date=<UTC day>/*.parquet
    <root>/quarantine/date=<UTC day>/*.parquet

Data files are never modified or deleted. A lake supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from docklake import schemas
from docklake.functions.clock import SECONDS_PER_DAY, periods_since_epoch, utc_date
from docklake.session import configure_session, run_concurrently, tune_session_for_scan
from docklake.sources import files
from docklake.sources.tables import empty_table

RUN_LOG = "ingest_runs"
QUARANTINE = "quarantine"

_SYSTEM_DATE_PARTITION_SCHEMA = schemas.table_schema(
    system=schemas.STRING, date=schemas.DATE
)
_DATE_PARTITION_SCHEMA = schemas.table_schema(date=schemas.DATE)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Table name -> (data schema, partition schema).
_TABLE_LAYOUTS = {
    schemas.STATUS: (schemas.STATUS_SCHEMA, _SYSTEM_DATE_PARTITION_SCHEMA),
    schemas.INFORMATION: (schemas.INFORMATION_SCHEMA, _SYSTEM_DATE_PARTITION_SCHEMA),
    RUN_LOG: (schemas.RUN_LOG_SCHEMA, _DATE_PARTITION_SCHEMA),
    QUARANTINE: (schemas.QUARANTINE_SCHEMA, _DATE_PARTITION_SCHEMA),
}


def with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({"system": col("system_key"), "date": utc_date()})


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Append ``df`` without enforcing a schema, writing exactly one zstd file per task and partition."""
    writer = files.create_append_writer(df).options(
        **files.get_no_checksum_options(df.sparkSession, path)
    )
    writer.option("maxRecordsPerFile", 0).partitionBy(*partition_cols).parquet(
        path, compression="zstd"
    )


class Lake:
    """Reads and appends to the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(
        self,
        table: str,
        systems: Collection[str] | None = None,
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Read a table with its current schema and partition columns. A missing table reads as empty.

        ``systems`` and ``dates`` prune partitions, so others are neither opened nor listed. Files without a
        ``.parquet`` suffix, such as those left by a killed writer, are ignored. Counts in older files that
        overflow the current type read as null; use :meth:`read_all_layouts` to get the original values.
        """
        df = self.read_all_layouts(table, systems, dates)
        cast_cols = [
            col(field.name).try_cast(field.dataType)
            for field in _TABLE_LAYOUTS[table][0]
        ]
        return df.select(*cast_cols, *_TABLE_LAYOUTS[table][1].names)

    def read_all_layouts(
        self,
        table: str,
        systems: Collection[str] | None = None,
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but include legacy columns and use each column's widest type across schema versions.

        Columns are resolved by name, so old and new files may share a directory in any order.
        """
        df = self._scan(table, self._folders(table, systems, dates))
        return (
            df
            if systems is None or "system" in df.columns
            else df.filter(col("system_key").isin(*systems))
        )

    def read_partitions(
        self, table: str, partitions: Collection[tuple[str, date]]
    ) -> DataFrame:
        """Like :meth:`read_all_layouts`, but read only the given (system, date) partitions, which must exist."""
        root = self.path(table)
        return self._scan(
            table,
            [
                files.partition_path(root, system=system, date=day)
                for system, day in partitions
            ],
        )

    def list_files(self, table: str) -> DataFrame:
        """Return the ``length`` and partition of each data file in a table, without opening the files."""
        partition_dirs = (
            self._folders(table, None, None)
            if files.list_names(self.spark, self.path(table))
            else []
        )
        return self._scan(table, partition_dirs, "binaryFile").drop("content")

    def _folders(
        self,
        table: str,
        systems: Collection[str] | None,
        dates: Collection[date] | None,
    ) -> list[str]:
        filters = {"system": systems, "date": dates}
        partition_filters = {
            column: filters[column] for column in _TABLE_LAYOUTS[table][1].names
        }
        return files.list_partition_dirs(
            self.spark, self.path(table), partition_filters
        )

    def _scan(
        self, table: str, partition_dirs: list[str], file_format: str = "parquet"
    ) -> DataFrame:
        data_schema, partition_schema = _TABLE_LAYOUTS[table]
        file_schema = (
            schemas.get_compatible_schema(data_schema)
            if file_format == "parquet"
            else StructType.fromDDL(_BINARY_FILE_SCHEMA)
        )
        schema = schemas.table_schema(file_schema, partition_schema)
        if not partition_dirs:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            basePath=self.path(table), pathGlobFilter="*.parquet"
        )
        reader = reader.option("parquet.page.verify-checksum.enabled", True)
        df = tune_session_for_scan(
            reader.load(
                [files.escape_glob(path) for path in partition_dirs], file_format
            )
        )
        # Spark uses the same partition directory for empty and null keys. Keys are never null, so restore "".
        system = coalesce("system", lit("")).alias("system")
        return df.select(
            [system if name == "system" else name for name in schema.names]
        )

    def read_feeds(self) -> dict[str, DataFrame]:
        """Return the status and information tables, keyed by name. Later appends are not visible in them."""
        feed_dfs = run_concurrently(
            self.spark, *[partial(self.read, table) for table in schemas.FEED_SCHEMAS]
        )
        return dict(zip(schemas.FEED_SCHEMAS, feed_dfs))

    def append_feeds(self, status_df: DataFrame, information_df: DataFrame) -> None:
        """Append to both feed tables, for example to backfill history collected elsewhere."""
        run_concurrently(
            self.spark,
            partial(self.append, schemas.STATUS, status_df),
            partial(self.append, schemas.INFORMATION, information_df),
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows as is, writing one new file per partition, or several for a large partition."""
        self.write(table, self.gather(table, df))

    def gather(self, table: str, df: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance to colocate each partition's rows. Spark splits large partitions.

        Each task creates its own copy of a system's directory, so a system's dates are grouped into tasks by week.
        """
        df = with_partition_columns(df)
        if "system" not in _TABLE_LAYOUTS[table][1].names:
            return df.hint("rebalance", "date")
        with_week_df = df.withColumn(
            "_week", periods_since_epoch("snapshot_ts", 7 * SECONDS_PER_DAY)
        )
        return with_week_df.hint("rebalance", "system", "_week").drop("_week")

    def write(self, table: str, df: DataFrame) -> None:
        """Append rows that already have partition columns, writing exactly one file per task and partition."""
        schema, partition_schema = _TABLE_LAYOUTS[table]
        write_partitions(
            df.to(schemas.table_schema(schema, partition_schema)),
            self.path(table),
            partition_schema.names,
        )

    def register_views(self) -> None:
        """Expose ``raw_station_status`` and ``raw_station_information``, with the columns of all layouts.

        Call again to see later appends.
        """
        feed_dfs = run_concurrently(
            self.spark,
            *[partial(self.read_all_layouts, table) for table in schemas.FEED_SCHEMAS],
        )
        for table, df in zip(schemas.FEED_SCHEMAS, feed_dfs):
            df.createOrReplaceTempView(f"raw_{table}")

    def sql(self, query: str, **parameters) -> DataFrame:
        """Refresh the views and run a Spark SQL query. Use ``:name`` for named parameters."""
        self.register_views()
        return self.spark.sql(query, args=parameters)
