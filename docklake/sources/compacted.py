"""Read access to the compacted copies of a lake.

::

    <root>/compacted/<table>/edition=<number>/system=<key>/date=<UTC day>/*.parquet
    <root>/compacted/<table>/edition=<number>/index/*.parquet

Each edition (table version) stores only the partitions that changed since the previous one. Its index maps every
partition to the edition that contains its files.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docklake.schemas import DATE, FEED_SCHEMAS, INT, LONG, STRING, table_schema
from docklake.sources import files
from docklake.sources.editions import EditionStore
from docklake.sources.lake import Lake
from docklake.sources.tables import empty_table, read_table

INDEX_TABLE = "index"
INDEX_SCHEMA = table_schema(
    system=STRING,
    date=DATE,
    files_before=INT,
    bytes_before=LONG,
    row_count=LONG,
    files_after=INT,
    held_by=INT,
)

_COMPACTED_DIR = "compacted"


class CompactedLake(Lake):
    """A read-only lake that reads each table from its ``pinned`` edition, defaulting to the latest."""

    def __init__(
        self, spark: SparkSession, root: str, pinned: Mapping[str, int] | None = None
    ):
        super().__init__(spark, root)
        self.pinned = dict(pinned or {})

    def path(self, table: str) -> str:
        return f"{self.root}/{_COMPACTED_DIR}/{table}"

    def editions(self, table: str) -> EditionStore:
        return EditionStore(self.spark, self.path(table))

    def index(self, table: str) -> DataFrame:
        """Return each partition's source file stats at compaction time, compacted row and file counts, and edition."""
        edition = self.pinned.get(table) or self.editions(table).newest_number()
        if not edition:
            return empty_table(self.spark, INDEX_SCHEMA)
        return read_table(
            self.spark,
            files.escape_glob(f"{self.editions(table).path(edition)}/{INDEX_TABLE}"),
            INDEX_SCHEMA,
        )

    def write(self, table: str, df: DataFrame) -> None:
        raise PermissionError(
            "a compacted copy is renewed from its source, and takes no rows of its own"
        )

    def _folders(
        self,
        table: str,
        systems: Collection[str] | None,
        dates: Collection[date] | None,
    ) -> list[str]:
        partitions = self.index(table).filter(col("row_count") > 0)
        for column, values in {"system": systems, "date": dates}.items():
            partitions = (
                partitions
                if values is None
                else partitions.filter(col(column).isin(*values))
            )
        return [
            files.partition_path(
                self.editions(table).path(edition), system=system, date=day
            )
            for edition, system, day in partitions.select(
                "held_by", "system", "date"
            ).collect()
        ]


def open_lake(spark: SparkSession, root: str) -> Lake:
    """Open the lake at ``root`` for reading, detecting whether it is a source lake or a compacted copy."""
    is_compacted = set(files.list_names(spark, root)) & {
        _COMPACTED_DIR,
        *FEED_SCHEMAS,
    } == {_COMPACTED_DIR}
    return CompactedLake(spark, root) if is_compacted else Lake(spark, root)
