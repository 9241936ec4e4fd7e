"""Derived tables with atomic commits, so readers never see a partial write.

Spark's overwrite mode deletes before it writes, so an interrupted job would lose the table. Instead, each
write goes to a new ``load=`` directory and is committed by a small versioned manifest that lists the
table's directories::

    <root>/load=000002-<id>/[<partition>=<value>/]*.parquet
    <root>/_manifests/000002.json

Nothing is deleted. :meth:`VersionedTable.superseded` lists the directories that a retention policy may expire.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docklake.session import configure_session
from docklake.sources import files
from docklake.sources.tables import empty_table

MAX_FOLDERS = 8

_UNPARTITIONED_KEY = ""


@dataclass
class _Manifest:
    version: int = 0
    batch_id: int | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)


def _manifest_name(version: int) -> str:
    return f"{version:06d}.json"


class VersionedTable:
    """A single-writer Parquet table, optionally partitioned by a date or integer column.

    Writes with a streaming ``batch_id`` are idempotent: a batch that is already committed is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._manifests = f"{self.root}/_manifests"
        self._known_version = 0

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        partition_dirs = self._manifest().folders
        keys = (
            partition_dirs
            if partitions is None
            else partition_dirs.keys() & map(str, partitions)
        )
        paths = [
            files.escape_glob(f"{self.root}/{name}")
            for key in sorted(keys)
            for name in partition_dirs[key]
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*paths).select(self.schema.names)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(self._manifest().folders)

    def has_batch(self, batch_id: int | None) -> bool:
        last_batch_id = self._manifest().batch_id
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows and, in the same commit, compact each partition that has reached ``MAX_FOLDERS`` directories.

        If given, ``fold`` is applied to the existing rows of those partitions and may drop or merge duplicates.
        """
        partitions_to_compact = [
            key
            for key, dirs in self._manifest().folders.items()
            if len(dirs) >= MAX_FOLDERS
        ]
        if partitions_to_compact:
            existing_df = self.read(partitions_to_compact)
            df = df.select(self.schema.names).unionByName(
                fold(existing_df) if fold else existing_df
            )
        self.replace(df, partitions=partitions_to_compact, batch_id=batch_id)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically drop ``partitions`` (by default the whole table) and add the rows of ``df``."""
        if self.has_batch(batch_id):
            return
        manifest = self._manifest()
        manifest.version += 1
        if batch_id is not None:
            manifest.batch_id = batch_id
        for key in list(manifest.folders if partitions is None else partitions):
            manifest.folders.pop(str(key), None)
        for key, partition_dir in self._write_load(df, manifest.version).items():
            manifest.folders.setdefault(key, []).append(partition_dir)
        files.write_text_atomic(
            self.spark,
            self._manifests,
            _manifest_name(manifest.version),
            json.dumps(asdict(manifest)),
        )

    def superseded(self) -> list[str]:
        """List the load directories not referenced by the latest manifest. Call only while no job is writing."""
        referenced_dirs = {
            name.split("/")[0]
            for names in self._manifest().folders.values()
            for name in names
        }
        load_dirs = [
            name
            for name in files.list_names(self.spark, self.root)
            if name.startswith("load=")
        ]
        return [
            f"{self.root}/{name}" for name in load_dirs if name not in referenced_dirs
        ]

    def _write_load(self, df: DataFrame, version: int) -> dict[str, str]:
        """Write ``df`` to a new load directory and return the relative path for each partition value."""
        load_dir = f"load={version:06d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{load_dir}"
        df = df.select(self.schema.names).to(self.schema)
        if self.partition_by is None:
            df.write.parquet(path, compression="zstd")
            return {_UNPARTITIONED_KEY: load_dir}
        rebalanced_df = df.hint("rebalance", self.partition_by)
        rebalanced_df.write.partitionBy(self.partition_by).parquet(
            path, compression="zstd"
        )
        return {
            name.split("=", 1)[1]: f"{load_dir}/{name}"
            for name in files.list_names(self.spark, path)
        }

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. The directory keeps growing, so list it once and then probe for newer versions."""
        if not self._known_version:
            names = files.list_names(self.spark, self._manifests)
            self._known_version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        version = self._known_version
        while files.exists(
            self.spark, f"{self._manifests}/{_manifest_name(version + 1)}"
        ):
            version += 1
        self._known_version = version
        if not version:
            return _Manifest()
        return _Manifest(
            **json.loads(
                files.read_text(
                    self.spark, f"{self._manifests}/{_manifest_name(version)}"
                )
            )
        )
