"""File utilities for operations the DataFrame API does not cover. Works on any Hadoop file system."""

from __future__ import annotations

import re
import secrets
import uuid
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import compress

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Characters that Spark escapes in partition directory names, and its placeholder for empty or null values.
_UNSAFE_PATH_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_CONCURRENT_PROBES = 8


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that is safe to use after a previous writer was killed.

    Spark stages files in a hidden directory named after the attempt ID and commits them once all tasks succeed.
    With the default attempt ID, it would also commit any task output left there by the killed writer.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def get_no_checksum_options(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return writer options that disable ``.crc`` sidecar files if ``folder`` is on the local file system.

    Without its native library, Hadoop spawns a process for each local file it creates, which takes longer than
    writing a small partition. Parquet pages already have their own checksums.
    """
    if _resolve_hadoop_path(spark, folder)[0].getUri().getScheme() != "file":
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def partition_path(root: str, **values: object) -> str:
    """Return the directory that Spark uses for the given partition values."""
    escaped = (
        _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
        for value in values.values()
    )
    return "/".join(
        [
            root,
            *(
                f"{column}={value or _HIVE_DEFAULT_PARTITION}"
                for column, value in zip(values, escaped)
            ),
        ]
    )


def list_partition_dirs(
    spark: SparkSession, root: str, wanted: Mapping[str, Collection | None]
) -> list[str]:
    """List existing partition directories matching the ``wanted`` values per column. ``None`` matches any value.

    Explicit values are looked up by path, so the cost does not depend on the number of other partitions.
    """
    if not exists(spark, root):
        return []
    filters, paths = dict(wanted), [root]
    while filters and list(filters.values())[-1] is None:
        filters.popitem()
    fs = _resolve_hadoop_path(spark, root)[0]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for column, values in filters.items():
        if values is None:
            paths = [
                f"{base}/{name}"
                for base in paths
                for name in list_names(spark, base)
                if name.startswith(column)
            ]
        else:
            paths = [
                partition_path(base, **{column: value})
                for base in paths
                for value in set(values)
            ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_PROBES) as pool:
        return list(
            compress(
                paths, pool.map(lambda folder: fs.exists(path_class(folder)), paths)
            )
        )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries directly in ``folder``, or an empty list if it is missing."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_paths_with_prefix(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted paths directly in ``folder`` whose names start with ``prefix``, including hidden ones."""
    fs, pattern = _resolve_hadoop_path(spark, escape_glob(f"{folder}/{prefix}") + "*")
    return sorted(
        f"{folder}/{status.getPath().getName()}"
        for status in fs.globStatus(pattern) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, file: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, file)
    return fs.getFileStatus(hadoop_path).getLen()


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a staged file or directory to its final path. An existing target is never overwritten."""
    fs, source = _resolve_hadoop_path(spark, draft)
    _, destination = _resolve_hadoop_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(f"{target} already exists; is another job writing there?")
    if not fs.rename(source, destination):
        raise OSError(f"could not rename {draft} to {target}")


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, f"{folder}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedDirectory:
    """A uniquely named directory created and owned by this object. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
        self._fs, self._resolved = _resolve_hadoop_path(spark, self.path)
        self._fs.mkdirs(self._resolved)

    def remove(self) -> None:
        self._fs.delete(self._resolved, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._resolved)
