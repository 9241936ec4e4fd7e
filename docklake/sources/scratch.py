"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docklake.session import get_checkpoint_dir, configure_session
from docklake.sources.files import ManagedDirectory, escape_glob


def create_output_dir(spark: SparkSession, purpose: str) -> str:
    """Create a persistent shared directory, for use when the caller gives no output path."""
    return ManagedDirectory(spark, get_checkpoint_dir(spark), purpose).path


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new shared temporary directory and delete it when the context exits."""
    temp_dir = ManagedDirectory(spark, get_checkpoint_dir(spark), purpose)
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def materialize(
    rows: DataFrame, within: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read the result back, so that it is computed only once.

    This truncates the lineage like ``checkpoint()``, but later scans keep column pruning and size statistics.
    The files last as long as the working directory ``within``, or by default until the application exits.
    ``options`` are passed to the Parquet writer.
    """
    spark = configure_session(rows.sparkSession)
    if within is None:
        temp_dir = ManagedDirectory(spark, get_checkpoint_dir(spark), "interim")
        temp_dir.remove_at_exit()
        within = temp_dir.path
    path = f"{within}/{uuid.uuid4().hex}"
    rows.write.options(**options or {}).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
