"""Readers for the input tables. Schemas are explicit, so query planning does not open any files."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from docklake import schemas
from docklake.session import configure_session, tune_session_for_scan
from docklake.sources import files

_YAML_SUFFIXES = (".yml", ".yaml")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, returning exactly the columns in ``schema``."""
    return tune_session_for_scan(
        configure_session(spark).read.schema(schema).parquet(path)
    ).select(schema.names)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive of raw feed payloads, with one row per run and feed."""
    return read_table(spark, path, schemas.PAYLOAD_SCHEMA)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_payloads`, but keep the ``date`` partition column, if any, for partition pruning."""
    return tune_session_for_scan(
        configure_session(spark).read.schema(schemas.PAYLOAD_SCHEMA).parquet(path)
    )


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the system registry from Parquet or a manually maintained YAML file.

    The YAML file contains a ``systems`` list whose entries have the registry's columns, with ``key`` in place of
    ``system_key``. Reading it requires PyYAML.
    """
    if not path.endswith(_YAML_SUFFIXES):
        return read_table(spark, path, schemas.REGISTRY_SCHEMA)
    entries = _read_yaml(spark, path)["systems"] or []
    raw_schema = "array<struct<key: string, name: string, timezone: string, discovery_url: string, enabled: string>>"
    df = (
        configure_session(spark)
        .range(1)
        .select(inline(from_json(lit(json.dumps(entries)), raw_schema)))
    )
    return df.withColumnRenamed("key", "system_key").withColumn(
        "enabled", col("enabled").cast("boolean")
    )


def read_request_settings(
    spark: SparkSession, registry_path: str
) -> dict[str, str | float]:
    """Return ``http_get`` keyword arguments from a YAML registry's ``user_agent`` and ``request_timeout_seconds``."""
    registry = (
        _read_yaml(spark, registry_path)
        if registry_path.endswith(_YAML_SUFFIXES)
        else {}
    )
    user_agent = registry.get("user_agent")
    timeout = registry.get("request_timeout_seconds")
    return ({"user_agent": user_agent} if user_agent else {}) | (
        {"timeout_seconds": float(timeout)} if timeout else {}
    )


def _read_yaml(spark: SparkSession, path: str) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "a YAML registry needs PyYAML: install docklake[yaml]"
        ) from error
    # BaseLoader loads every scalar as a string, so a key such as 007 is not parsed as a number.
    return yaml.load(files.read_text(spark, path), Loader=yaml.BaseLoader)


def read_with_schema_evolution(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files with different schema versions of one table in a single scan, resolving columns by name.

    Known schema versions may be mixed in any directory, but each unknown version needs its own path. Missing
    columns are filled with nulls, and each column takes its widest type. Known columns come first, followed by
    the rest sorted by name, so the order of ``paths`` and files does not matter.
    """
    schema = schemas.get_compatible_schema(schema)
    reader = configure_session(spark).read
    merged_df = reduce(
        lambda acc, path: acc.unionByName(
            reader.parquet(path), allowMissingColumns=True
        ),
        paths,
        empty_table(spark, schema),
    )
    extra_cols = sorted(set(merged_df.columns) - set(schema.names))
    return reader.schema(
        StructType([merged_df.schema[name] for name in schema.names + extra_cols])
    ).parquet(*paths)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema.fields
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def balance(df: DataFrame, partitions_per_core: int) -> DataFrame:
    """Like :func:`ensure_min_partitions`, but below ``partitions_per_core`` count only non-empty partitions.

    Rows are hash-partitioned by their position in the scan, since round-robin would make each task sort first.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_cores <= num_partitions < num_cores * partitions_per_core:
        num_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df
        if num_partitions >= num_cores
        else df.repartition(num_cores, monotonically_increasing_id())
    )
