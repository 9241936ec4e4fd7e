"""DataFrame transformations shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from docklake.operators.joins import lookup_side
from docklake.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query. Intended for materialized results."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_expr)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with arbitrary column names, including ones that Parquet does not support."""
    return materialize(df.toDF(*(f"c{i}" for i in range(len(df.columns))))).toDF(
        *df.columns
    )


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Return the composite key (``doc``, ``version``), which distinguishes documents with duplicate or null ids."""
    return [col(id_column).alias("doc"), xxhash64(text_column).alias("version")]


def join_on_document_key(
    docs: DataFrame, right_df: DataFrame, id_column: str, text_column: str, how: str
) -> DataFrame:
    """Join documents to ``right_df``, which must be keyed by :func:`document_key`."""
    doc_col = unique_column_name(docs, "doc")
    version_col = unique_column_name(docs, "version")
    condition = col(id_column).eqNullSafe(col(doc_col)) & (
        xxhash64(text_column) == col(version_col)
    )
    return docs.join(
        right_df.withColumnsRenamed({"doc": doc_col, "version": version_col}),
        condition,
        how,
    ).drop(doc_col, version_col)


def sample_per_label(examples: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct ``example`` values per ``label``, deterministically by hash.

    Adds ``rank``, the 1-based position in the label's sample, and ``label_rows``, the label's row count in the full
    input. Rows with a null label or example are dropped. Large labels are downsampled before the shuffle.
    """
    labelled = examples.filter(col("label").isNotNull())
    label_counts = lookup_side(
        labelled.groupBy("label").agg(count("*").alias("label_rows"))
    )
    hash_fraction = shiftrightunsigned(xxhash64("example"), 11) / 2**53
    return (
        labelled.join(label_counts, "label")
        .filter(
            col("example").isNotNull()
            & (hash_fraction * col("label_rows") < 2 * limit + 30)
        )
        .distinct()
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("label").orderBy(hash_fraction)),
        )
        .filter(col("rank") <= limit)
    )


def add_row_numbers(
    df: DataFrame, name: str, order_by: Sequence[str], within: str | None = None
) -> DataFrame:
    """Add a 0-based row number column ``name``, ordered by ``order_by`` and restarting for each ``within`` value.

    Unlike a window function, this does not force a group into a single task. Rows are range-partitioned, sorted and
    materialized, then joined to a lookup table of per-partition offsets. Ties are also split across partitions.
    The sort scans ``df`` twice, so materialize it first if it is expensive. ``within`` values must not be null.
    """
    source_col, row_id_col, offset_col = (
        unique_column_name(df, base_name)
        for base_name in ("from_split", "place", "range_start")
    )
    group_cols = [within] if within else []
    sorted_df = (
        df.withColumn(source_col, spark_partition_id())
        .orderBy(*group_cols, *order_by, source_col)
        .drop(source_col)
    )
    indexed_df = stored(sorted_df.withColumn(row_id_col, monotonically_increasing_id()))

    group_key = col(within) if within else lit(True)
    partition_id = shiftright(row_id_col, _ROW_BITS)
    partition_stats = indexed_df.groupBy(
        group_key.alias("group"), partition_id.alias("part")
    ).agg(count("*").alias("rows"), F.min(row_id_col).alias("first"))
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("group").orderBy("part")
    ) - col("rows")
    offsets = partition_stats.select(
        struct("group", "part", (preceding_rows - col("first")).alias("shift")).alias(
            offset_col
        )
    )
    condition = (group_key == col(offset_col)["group"]) & (
        partition_id == col(offset_col)["part"]
    )
    numbered_df = indexed_df.join(lookup_side(offsets), condition).withColumn(
        name, col(row_id_col) + col(offset_col)["shift"]
    )
    return numbered_df.drop(row_id_col, offset_col)
