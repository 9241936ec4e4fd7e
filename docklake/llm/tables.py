"""Read input tables and resolve tokenizer paths for the corpus queries."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from docklake.session import configure_session
from docklake.sources import files

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_SMALL_BYTES_PER_CORE = 8 * 2**20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, repartitioning to use all cores if it has only a few small files.

    Also caps the byte size of Arrow batches sent to Python, unless the caller has already set a limit.
    """
    if configure_session(spark).conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    # Keep the file list in the JVM, since a large table has too many paths to fetch into Python.
    num_cores = spark.sparkContext.defaultParallelism
    input_files = df._jdf.inputFiles()
    file_sizes = (files.get_file_size(spark, unquote(path)) for path in input_files)
    return (
        df.repartition(num_cores)
        if len(input_files) < num_cores
        and sum(file_sizes) < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Executors do not need access."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
