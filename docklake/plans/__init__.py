"""Named queries. Each runs one operator or job on a dataset directory, as ``query(spark, data_dir, ...)``.

Queries that write data take an optional ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that can be expressed in SQL have an equivalent ``<query>.sql`` alongside them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from docklake.plans import (
    estimation,
    feeds,
    geography,
    ingest,
    lake,
    preparation,
    quality,
    streams,
    usage,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in (
            feeds,
            ingest,
            lake,
            quality,
            preparation,
            usage,
            geography,
            estimation,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
