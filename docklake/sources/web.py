"""Fetching a table of URLs from the executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from docklake import __version__
from docklake.schemas import STRING, table_schema

# These functions travel with their tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONNECTIONS_PER_TASK = 8


def http_get(
    url: str, timeout_seconds: float = 30, user_agent: str = f"docklake/{__version__}"
) -> str:
    """The text at a URL. Publishers choose the URLs, so anything but HTTP, such as a local file, is refused."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP address: {url!r}")
    with urlopen(
        Request(url, headers={"User-Agent": user_agent}), timeout=timeout_seconds
    ) as response:
        return response.read().decode("utf-8-sig", errors="replace")


def fetch_all(requests: DataFrame, get: Callable[[str], str] = http_get) -> DataFrame:
    """Add to each row the ``body`` at its ``url``, or else the ``fetch_error``. Every action fetches anew."""

    def attempt(url: str | None) -> tuple[str | None, str | None]:
        try:
            return get(url or ""), None
        except (OSError, HTTPException, ValueError) as error:
            return None, f"{type(error).__name__}: {error}"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(CONNECTIONS_PER_TASK) as pool:
            for batch in batches:
                # Bodies are large, so they are handed on a few at a time.
                for _, few in batch.groupby(batch.index // CONNECTIONS_PER_TASK):
                    bodies, errors = zip(*pool.map(attempt, few["url"]))
                    yield few.assign(body=bodies, fetch_error=errors)

    cores = requests.sparkSession.sparkContext.defaultParallelism
    schema = table_schema(requests.schema, body=STRING, fetch_error=STRING)
    return requests.repartition(cores).mapInPandas(fetch, schema)
