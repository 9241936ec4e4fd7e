"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = [
    "feed_systems",
    "payloads",
    "station_status",
    "station_information",
    "status_legacy",
]


def run_duckdb(data_dir: Path | str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(query).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates. Floats are compared with a rounding tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col, expected_col = actual[field.name], expected[field.name].cast(
            field.type
        )
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        first_mismatch = int(np.argmin(matches))
        assert matches.all(), (
            f"{field.name} differs in {(~matches).sum()} rows, first in\n"
            f"{actual.slice(first_mismatch, 1).to_pylist()}, expected\n{expected.slice(first_mismatch, 1).to_pylist()}"
        )
