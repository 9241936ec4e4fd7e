"""Helpers for scaling tests: a synthetic status history large enough to measure, and Spark query plan metrics."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from tests.builders import at, status_row


def history(num_stations: int = 50, num_polls: int = 48) -> list[dict]:
    """Build unique half-hourly status rows with 1 to 7 bikes and 3 available docks."""
    return [
        status_row(
            at(30 * poll), 1 + (poll + station) % 7, str(station), num_docks_available=3
        )
        for poll in range(num_polls)
        for station in range(num_stations)
    ]


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> float:
    """Return the total number of rows shuffled to compute ``df`` from materialized tables."""
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)",
        get_final_plan(df),
    )
    return sum(map(float, counts))
