"""Builders for small test tables. All systems, stations, addresses and documents are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docklake import schemas
from docklake.schemas import DISCOVERY, INFORMATION, STATUS

# A Monday.
START = datetime(2026, 3, 2, tzinfo=UTC)
METRES_PER_DEGREE = 111_194.92664455873
ABSENT = object()


def at(minutes: float = 0, **more: float) -> datetime:
    return START + timedelta(minutes=minutes, **more)


def arrow(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows), schema)


def write_parquet_file(folder: Path, schema: StructType, rows: Iterable[dict]) -> str:
    """Write a new Parquet file to ``folder`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow(schema, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )
    return str(folder)


def values(df: DataFrame, *columns: str, order: str | None = None) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column. Timestamps are in UTC."""
    records = (
        df.orderBy(*([order] if order else columns))
        .select(*columns)
        .toArrow()
        .to_pylist()
    )
    return [
        tuple(record.values()) if len(columns) > 1 else record[columns[0]]
        for record in records
    ]


def status_row(
    ts: datetime,
    bikes: int | None = None,
    station: str | None = "a",
    system: str = "town",
    **more,
) -> dict:
    row = {
        "system_key": system,
        "station_id": station,
        "snapshot_ts": ts,
        "num_bikes_available": bikes,
    }
    return {"feed_last_updated": int(ts.timestamp()), **row, **more}


def info_row(
    station: str | None, ts: datetime = START, system: str = "town", **more
) -> dict:
    return {"system_key": system, "snapshot_ts": ts, "station_id": station, **more}


def north(metres: float) -> dict:
    """Return the coordinates ``metres`` north of a fixed reference point."""
    return {"lat": 10 + metres / METRES_PER_DEGREE, "lon": 20.0}


def status_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, schemas.STATUS_SCHEMA, rows)


def info_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, schemas.INFORMATION_SCHEMA, rows)


def payload_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, schemas.PAYLOAD_SCHEMA, rows)


def registry_table(spark: SparkSession, **timezones: str | None) -> DataFrame:
    return table(
        spark,
        schemas.REGISTRY_SCHEMA,
        [{"system_key": key, "timezone": tz} for key, tz in timezones.items()],
    )


def payload(
    feed: str, body: str | None, ts: datetime = START, system: str = "town", **more
) -> dict:
    return {
        "system_key": system,
        "snapshot_ts": ts,
        "feed_name": feed,
        "body": body,
        "landed_ts": ts,
        **more,
    }


def payloads_from_bodies(
    spark: SparkSession, feed: str, bodies: Iterable[str | None]
) -> DataFrame:
    """Build one ``feed`` payload per body, at one-minute intervals."""
    return payload_table(
        spark, [payload(feed, body, at(minute)) for minute, body in enumerate(bodies)]
    )


def station_body(*stations: dict | str, tick: int | None = None) -> str:
    """Build a station feed document. Stations passed as strings are inserted as raw JSON."""
    entries = ",".join(
        entry if isinstance(entry, str) else json.dumps(entry) for entry in stations
    )
    return f'{{"last_updated":{json.dumps(tick)},"data":{{"stations":[{entries}]}}}}'


def discovery_body(*names: str) -> str:
    return json.dumps(
        {
            "data": {
                "feeds": [
                    {"name": name, "url": f"https://feeds.example/{name}"}
                    for name in names
                ]
            }
        }
    )


def run(
    ts: datetime, tick: int | None = None, system: str = "town", **overrides
) -> list[dict]:
    """Build payload rows for a valid one-station run. Override a feed's body by name, or omit it with ``ABSENT``."""
    bodies_by_feed = {
        DISCOVERY: discovery_body(STATUS, INFORMATION),
        STATUS: station_body({"station_id": "a", "num_bikes_available": 1}, tick=tick),
        INFORMATION: station_body({"station_id": "a", "capacity": 10}),
        **overrides,
    }
    return [
        payload(feed, body, ts, system)
        for feed, body in bodies_by_feed.items()
        if body is not ABSENT
    ]


def read_data_files(root: Path | str) -> dict[Path, bytes]:
    """Return the contents of every non-hidden file under ``root``, keyed by path."""
    all_files = (path for path in Path(root).rglob("*") if path.is_file())
    data_files = (
        path
        for path in all_files
        if not any(part[0] in "._" for part in path.relative_to(root).parts)
    )
    return {path: path.read_bytes() for path in data_files}
