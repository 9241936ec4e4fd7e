"""Generate a small random dataset that is far dirtier than real feeds, with many values exactly on rule boundaries.

All data is synthetic, including the deliberately corrupted documents.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from docklake import schemas
from docklake.schemas import (
    COUNT_COLUMNS,
    DISCOVERY,
    FLAG_COLUMNS,
    INFORMATION,
    INT,
    LONG,
    STATUS,
    table_schema,
)
from tests.builders import METRES_PER_DEGREE, arrow

START = datetime(2026, 10, 30, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

# (system key, time zone, enabled, centre of its stations). The last system is not registered.
SYSTEMS = [
    ("velmora", "America/New_York", True, (40.0, -0.001)),
    ("oskerby", "Asia/Kathmandu", False, (40.001, 0.0)),
    ("007", "America/St_Johns", None, (-17.0, 180.0)),
    ("7", "+02:00", True, (89.999, 0.0)),
    ("a b/c=d%20{e,f}*", "PST", True, (0.0, 0.0)),
    ("stray", None, None, (-33.0, -70.0)),
]
STATION_IDS = [None, "", "1", "01", "a", "A", " a", "é", "\uffff", "🚲"]
STATION_TYPES = [None, "", " ", "Dock", "dock\u00a0", "E\t Dock", "e dock", "É"]

LEGACY_SCHEMA = table_schema(
    station_id=schemas.STRING,
    last_reported=LONG,
    system_key=schemas.STRING,
    snapshot_ts=schemas.TIMESTAMP,
    feed_last_updated=LONG,
    num_docks_available=LONG,
    num_bikes_available=LONG,
    is_renting=schemas.BOOLEAN,
    ttl=INT,
)
TABLE_SCHEMAS = {
    "feed_systems": schemas.REGISTRY_SCHEMA,
    "payloads": schemas.PAYLOAD_SCHEMA,
    "payload_repairs": schemas.REPAIR_SCHEMA,
    "status_legacy": LEGACY_SCHEMA,
    **schemas.FEED_SCHEMAS,
}

EDGE_CASE_JSON_VALUES = [
    *'null true false 0 -0.5 2.9 1e1 4.0 [] {} [1,"x"] {"k":null}'.split(),
    *'"" "y" "3.7" "+4" "-2" "007" "\\u00a0Yes\\n" "\\t5\\u2003" "TRUE" "2026-11-02T12:00:00Z"'.split(),
    *"2147483647 -2147483648 9223372036854775808".split(),
]
MALFORMED_BODIES = [
    *[
        None,
        "",
        "<html>",
        "null",
        "[{}]",
        '{"data":',
        '{"data":{}} x',
        "{}{}",
        '{"a":NaN}',
        '{"a":1,}',
        "{'a':1}",
    ],
    *[
        "{}",
        " {}\n",
        '{"data":null}',
        '{"data":[]}',
        '{"data":{}}',
        '{"data":{"stations":null}}',
        '{"Data":7}',
    ],
]


def generate_poll_times(
    rng: random.Random, start: datetime, end: datetime
) -> Iterator[datetime]:
    while start < end:
        yield start + rng.choice([0, 0, 0, 1, -1, 59_999_999]) * MICROSECOND
        start += timedelta(
            minutes=rng.choices(
                [5, 30, 60, 75, 120, 180, 1440, 3000], [3, 60, 9, 2, 9, 2, 1, 0.3]
            )[0]
        )


def status_rows(
    rng: random.Random, start: datetime = START, days: float = 3.5
) -> list[dict]:
    rows = []
    for system, *_ in SYSTEMS:
        previous_readings = {}
        for ts in generate_poll_times(rng, start, start + timedelta(days=days)):
            epoch_sec = int(ts.timestamp())
            feed_timestamps = [epoch_sec - 30] * 6 + [
                epoch_sec + 5,
                epoch_sec // 7200 * 7200,
                epoch_sec * 1000,
                None,
                0,
                -5,
                2**63 - 1,
            ]
            feed_ts = rng.choice(feed_timestamps)
            for station in rng.choices(STATION_IDS, k=rng.choice([1, 12, 20])):
                counts = [0] * 9 + [
                    1,
                    2,
                    3,
                    5,
                    8,
                    10,
                    11,
                    20,
                    254,
                    255,
                    -1,
                    None,
                    2**31 - 1,
                ]
                new_reading = {
                    **{name: rng.choice(counts) for name in COUNT_COLUMNS},
                    **{
                        name: rng.choice([True, True, True, False, None])
                        for name in FLAG_COLUMNS
                    },
                    "last_reported": rng.choice(
                        [
                            epoch_sec - rng.randrange(600),
                            epoch_sec + 9,
                            None,
                            0,
                            epoch_sec * 1000,
                        ]
                    ),
                }
                reading = previous_readings[station] = rng.choice(
                    [new_reading, previous_readings.get(station, new_reading)]
                )
                key = {"system_key": system, "snapshot_ts": ts, "station_id": station}
                rows.append(
                    {
                        **key,
                        "feed_last_updated": rng.choice(
                            [feed_ts] * 40 + feed_timestamps
                        ),
                        **reading,
                    }
                )
    return rng.sample(rows, len(rows))


def generate_nearby_position(
    rng: random.Random, centre: tuple[float, float], max_offset_metres: float
) -> dict:
    lat, lon = (
        degrees + rng.uniform(-max_offset_metres, max_offset_metres) / METRES_PER_DEGREE
        for degrees in centre
    )
    if lat > 90:
        lat, lon = 180 - lat, rng.uniform(-180, 180)
    return {"lat": lat, "lon": (lon + 180) % 360 - 180}


def generate_information_rows(rng: random.Random) -> list[dict]:
    rows = []
    for system, _, _, centre in SYSTEMS:
        valid_positions = [
            generate_nearby_position(rng, centre, metres)
            for metres in (20, 20, 300, 600, 900, 1500)
        ]
        invalid_positions = [
            {"lat": lat, "lon": lon}
            for lat, lon in [(0.0, 0.0), (None, 1.0), (91.0, 0.0), (float("nan"), 1.0)]
        ]
        snapshot_times = sorted(
            START + timedelta(hours=hours)
            for hours in rng.sample(range(-96, 96, 12), 10)
        )
        for station in [*STATION_IDS, *"uvwxyz"]:
            start_index = rng.choice([0, rng.randrange(10)])
            attributes = None
            for ts in snapshot_times[
                start_index : start_index + rng.choice([2, 4, 10, 10])
            ]:
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                    if attributes is None or rng.random() < 0.25:
                        attributes = {
                            "name": rng.choice([None, "Quay", "quay"]),
                            **rng.choice(valid_positions * 3 + invalid_positions),
                            "capacity": rng.choice([None, 0, 3, 10, 25]),
                            "region_id": rng.choice([None, "1", "north"]),
                            "station_type": rng.choice(STATION_TYPES),
                        }
                    rows.append(
                        {
                            "system_key": system,
                            "snapshot_ts": ts,
                            "station_id": station,
                            **attributes,
                        }
                    )
    return rng.sample(rows, len(rows))


def build_json_object(members: list[tuple[str, str]]) -> str:
    return "{" + ",".join(f"{json.dumps(key)}:{value}" for key, value in members) + "}"


def generate_station_document(rng: random.Random, feed: str, last_updated: int) -> str:
    def fuzz_value(default: object, edge_case_rate: float = 0.2) -> str:
        return (
            rng.choice(EDGE_CASE_JSON_VALUES)
            if rng.random() < edge_case_rate
            else json.dumps(default)
        )

    def generate_station() -> str:
        members = [
            ("station_id", fuzz_value(rng.choice([*STATION_IDS, 1]))),
            ("Station.ID", fuzz_value(1, 1)),
        ]
        if feed == STATUS:
            type_ids = rng.choices(
                ["pedal", "Electric_Scooter", "city_EBIKE", "e-bike"],
                k=rng.randrange(4),
            )
            vehicle_types = [
                build_json_object(
                    [("vehicle_type_id", fuzz_value(type_id)), ("count", fuzz_value(2))]
                )
                for type_id in type_ids
            ]
            members += [
                (name, fuzz_value(rng.choices([3, 4, 2**31], [200, 20, 1])[0]))
                for name in COUNT_COLUMNS
            ]
            members += [
                (name, fuzz_value(True))
                for name in [*FLAG_COLUMNS, "last_reported", "region_id"]
            ]
            members += [
                (
                    "vehicle_types_available",
                    fuzz_value(json.loads(f"[{','.join(vehicle_types)}]")),
                )
            ]
        else:
            members += [
                ("capacity", fuzz_value(rng.choices([9, -(2**31) - 1], [50, 1])[0])),
                ("region_id", fuzz_value(4)),
            ]
            members += [
                (name, fuzz_value("Quai é\n", 0.02))
                for name in ["name", "station_type"]
            ]
            members += [
                (name, fuzz_value(rng.uniform(-90, 90), 0.02))
                for name in ["lat", "lon"]
            ]
        return (
            build_json_object(rng.choices(members, k=len(members)))
            if rng.random() > 0.02
            else fuzz_value(None)
        )

    entries = [generate_station() for _ in range(rng.choice([0, 1, 3]))]
    data = build_json_object([("stations", f"[{','.join(entries + entries[:1])}]")])
    members = [
        ("data", "1"),
        ("last_updated", fuzz_value(last_updated)),
        ("ttl", fuzz_value(60)),
        ("data", data),
    ]
    return build_json_object(members[rng.randrange(2) :])


def generate_discovery_document(rng: random.Random) -> str:
    def generate_feed_list() -> str:
        url = rng.choice(
            [f'"https://feeds.example/{rng.random()}"'] * 9 + ["null", "5"]
        )
        entries = [
            build_json_object([("name", json.dumps(name)), ("url", url)])
            for name in [STATUS, INFORMATION] * 4
        ]
        entries += [
            '{"name":"station_status"}',
            '{"name":null,"url":"u"}',
            '{"name":"Zone","url":null}',
            "3",
        ]
        return f"[{','.join(rng.sample(entries, rng.choice([0, 2, *[7] * 14])))}]"

    def generate_language_entry() -> str:
        return rng.choices(
            [
                build_json_object([("feeds", generate_feed_list())]),
                "{}",
                '{"feeds":null}',
                "[]",
            ],
            [20, 1, 1, 1],
        )[0]

    keys = rng.choices(
        ["feeds", "en", "en-US", "EN", "fr", "de", "fr", "de"], k=rng.choice([1, 2, 3])
    )
    members = [
        (
            key,
            (
                generate_feed_list()
                if key == "feeds" and rng.random() < 0.8
                else generate_language_entry()
            ),
        )
        for key in keys
    ]
    return build_json_object([("data", build_json_object(members))])


def generate_payload_rows(rng: random.Random) -> list[dict]:
    rows = []
    for system, *_ in SYSTEMS:
        for ts in generate_poll_times(
            rng, START + timedelta(days=3.52), START + timedelta(days=5)
        ):
            max_delay = timedelta(hours=rng.choice([0, 0, 0, 20]))
            for feed in (DISCOVERY, STATUS, INFORMATION):
                last_updated = int(ts.timestamp()) // 7200 * 7200 - rng.choice(
                    [0, 7200]
                )
                body = (
                    generate_discovery_document(rng)
                    if feed == DISCOVERY
                    else generate_station_document(rng, feed, last_updated)
                )
                row = {
                    "system_key": system,
                    "snapshot_ts": ts,
                    "feed_name": feed,
                    "body": (
                        body if rng.random() > 0.12 else rng.choice(MALFORMED_BODIES)
                    ),
                    "fetch_error": rng.choices([None, "timed out", ""], [40, 1, 1])[0],
                    "landed_ts": ts + rng.random() * max_delay,
                }
                rows += [row] * rng.choices([0, 1, 3], [1, 20, 2])[0]
    return rng.sample(rows, len(rows))


def write_dataset(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every table to ``output_dir`` as Parquet, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow(schema, rows_by_table.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_registry_rows() -> list[dict]:
    registered_systems = [*SYSTEMS[:-1], ("silent", "", True, None)]
    return [
        {"system_key": key, "timezone": timezone, "enabled": enabled}
        for key, timezone, enabled, _ in registered_systems
    ]


def write_messy_dataset(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    return write_dataset(
        output_dir,
        feed_systems=build_registry_rows(),
        payloads=generate_payload_rows(rng),
        station_status=status_rows(rng),
        station_information=generate_information_rows(rng),
        status_legacy=[
            {**row, "ttl": 60}
            for row in status_rows(rng, START - timedelta(days=1), days=0.99)
        ],
    )
