"""Names, keys and declared schemas of the input and lake tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def table_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Feed names. The last two are also lake table names.
DISCOVERY = "discovery"
STATUS = "station_status"
INFORMATION = "station_information"

# A run is one poll of one system. It fetches at most one document per feed.
RUN_KEY = ["system_key", "snapshot_ts"]
DOCUMENT_KEY = [*RUN_KEY, "feed_name"]
STATION_KEY = ["system_key", "station_id"]
SYSTEM_DAY_KEY = ["system_key", "date"]
STATION_DAY_KEY = [*STATION_KEY, "date"]
# The lake stores one status document per system, fetch date and feed-reported timestamp (also called a tick).
SNAPSHOT_KEY = [*SYSTEM_DAY_KEY, "feed_stamp"]
STATUS_GRAIN = [*STATION_KEY, "feed_last_updated"]

COUNT_COLUMNS = [
    "num_bikes_available",
    "num_ebikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
]
FLAG_COLUMNS = ["is_installed", "is_renting", "is_returning"]
DETAIL_COLUMNS = ["name", "lat", "lon", "capacity", "region_id", "station_type"]

REGISTRY_SCHEMA = table_schema(
    system_key=STRING,
    name=STRING,
    timezone=STRING,
    discovery_url=STRING,
    enabled=BOOLEAN,
)

PAYLOAD_SCHEMA = table_schema(
    system_key=STRING,
    snapshot_ts=TIMESTAMP,
    feed_name=STRING,
    body=STRING,
    fetch_error=STRING,
    landed_ts=TIMESTAMP,
)

STATUS_SCHEMA = table_schema(
    system_key=STRING,
    snapshot_ts=TIMESTAMP,
    feed_last_updated=LONG,
    station_id=STRING,
    **dict.fromkeys(COUNT_COLUMNS, INT),
    **dict.fromkeys(FLAG_COLUMNS, BOOLEAN),
    last_reported=LONG,
)

# The union of all status schema versions, using the widest type for each column. Legacy files have 64-bit bike and
# dock counts and the feed's ttl, and lack some of the current columns.
_LEGACY_COLUMN_TYPES = {
    "num_bikes_available": LONG,
    "num_docks_available": LONG,
    "ttl": INT,
}
_MERGED_STATUS_SCHEMA = table_schema(
    **{field.name: field.dataType for field in STATUS_SCHEMA} | _LEGACY_COLUMN_TYPES
)


def get_compatible_schema(current_schema: StructType) -> StructType:
    """Given a table's current schema, return a read schema compatible with both its current and legacy files."""
    return _MERGED_STATUS_SCHEMA if current_schema == STATUS_SCHEMA else current_schema


DETAILS_SCHEMA = table_schema(
    name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    capacity=INT,
    region_id=STRING,
    station_type=STRING,
)

INFORMATION_SCHEMA = table_schema(
    table_schema(system_key=STRING, snapshot_ts=TIMESTAMP, station_id=STRING),
    DETAILS_SCHEMA,
)

FEED_SCHEMAS = {STATUS: STATUS_SCHEMA, INFORMATION: INFORMATION_SCHEMA}

RUN_SUMMARY_SCHEMA = table_schema(
    system_key=STRING,
    snapshot_ts=TIMESTAMP,
    status_rows=LONG,
    status_skipped=BOOLEAN,
    info_rows=LONG,
    info_skipped=BOOLEAN,
    failed_step=STRING,
)

# The log also records which keys a run ingested, because a document with no stations writes no rows to the lake.
RUN_LOG_SCHEMA = table_schema(
    RUN_SUMMARY_SCHEMA,
    reason=STRING,
    feed_stamp=LONG,
    status_stored=BOOLEAN,
    info_stored=BOOLEAN,
    attempt=INT,
    repaired_ts=TIMESTAMP,
)

_DOCUMENT_SCHEMA = table_schema(
    system_key=STRING, snapshot_ts=TIMESTAMP, feed_name=STRING
)
QUARANTINE_SCHEMA = table_schema(
    _DOCUMENT_SCHEMA, reason=STRING, body=STRING, fetch_error=STRING, attempt=INT
)
REPAIR_SCHEMA = table_schema(_DOCUMENT_SCHEMA, body=STRING, repaired_ts=TIMESTAMP)
