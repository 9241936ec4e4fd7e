"""Parsing and validation of landed feed documents.

Bodies are parsed before any shuffle, and documents are deduplicated afterwards, on the much smaller
result. Filters on parsed values are applied only after deduplication, because Spark would otherwise push
them down and parse each body again to evaluate them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    inline,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from docklake import schemas
from docklake.functions import coercion
from docklake.functions.clock import feed_stamp, is_feed_timestamp_missing, utc_date
from docklake.functions.identifiers import stringify_ids
from docklake.schemas import (
    COUNT_COLUMNS,
    DETAIL_COLUMNS,
    DOCUMENT_KEY,
    FLAG_COLUMNS,
    INFORMATION,
    RUN_KEY,
    STATUS,
)
from docklake.session import configure_session

READABLE = "readable"
VALID = "valid"

STATION_FIELDS = {
    STATUS: ["station_id", *COUNT_COLUMNS, *FLAG_COLUMNS, "last_reported"],
    INFORMATION: ["station_id", *DETAIL_COLUMNS],
}

_EBIKES_FIELD = "num_ebikes_available"
_VEHICLE_TYPES_DDL = (
    "vehicle_types_available: array<struct<vehicle_type_id: variant, count: variant>>"
)

_COERCION_RULES: dict[str, Callable[[Column], Column]] = {
    **dict.fromkeys(["station_id", "region_id"], coercion.to_identifier),
    **dict.fromkeys([*COUNT_COLUMNS, "last_reported", "capacity"], coercion.to_integer),
    **dict.fromkeys(FLAG_COLUMNS, coercion.to_flag),
    **dict.fromkeys(["name", "station_type"], coercion.to_text),
    **dict.fromkeys(["lat", "lon"], coercion.to_coordinate),
}

# Fields stored as 32-bit integers.
_NARROW_FIELDS = {STATUS: COUNT_COLUMNS, INFORMATION: ["capacity"]}
# Allowed JSON types for the information fields that are stored as received.
_STORABLE_TYPES = {
    "name": ["null", "string"],
    "lat": ["null", "number", "boolean"],
    "lon": ["null", "number", "boolean"],
    "station_type": ["null", "string"],
}

# Matches up to and including the next unpaired surrogate escape. Group 1 captures the text before it.
_LONE_SURROGATE_PATTERN = r"\G((?:[^\\]++|\\(?!u[dD][89a-fA-F]).|\\u[dD][89abAB]..\\u[dD][c-fC-F])*+)\\u[dD][89a-fA-F]\p{XDigit}{2}"


def filter_by_feeds(payloads: DataFrame, *feeds: str) -> DataFrame:
    return payloads.filter(col("feed_name").isin(*feeds))


def parse(payloads: DataFrame, ids_as_text: bool = False) -> DataFrame:
    """Parse each body for use with :func:`member` and add its ``state``. Set ``ids_as_text`` if IDs will be cast.

    The state is the first match among ``fetch_failed``, ``bad_json``, ``not_object`` and ``readable``.

    Spark's parser stops after the first JSON value and ignores trailing content. To detect this, the body is
    parsed as ``[<body>,<body hash>]``: it was a single JSON value only if the second element is the hash.

    Unpaired surrogates can only be stored as ``?``. They are replaced before parsing, because keys that
    became duplicates after parsing would fail the job.
    """
    configure_session(payloads.sparkSession)
    body_hash = xxhash64("body")
    body = col("body")
    sanitized_body = when(
        body.contains(r"\u"), regexp_replace(body, _LONE_SURROGATE_PATTERN, "$1?")
    ).otherwise(body)
    json_text = stringify_ids(col("envelope")) if ids_as_text else col("envelope")
    wrapped_json = concat(
        lit("["), json_text, lit(","), body_hash.cast("string"), lit("]")
    )
    state = (
        when(col("fetch_error").isNotNull(), "fetch_failed")
        .when(
            ~try_variant_get("envelope", "$[1]", "long").eqNullSafe(body_hash),
            "bad_json",
        )
        .when(try_variant_get("envelope", "$[0]", "struct<>").isNull(), "not_object")
        .otherwise(READABLE)
    )
    parsed = payloads.withColumn("envelope", sanitized_body).withColumn(
        "envelope", try_parse_json(wrapped_json)
    )
    return parsed.withColumn("state", state)


def member(path: str, ddl: str = "variant") -> Column:
    """Extract the value at a dotted path of a parsed document, or null if it is missing or cannot be cast to ``ddl``."""
    return when(
        col("state") == READABLE, try_variant_get("envelope", f"$[0].{path}", ddl)
    )


def extract_raw_stations(fields: Sequence[str]) -> Column:
    """Extract ``data.stations`` as structs with the given ``fields`` as VARIANT. Non-object entries become null."""
    field_ddls = [f"{name}: variant" for name in dict.fromkeys(fields)]
    if _EBIKES_FIELD in fields:
        field_ddls.append(_VEHICLE_TYPES_DDL)
    return member("data.stations", f"array<struct<{', '.join(field_ddls)}>>")


def cast_station_fields(station: Column, fields: Sequence[str]) -> list[Column]:
    """Cast the given fields of one :func:`extract_raw_stations` entry using their coercion rules."""
    return [
        (
            coercion.ebike_count(station)
            if name == _EBIKES_FIELD
            else _COERCION_RULES[name](station[name])
        ).alias(name)
        for name in fields
    ]


def with_snapshot_key(parsed: DataFrame) -> DataFrame:
    """Add the UTC ``date`` of the fetch, the document's ``feed_last_updated`` and its ``feed_stamp``."""
    timestamped = parsed.withColumn(
        "feed_last_updated", coercion.to_integer(member("last_updated"))
    )
    return timestamped.select("*", utc_date(), feed_stamp())


def validate_documents(
    parsed: DataFrame, feeds: Sequence[str], verdict_only: bool = False
) -> DataFrame:
    """Validate each document, adding ``verdict``, ``station_rows`` and one column of typed stations per feed.

    A single invalid station fails the whole document: with ``bad_shape`` if an expected object or array has
    another type, or with ``bad_value`` if a value cannot be stored in its column. The verdict is null for
    unreadable documents and those of other feeds. With ``verdict_only``, only the fields that can affect
    the verdict are cast.
    """
    fields_by_feed = {
        feed: (_NARROW_FIELDS if verdict_only else STATION_FIELDS)[feed]
        for feed in feeds
    }
    fields_to_extract = [name for feed in feeds for name in fields_by_feed[feed]]
    if INFORMATION in feeds:
        fields_to_extract.extend(_STORABLE_TYPES)

    def cast_stations(feed: str) -> Column:
        typed_stations = transform(
            "stations",
            lambda station: struct(*cast_station_fields(station, fields_by_feed[feed])),
        )
        return when(col("feed_name") == feed, typed_stations)

    verdict = when(
        (col("state") == READABLE) & col("feed_name").isin(*feeds),
        when(col("bad_frame") | _has_malformed_station(feeds), "bad_shape")
        .when(_has_invalid_value(feeds), "bad_value")
        .otherwise(VALID),
    )
    station_rows = when(
        col("verdict") == VALID, coalesce(array_size("stations"), lit(0))
    )
    return (
        parsed.withColumn("stations", extract_raw_stations(fields_to_extract))
        .withColumn("bad_frame", _has_malformed_envelope())
        .withColumns({feed: cast_stations(feed) for feed in feeds})
        .withColumn("verdict", verdict)
        .withColumn("station_rows", station_rows)
        .drop("stations", "bad_frame")
    )


def _has_malformed_envelope() -> Column:
    """Check whether ``data`` is present but not an object, or ``data.stations`` is present but not an array."""
    is_data_malformed = member("data", "struct<>").isNull() & member("data").isNotNull()
    return col("stations").isNull() & (
        is_data_malformed | member("data.stations").isNotNull()
    )


def _has_malformed_station(feeds: Sequence[str]) -> Column:
    def is_malformed(station: Column) -> Column:
        if STATUS not in feeds:
            return station.isNull()
        uses_vehicle_types = (col("feed_name") == STATUS) & station[
            _EBIKES_FIELD
        ].isNull()
        return station.isNull() | (
            uses_vehicle_types & exists(station["vehicle_types_available"], isnull)
        )

    return exists("stations", is_malformed)


def _has_invalid_value(feeds: Sequence[str]) -> Column:
    def overflows_int32(values: Column) -> Column:
        return (array_min(values) < -(2**31)) | (array_max(values) >= 2**31)

    def has_type_mismatch(station: Column) -> Column:
        mismatches = [
            ~coercion.json_type(station[name]).isin(allowed_types)
            for name, allowed_types in _STORABLE_TYPES.items()
        ]
        return reduce(or_, mismatches)

    violations = [
        overflows_int32(col(feed)[name])
        for feed in feeds
        for name in _NARROW_FIELDS[feed]
    ]
    if INFORMATION in feeds:
        violations.append(
            (col("feed_name") == INFORMATION) & exists("stations", has_type_mismatch)
        )
    return reduce(or_, violations)


def get_valid_documents(
    payloads: DataFrame, feed: str, verdict_only: bool = False
) -> DataFrame:
    """Return a feed's deduplicated valid documents with their snapshot key and, unless ``verdict_only``, stations."""
    parsed = parse(filter_by_feeds(payloads, feed), ids_as_text=not verdict_only)
    documents = validate_documents(with_snapshot_key(parsed), [feed], verdict_only)
    columns = [
        "date",
        "feed_last_updated",
        "feed_stamp",
        "station_rows",
        *([] if verdict_only else [feed]),
    ]
    deduplicated = documents.select(*RUN_KEY, "verdict", *columns).dropDuplicates(
        RUN_KEY
    )
    return deduplicated.filter(col("verdict") == VALID).drop("verdict")


def flatten_stations(documents: DataFrame, feed: str) -> DataFrame:
    """Flatten validated documents into one row per station, using the table schema for ``feed``."""
    stations = documents.select(*RUN_KEY, "feed_last_updated", inline(feed))
    return stations.select(
        [col(field.name).cast(field.dataType) for field in schemas.FEED_SCHEMAS[feed]]
    )


def profile_documents(payloads: DataFrame) -> DataFrame:
    """Return each document's parse state, size in UTF-8 bytes and station array length (null if it has none)."""
    return (
        parse(payloads)
        .select(
            *DOCUMENT_KEY,
            "state",
            octet_length("body").cast("long").alias("body_bytes"),
            array_size(extract_raw_stations([])).alias("station_entries"),
        )
        .distinct()
    )


def get_snapshot_keys(payloads: DataFrame) -> DataFrame:
    """Return each readable status document's snapshot key, and whether it ``fell_back`` to the fetch time in seconds."""
    keyed_documents = with_snapshot_key(
        parse(filter_by_feeds(payloads, STATUS))
    ).withColumn("readable", col("state") == READABLE)
    columns = [*RUN_KEY, "date", "feed_last_updated", "feed_stamp"]
    deduplicated = keyed_documents.select(*columns, "readable").dropDuplicates(RUN_KEY)
    return deduplicated.filter("readable").select(
        *columns, is_feed_timestamp_missing().alias("fell_back")
    )


def get_validation_results(payloads: DataFrame) -> DataFrame:
    """Return the :func:`validate_documents` result for each readable status or information document."""
    feeds = [STATUS, INFORMATION]
    documents = validate_documents(
        parse(filter_by_feeds(payloads, *feeds)), feeds, verdict_only=True
    )
    deduplicated = documents.select(
        *DOCUMENT_KEY, "verdict", "station_rows"
    ).dropDuplicates(DOCUMENT_KEY)
    return deduplicated.filter(col("verdict").isNotNull())
