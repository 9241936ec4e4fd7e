"""Flatten feed documents into typed station rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, struct, transform, when

from docklake.functions.coercion import ebike_source
from docklake.operators import documents
from docklake.schemas import (
    COUNT_COLUMNS,
    DOCUMENT_KEY,
    FLAG_COLUMNS,
    INFORMATION,
    STATUS,
)


def normalize(payloads: DataFrame, feed: str) -> DataFrame:
    """Flatten the valid documents of ``feed`` into one row per station entry, in the storage schema.

    No cleaning is applied: duplicate stations, null ids and out-of-range values are preserved. Unknown fields
    are dropped, and missing fields are null.
    """
    return documents.flatten_stations(
        documents.get_valid_documents(payloads, feed), feed
    )


def parse_station_entries(
    payloads: DataFrame,
    feeds: Sequence[str],
    fields: Sequence[str],
    **derived: Callable[[Column], Column],
) -> DataFrame:
    """Extract ``fields`` from every station object in readable documents, including documents that fail validation.

    ``position`` is the object's index in ``data.stations``. Each function in ``derived`` computes an additional
    column from the raw station object.
    """

    def parse_station(station: Column) -> Column:
        derived_columns = [
            compute(station).alias(name) for name, compute in derived.items()
        ]
        return when(
            station.isNotNull(),
            struct(*documents.cast_station_fields(station, fields), *derived_columns),
        )

    has_ids = "station_id" in fields or "region_id" in fields
    return (
        documents.parse(
            documents.filter_by_feeds(payloads, *feeds), ids_as_text=has_ids
        )
        .select(
            *DOCUMENT_KEY,
            transform(documents.extract_raw_stations(fields), parse_station).alias(
                "stations"
            ),
        )
        .dropDuplicates(DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, posexplode("stations").alias("position", "station"))
        .filter(col("station").isNotNull())
        .select(*DOCUMENT_KEY, "position", "station.*")
    )


def parse_flags(payloads: DataFrame) -> DataFrame:
    """Parse the three service flags of every status entry as nullable booleans."""
    return parse_station_entries(payloads, [STATUS], FLAG_COLUMNS).drop("feed_name")


def parse_counts(payloads: DataFrame) -> DataFrame:
    """Parse the counts (except the e-bike count) and ``last_reported`` of every status entry as 64-bit integers."""
    fields = [name for name in COUNT_COLUMNS if name != "num_ebikes_available"]
    return parse_station_entries(payloads, [STATUS], [*fields, "last_reported"]).drop(
        "feed_name"
    )


def parse_ids(payloads: DataFrame) -> DataFrame:
    """Parse the station id of every entry in both feeds, and the region id of information entries, as strings."""
    entries = parse_station_entries(
        payloads, [STATUS, INFORMATION], ["station_id", "region_id"]
    )
    return entries.withColumn(
        "region_id", when(col("feed_name") == INFORMATION, col("region_id"))
    )


def parse_ebike_counts(payloads: DataFrame) -> DataFrame:
    """Parse the e-bike count of every status entry and record its ``source``."""
    return parse_station_entries(
        payloads, [STATUS], ["num_ebikes_available"], source=ebike_source
    ).drop("feed_name")
