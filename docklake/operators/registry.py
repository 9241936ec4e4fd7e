"""Registry lookups: select the systems to load and resolve their time zones."""

from __future__ import annotations

import zoneinfo
from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    find_in_set,
    lit,
    size,
    when,
)

from docklake.schemas import DOCUMENT_KEY, RUN_KEY

# Files in the tz database directory that are not real time zones.
_EXCLUDED_TIMEZONES = {"Factory", "localtime", "posixrules"}
_MAX_KEYS_IN_ERROR = 50


class SelectionError(ValueError):
    """Raised when the systems requested for a job cannot be loaded."""


def is_enabled() -> Column:
    """Return whether a registry row is loaded by default. A null ``enabled`` flag counts as true."""
    return coalesce("enabled", lit(True))


def select_systems(registry: DataFrame, system_keys: Collection[str] = ()) -> DataFrame:
    """Return the keys of the requested systems, enabled or not, or of all enabled systems if none is requested.

    Raises :class:`SelectionError` for an unknown key or an empty selection.
    """
    if not system_keys:
        enabled = registry.filter(is_enabled()).select("system_key")
        if enabled.isEmpty():
            raise SelectionError("the registry has no enabled system")
        return enabled
    selected = registry.filter(col("system_key").isin(*system_keys)).select(
        "system_key"
    )
    unknown_keys = set(system_keys) - set(
        selected.agg(collect_set("system_key")).first()[0]
    )
    if unknown_keys:
        known_keys = [
            repr(row.system_key)
            for row in registry.orderBy("system_key").head(_MAX_KEYS_IN_ERROR + 1)
        ]
        known_text = ", ".join(known_keys[:_MAX_KEYS_IN_ERROR]) + (
            " and more" if len(known_keys) > _MAX_KEYS_IN_ERROR else ""
        )
        unknown_text = ", ".join(map(repr, sorted(unknown_keys)))
        raise SelectionError(
            f"not in the registry: {unknown_text}; it has {known_text or 'no key'}"
        )
    return selected


def preview_selection(payloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Label each system ``enabled``, ``disabled`` or ``unregistered``, and summarize its archived payloads."""
    runs = (
        payloads.select(DOCUMENT_KEY)
        .groupBy(RUN_KEY)
        .agg(size(collect_set("feed_name")).alias("documents"))
    )
    archive_stats = runs.groupBy("system_key").agg(
        count("*").alias("runs"),
        F.sum("documents").alias("documents"),
        F.min("snapshot_ts").alias("first_ts"),
        F.max("snapshot_ts").alias("last_ts"),
    )
    selection = when(is_enabled(), "enabled").otherwise("disabled").alias("selection")
    systems = registry.select("system_key", selection).join(
        archive_stats, "system_key", "full"
    )
    return systems.fillna({"selection": "unregistered", "runs": 0, "documents": 0})


@cache
def _get_timezone_names() -> str:
    return ",".join(sorted(zoneinfo.available_timezones() - _EXCLUDED_TIMEZONES))


def get_system_timezones(registry: DataFrame) -> DataFrame:
    """Return the ``zone`` of each system whose timezone is an IANA name supported by the JVM.

    Without this validation, Spark would also accept offsets and abbreviations, and would raise on anything else.
    """
    zone = col("timezone")
    is_iana_name = find_in_set(zone, lit(_get_timezone_names())) > 0
    is_jvm_supported = expr(
        "try_make_timestamp(2000, 1, 1, 0, 0, 0, timezone)"
    ).isNotNull()
    return registry.filter(is_iana_name & is_jvm_supported).select(
        "system_key", zone.alias("zone")
    )
