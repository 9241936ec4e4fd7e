"""Parsing of discovery documents, which list the feeds a system publishes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    from_json,
    get,
    map_keys,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from docklake.functions.coercion import to_text
from docklake.operators.documents import member, filter_by_feeds, parse
from docklake.schemas import DISCOVERY, INFORMATION, RUN_KEY, STATUS

# Language keys to try first when selecting a feed list, in priority order.
PREFERRED_LANGUAGES = ("en", "en-US")

_FEED_LIST_SCHEMA = "array<struct<name: variant, url: variant>>"


def with_feed_list(parsed: DataFrame) -> DataFrame:
    """Add each discovery document's ``feeds`` and their ``source``. Both are null if it has no feed list.

    An array at ``data.feeds`` takes precedence, with source ``flat``. Otherwise use the first preferred language
    whose value is an object, even if it has no feeds, then fall back to the first language in the document with
    a feed list. An entry is ``complete`` if it has both the ``name`` and ``url`` keys, regardless of their values.
    """
    is_discovery = col("feed_name") == DISCOVERY
    flat_feeds = col("flat")
    languages = col("languages")
    source = col("source")
    # VARIANT sorts object keys, so read their original order from the raw JSON, and only when needed.
    keys_in_document_order = map_keys(
        from_json("body", "data map<string, string>")["data"]
    )
    fallback_language = get(
        F.filter(
            keys_in_document_order, lambda key: languages[key]["feeds"].isNotNull()
        ),
        0,
    )
    selected_source = coalesce(
        when(flat_feeds.isNotNull(), "flat"),
        *[when(languages[key].isNotNull(), key) for key in PREFERRED_LANGUAGES],
        when(languages.isNotNull(), fallback_language),
    )

    def cast_entry(entry: Column) -> Column:
        name, url = entry["name"], entry["url"]
        is_complete = name.isNotNull() & url.isNotNull()
        return struct(
            to_text(name).alias("name"),
            to_text(url).alias("url"),
            is_complete.alias("complete"),
        )

    entries = coalesce(
        flat_feeds, languages[source]["feeds"], when(source.isNotNull(), array())
    )
    candidate_columns = {
        "flat": when(is_discovery, member("data.feeds", _FEED_LIST_SCHEMA)),
        "languages": when(
            is_discovery,
            member("data", f"map<string, struct<feeds: {_FEED_LIST_SCHEMA}>>"),
        ),
    }
    return (
        parsed.withColumns(candidate_columns)
        .withColumn("source", selected_source)
        .withColumn("feeds", transform(entries, cast_entry))
        .drop(*candidate_columns)
    )


def available_feed_names() -> Column:
    """Return the distinct, sorted names of the complete entries in ``feeds``."""
    names = F.filter(
        "feeds", lambda entry: entry["complete"] & entry["name"].isNotNull()
    )["name"]
    return sort_array(array_distinct(names))


def extract_feed_entries(payloads: DataFrame) -> DataFrame:
    """Explode each run's feed list into one row per entry, with its ``position`` in the list."""
    feed_lists = with_feed_list(parse(filter_by_feeds(payloads, DISCOVERY))).select(
        *RUN_KEY, "source", "feeds"
    )
    entries = feed_lists.dropDuplicates(RUN_KEY).select(
        "*", posexplode("feeds").alias("position", "entry")
    )
    return entries.select(*RUN_KEY, "position", "source", "entry.*")


def build_feed_catalogues(payloads: DataFrame) -> DataFrame:
    """Return the URL for each run and feed name, taken from the last complete entry with that name."""
    complete_entries = extract_feed_entries(payloads).filter("complete")
    return complete_entries.groupBy(*RUN_KEY, "name").agg(
        max_by("url", "position").alias("url")
    )


def find_runs_missing_feeds(payloads: DataFrame) -> DataFrame:
    """Find runs whose catalogue is missing the status or information feed, and list their available feeds.

    A run without a usable discovery document has an empty catalogue.
    """
    discovery_bodies = payloads.withColumn(
        "body", when(col("feed_name") == DISCOVERY, col("body"))
    )
    feed_names = with_feed_list(parse(discovery_bodies)).select(
        *RUN_KEY, available_feed_names().alias("names")
    )
    runs = feed_names.groupBy(RUN_KEY).agg(
        coalesce(F.max("names"), array()).alias("names")
    )
    return runs.select(
        *RUN_KEY,
        (~array_contains("names", STATUS)).alias("lacks_status"),
        (~array_contains("names", INFORMATION)).alias("lacks_information"),
        array_join("names", ",").alias("offered"),
    ).filter("lacks_status OR lacks_information")
