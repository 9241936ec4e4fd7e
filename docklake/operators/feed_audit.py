"""Data quality audits of publishers' feeds, run on the raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from docklake.functions.coercion import json_type, to_integer
from docklake.operators import documents
from docklake.operators.discovery import build_feed_catalogues
from docklake.operators.joins import lookup_side
from docklake.operators.series import build_daily_series, sessionize, build_timeline
from docklake.schemas import (
    DOCUMENT_KEY,
    INFORMATION,
    RUN_KEY,
    STATUS,
    SYSTEM_DAY_KEY,
    SNAPSHOT_KEY,
)

FEED_KEY = ["system_key", "feed_name"]


def outages(payloads: DataFrame) -> DataFrame:
    """Group each feed's consecutive fetch or parse failures into outages, with their recovery times."""
    is_unreadable = (col("state") != documents.READABLE).alias("unreadable")
    states = documents.parse(payloads).select(
        *DOCUMENT_KEY, is_unreadable, "fetch_error"
    )
    value_columns = ["unreadable", "fetch_error"]
    failures = (
        build_timeline(
            build_daily_series(states, FEED_KEY, *value_columns),
            FEED_KEY,
            *value_columns,
        )
        .filter("unreadable")
        .withColumn("opens", ~col("previous_unreadable").eqNullSafe(True))
        .withColumn("closes", ~col("next_unreadable").eqNullSafe(True))
    )
    return sessionize(
        failures,
        FEED_KEY,
        fetch_failures=(F.sum, col("fetch_error").isNotNull().cast("int")),
        first_error=(F.max, when(col("opens"), col("fetch_error"))),
    ).select(
        *FEED_KEY,
        "first_ts",
        "last_ts",
        col("snapshots").alias("documents"),
        "fetch_failures",
        "first_error",
        col("next_ts").alias("recovered_ts"),
    )


def find_url_changes(payloads: DataFrame) -> DataFrame:
    """Return the runs where a feed's URL differs from its last known URL, e.g. after a publisher migration."""
    feed_urls = (
        build_feed_catalogues(payloads).withColumnRenamed("name", "feed_name").dropna()
    )
    return (
        build_timeline(build_daily_series(feed_urls, FEED_KEY, "url"), FEED_KEY, "url")
        .filter(col("url") != col("previous_url"))
        .select(*FEED_KEY, "snapshot_ts", "url", "previous_ts", "previous_url")
    )


def polling_yield(payloads: DataFrame) -> DataFrame:
    """Compare the polling rate with the status feed's update rate, per system and UTC date.

    ``fresh_share`` is the number of ticks (distinct feed timestamps) per readable poll. A low value means the
    feed is polled faster than it updates. ``sampled_share`` measures the lake's coverage of the feed: observed
    ticks divided by those expected between the day's first and last poll, given the minimum positive ``ttl``.
    """
    is_readable = col("state") == documents.READABLE
    polls = documents.with_snapshot_key(
        documents.parse(documents.filter_by_feeds(payloads, STATUS))
    ).select(
        *RUN_KEY,
        "date",
        when(is_readable, col("feed_stamp")).alias("tick"),
        to_integer(documents.member("ttl")).alias("ttl"),
    )
    epoch_seconds = unix_seconds("snapshot_ts")
    daily_metrics = (
        polls.dropDuplicates(RUN_KEY)
        .groupBy(SYSTEM_DAY_KEY)
        .agg(
            count("*").alias("polls"),
            count("tick").alias("readable_polls"),
            count_distinct("tick").alias("ticks"),
            F.min(when(col("ttl") > 0, col("ttl"))).alias("ttl"),
            (F.max(epoch_seconds) - F.min(epoch_seconds)).alias("span"),
        )
    )
    share_columns = {
        "fresh_share": try_divide("ticks", "readable_polls"),
        "sampled_share": col("ticks") / (floor(col("span") / col("ttl")) + 1),
    }
    return daily_metrics.withColumns(share_columns).drop("span")


def profile_station_fields(payloads: DataFrame) -> DataFrame:
    """Profile each feed's station fields: JSON types, occurrence counts, and first and last seen timestamps.

    To avoid shuffling document bodies, fields are counted map-side without deduplication. The counts are then
    divided by the number of copies of each document.
    """
    field_key = ["field_name", "json_type"]
    station_feeds = documents.filter_by_feeds(payloads, STATUS, INFORMATION)
    copy_counts = station_feeds.groupBy(DOCUMENT_KEY).agg(count("*").alias("copies"))
    stations = documents.member("data.stations", "array<map<string, variant>>")
    return (
        documents.parse(station_feeds)
        .select(*DOCUMENT_KEY, explode(stations).alias("station"))
        .select(*DOCUMENT_KEY, explode("station").alias("field_name", "value"))
        .groupBy(
            *DOCUMENT_KEY, "field_name", json_type(col("value")).alias("json_type")
        )
        .count()
        .join(copy_counts, DOCUMENT_KEY)
        .groupBy(*FEED_KEY, *field_key)
        .agg(
            F.sum(expr("count DIV copies")).alias("entries"),
            count("*").alias("documents"),
            F.min("snapshot_ts").alias("first_ts"),
            F.max("snapshot_ts").alias("last_ts"),
        )
    )


def find_snapshot_conflicts(payloads: DataFrame) -> DataFrame:
    """Find valid status documents that differ from the earliest (retained) one with the same feed timestamp.

    The typed rows of both documents are compared as multisets. ``only_kept`` and ``only_later`` count the
    unmatched rows on each side. Only documents with a duplicate snapshot key are cast to typed rows.
    """
    snapshot_window = Window.partitionBy(*SNAPSHOT_KEY)
    keys = documents.get_snapshot_keys(payloads).withColumn(
        "sharing", count("*").over(snapshot_window)
    )
    candidates = payloads.join(
        lookup_side(keys.filter(col("sharing") > 1).select(RUN_KEY)),
        RUN_KEY,
        "left_semi",
    )

    earliest = first(struct("snapshot_ts", STATUS)).over(
        snapshot_window.orderBy("snapshot_ts")
    )
    signed_stations = array(
        struct(col("kept")[STATUS].alias("stations"), lit(1).alias("sign")),
        struct(col(STATUS).alias("stations"), lit(-1).alias("sign")),
    )
    conflict_key = [*RUN_KEY, "feed_stamp", "kept_ts"]
    count_diff = col("balance")
    return (
        documents.get_valid_documents(candidates, STATUS)
        .withColumn("kept", earliest)
        .withColumn("kept_ts", col("kept.snapshot_ts"))
        .filter(col("snapshot_ts") > col("kept_ts"))
        .select(*conflict_key, inline(signed_stations))
        .select(*conflict_key, "sign", inline("stations"))
        .groupBy(*conflict_key, *documents.STATION_FIELDS[STATUS])
        .agg(F.sum("sign").alias("balance"))
        .filter(count_diff != 0)
        .groupBy(conflict_key)
        .agg(
            F.sum(greatest(count_diff, lit(0))).alias("only_kept"),
            F.sum(greatest(-count_diff, lit(0))).alias("only_later"),
        )
    )
