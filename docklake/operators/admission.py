"""Validate and deduplicate documents to decide which are ingested into the lake.

The lake stores one status document per tick (feed update) and one station list per system and UTC day. The
first valid document for each key is kept; later ones are dropped entirely, even if their content differs. All
decisions use one narrow row per run and are scoped to a single system and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from docklake.functions.clock import feed_stamp, utc_date
from docklake.operators import discovery, documents
from docklake.schemas import (
    DISCOVERY,
    DOCUMENT_KEY,
    INFORMATION,
    RUN_KEY,
    STATUS,
    SYSTEM_DAY_KEY,
    SNAPSHOT_KEY,
)

_STORED = "stored"
_SKIPPED = "skipped"
_REJECTED = "rejected"


def get_existing_ticks(status: DataFrame) -> DataFrame:
    """Return the tick and run key of each stored status row."""
    return status.select(*RUN_KEY, utc_date(), feed_stamp())


def get_existing_days(information: DataFrame) -> DataFrame:
    """Return the UTC date and run key of each stored information row."""
    return information.select(*RUN_KEY, utc_date())


def new_status_ticks(payloads: DataFrame, status: DataFrame) -> DataFrame:
    """Return the earliest valid document and skipped duplicate count for each tick not yet in ``status``."""
    return _get_first_per_new_key(
        payloads, STATUS, SNAPSHOT_KEY, get_existing_ticks(status)
    )


def find_new_information_days(payloads: DataFrame, information: DataFrame) -> DataFrame:
    """Return the earliest valid station list and skipped count for each system and day not yet in ``information``."""
    return _get_first_per_new_key(
        payloads, INFORMATION, SYSTEM_DAY_KEY, get_existing_days(information)
    )


def _get_first_per_new_key(
    payloads: DataFrame, feed: str, key: list[str], existing_keys: DataFrame
) -> DataFrame:
    candidates = documents.get_valid_documents(payloads, feed, verdict_only=True)
    first_per_key = candidates.groupBy(key).agg(
        F.min("snapshot_ts").alias("snapshot_ts"),
        min_by("station_rows", "snapshot_ts").alias("station_rows"),
        (count("*") - 1).alias("skipped"),
    )
    return first_per_key.join(existing_keys.select(key).distinct(), key, "left_anti")


def payload_digest() -> Column:
    """Return a ``digest`` column that hashes every payload field read by :func:`examine`."""
    # xxhash64 ignores nulls, so without the null flag a body and an identical error message would collide.
    return xxhash64(*DOCUMENT_KEY, "body", isnull("body"), "fetch_error").alias(
        "digest"
    )


def examine(payloads: DataFrame) -> DataFrame:
    """Parse each payload once into typed station records and the ``facts`` that :func:`decide_run_outcomes` needs.

    Each row gets a ``row_id`` to distinguish duplicate documents. Write the result before using it, so the ids
    stay stable across task retries. Only ``faulty`` documents retain their ``body``, for debugging.
    """
    hashed_payloads = payloads.select("*", payload_digest())
    parsed = discovery.with_feed_list(
        documents.with_snapshot_key(documents.parse(hashed_payloads, ids_as_text=True))
    )
    state = col("state")
    validation_result = col("verdict")
    available_feeds = col("offered")
    missing_feed_list = (col("feed_name") == DISCOVERY) & col("feeds").isNull()
    metadata = struct(
        monotonically_increasing_id().alias("row_id"),
        when(state != documents.READABLE, state).alias("read_fault"),
        when(missing_feed_list, "no_feed_list")
        .when(validation_result != documents.VALID, validation_result)
        .alias("content_fault"),
        array_contains(available_feeds, STATUS).alias(f"offers_{STATUS}"),
        array_contains(available_feeds, INFORMATION).alias(f"offers_{INFORMATION}"),
        "feed_stamp",
        "station_rows",
    )
    return (
        documents.validate_documents(parsed, [STATUS, INFORMATION])
        .withColumn("offered", discovery.available_feed_names())
        .withColumn("facts", metadata)
        .withColumn(
            "faulty", coalesce("facts.read_fault", "facts.content_fault").isNotNull()
        )
        .withColumn("body", when(col("faulty"), col("body")))
        .select(
            *DOCUMENT_KEY,
            "digest",
            "facts",
            "feed_last_updated",
            STATUS,
            INFORMATION,
            "faulty",
            "body",
            "fetch_error",
        )
    )


def decide_run_outcomes(
    parsed_payloads: DataFrame, ticks: DataFrame, days: DataFrame
) -> DataFrame:
    """Determine each run's outcome as if the runs were loaded sequentially in ``snapshot_ts`` order.

    A run goes through discovery, status and information, and stops at the first step that fails. A status
    document must be listed and readable, and is validated only if its tick is not already stored. The information
    step is skipped without validation once the day has a station list.

    ``ticks`` and ``days`` identify the run that stored each existing key, and whether that attempt is ``logged``.
    The result has the outcome columns of the run log, plus ``status_row_id`` and ``info_row_id``, which identify
    the rows of ``parsed_payloads`` that remain to be written.
    """
    feeds = [DISCOVERY, STATUS, INFORMATION]
    runs = parsed_payloads.groupBy(*RUN_KEY, utc_date()).agg(
        *[
            F.min(when(col("feed_name") == feed, col("facts"))).alias(feed)
            for feed in feeds
        ]
    )
    discovery_metadata, status_metadata, info_metadata = (col(feed) for feed in feeds)
    existing_run = struct(
        F.min("snapshot_ts").alias("ts"), bool_or("logged").alias("logged")
    )
    runs = (
        runs.withColumn("feed_stamp", status_metadata["feed_stamp"])
        .join(
            ticks.groupBy(SNAPSHOT_KEY).agg(existing_run.alias("status_holder")),
            SNAPSHOT_KEY,
            "left",
        )
        .repartition(*SYSTEM_DAY_KEY)
        .join(
            days.groupBy(SYSTEM_DAY_KEY).agg(existing_run.alias("info_holder")),
            SYSTEM_DAY_KEY,
            "left",
        )
    )

    discovery_error = coalesce(
        _read_failure_reason(DISCOVERY), discovery_metadata["content_fault"]
    )
    status_outcome = col("status_outcome")
    info_outcome = col("info_outcome")
    has_tick = discovery_error.isNull() & _access_failure_reason(STATUS).isNull()
    info_error = coalesce(
        _access_failure_reason(INFORMATION), info_metadata["content_fault"]
    )
    runs = runs.withColumn(
        "status_outcome",
        _outcome(
            SNAPSHOT_KEY,
            col("status_holder"),
            has_tick,
            status_metadata["content_fault"],
        ),
    ).withColumn(
        "info_outcome",
        _outcome(
            SYSTEM_DAY_KEY, col("info_holder"), status_outcome != _REJECTED, info_error
        ),
    )

    errors_by_step = {
        DISCOVERY: discovery_error,
        STATUS: when(
            status_outcome == _REJECTED, status_metadata["content_fault"]
        ).otherwise(_access_failure_reason(STATUS)),
        INFORMATION: when(info_outcome == _REJECTED, info_error),
    }
    return runs.select(
        *RUN_KEY,
        "date",
        "feed_stamp",
        *_step_columns("status", status_metadata),
        *_step_columns("info", info_metadata),
        coalesce(
            *[when(error.isNotNull(), step) for step, error in errors_by_step.items()]
        ).alias("failed_step"),
        coalesce(*errors_by_step.values()).alias("reason"),
    )


def _read_failure_reason(feed: str) -> Column:
    return when(col(feed).isNull(), "no_document").otherwise(col(feed)["read_fault"])


def _access_failure_reason(feed: str) -> Column:
    return when(~col(DISCOVERY)[f"offers_{feed}"], "not_listed").otherwise(
        _read_failure_reason(feed)
    )


def _outcome(
    key: Sequence[str], existing_run: Column, reached_step: Column, error: Column
) -> Column:
    """Return whether a run's document for ``key`` is stored, skipped or rejected, or null if the step was not reached.

    An ``existing_run`` that is in the current batch but not logged was written by an interrupted load. The other
    runs with that key then get the outcomes that load would have given them, rather than all being skipped.
    """
    key_window = Window.partitionBy(*key)
    run_ts = col("snapshot_ts")
    accepted_ts = coalesce(
        existing_run["ts"],
        F.min(when(reached_step & error.isNull(), run_ts)).over(key_window),
    )
    already_loaded = existing_run["logged"] | ~bool_or(
        run_ts == existing_run["ts"]
    ).over(key_window)
    return when(
        reached_step,
        when(already_loaded, _SKIPPED)
        .when(error.isNull(), when(run_ts == accepted_ts, _STORED).otherwise(_SKIPPED))
        .when(run_ts >= accepted_ts, _SKIPPED)
        .otherwise(_REJECTED),
    )


def _step_columns(step: str, metadata: Column) -> list[Column]:
    outcome = col(f"{step}_outcome")
    is_stored = outcome.eqNullSafe(_STORED)
    return [
        when(is_stored, metadata["station_rows"])
        .otherwise(0)
        .cast("long")
        .alias(f"{step}_rows"),
        outcome.eqNullSafe(_SKIPPED).alias(f"{step}_skipped"),
        is_stored.alias(f"{step}_stored"),
        when(is_stored & col(f"{step}_holder").isNull(), metadata["row_id"]).alias(
            f"{step}_row_id"
        ),
    ]
