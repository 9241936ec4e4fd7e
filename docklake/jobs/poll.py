"""Take one snapshot of each selected system. Feeds publish only their current state, so polling builds the history."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from docklake.functions.clock import timestamp_literal, utc_date
from docklake.operators.discovery import build_feed_catalogues
from docklake.operators.periods import collect_distinct_dates
from docklake.operators.registry import select_systems
from docklake.schemas import DISCOVERY, INFORMATION, PAYLOAD_SCHEMA, STATUS
from docklake.sources import files
from docklake.sources.lake import RUN_LOG, Lake
from docklake.sources.scratch import materialize, working_folder
from docklake.sources.web import fetch_all, http_get


def poll(
    registry: DataFrame,
    archive: str,
    lake: Lake,
    system_keys: Collection[str] = (),
    get: Callable[[str], str] = http_get,
    now: datetime | None = None,
) -> None:
    """Fetch each system's discovery document and the feeds it lists, and append them to the archive.

    Validation is left to ingestion: a failed fetch is landed with its error and quarantined later. Station
    information is skipped if ``lake`` has already logged it for the day. Each run is written atomically to one file.
    """
    runs = registry.join(
        select_systems(registry, system_keys), "system_key", "left_semi"
    ).select(
        "system_key",
        timestamp_literal(now or datetime.now(UTC)).alias("snapshot_ts"),
        lit(DISCOVERY).alias("feed_name"),
        col("discovery_url").alias("url"),
    )
    info_stored_today = lake.read(RUN_LOG, dates=collect_distinct_dates(runs)).filter(
        "info_stored"
    )
    with working_folder(registry.sparkSession, "poll") as scratch_dir:
        discovery_documents = materialize(fetch_all(runs, get), scratch_dir)
        feeds_to_fetch = (
            build_feed_catalogues(discovery_documents)
            .withColumnRenamed("name", "feed_name")
            .filter(col("feed_name").isin(STATUS, INFORMATION))
            .join(
                info_stored_today.withColumn("feed_name", lit(INFORMATION)),
                ["system_key", "feed_name"],
                "left_anti",
            )
        )
        payloads = discovery_documents.unionByName(
            fetch_all(feeds_to_fetch, get)
        ).withColumn("landed_ts", current_timestamp())
        repartitioned = payloads.select(*PAYLOAD_SCHEMA.names, utc_date()).repartition(
            "system_key"
        )
        files.create_append_writer(repartitioned).option(
            "maxRecordsPerFile", 0
        ).partitionBy("date").parquet(archive, compression="zstd")
