"""Read-only queries on the archive of raw feed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docklake.operators import (
    admission,
    discovery,
    documents,
    feed_audit,
    normalize,
    registry,
)
from docklake.schemas import INFORMATION, STATUS
from docklake.sources.dataset import Dataset


def payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw document can be parsed, with the reason for any failure."""
    return documents.profile_documents(Dataset(spark, data_dir).payloads_to_parse)


def select_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which systems would be ingested and how much data is pending for each."""
    data = Dataset(spark, data_dir)
    return registry.preview_selection(data.payloads, data.registry)


def discovery_feed_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feeds in each discovery document, handling both flat and per-language layouts."""
    return discovery.extract_feed_entries(Dataset(spark, data_dir).payloads_to_parse)


def resolve_feed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map feed names to URLs for each run."""
    return discovery.build_feed_catalogues(Dataset(spark, data_dir).payloads_to_parse)


def required_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose discovery document is missing the status or information feed."""
    return discovery.find_runs_missing_feeds(Dataset(spark, data_dir).payloads_to_parse)


def snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status document's date and feed timestamp, which are used to deduplicate retries."""
    return documents.get_snapshot_keys(Dataset(spark, data_dir).payloads_to_parse)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each station document against the lake schema."""
    return documents.get_validation_results(Dataset(spark, data_dir).payloads_to_parse)


def new_status_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the status documents whose snapshot key is not yet in the lake."""
    data = Dataset(spark, data_dir)
    return admission.new_status_ticks(data.payloads_to_parse, data.status)


def daily_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one station information document for each system and day not yet in the lake."""
    data = Dataset(spark, data_dir)
    return admission.find_new_information_days(data.payloads_to_parse, data.information)


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid status documents into the status table schema."""
    return normalize.normalize(Dataset(spark, data_dir).payloads_to_parse, STATUS)


def normalize_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid station information documents into the information table schema."""
    return normalize.normalize(Dataset(spark, data_dir).payloads_to_parse, INFORMATION)


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the service flags of every status entry to booleans."""
    return normalize.parse_flags(Dataset(spark, data_dir).payloads_to_parse)


def coerce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the counts and the report time of every status entry to integers."""
    return normalize.parse_counts(Dataset(spark, data_dir).payloads_to_parse)


def canonical_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize station and region ids to strings for use as join keys across feeds."""
    return normalize.parse_ids(Dataset(spark, data_dir).payloads_to_parse)


def ebike_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one e-bike count per status entry, regardless of how the feed reports it."""
    return normalize.parse_ebike_counts(Dataset(spark, data_dir).payloads_to_parse)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a feed could not be fetched or parsed."""
    return feed_audit.outages(Dataset(spark, data_dir).payloads_to_parse)


def feed_url_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs in which a feed's URL changed."""
    return feed_audit.find_url_changes(Dataset(spark, data_dir).payloads_to_parse)


def polling_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure redundant polls and missed feed updates per system and day."""
    return feed_audit.polling_yield(Dataset(spark, data_dir).payloads_to_parse)


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each publisher's station fields and JSON types, and when they first appeared."""
    return feed_audit.profile_station_fields(Dataset(spark, data_dir).payloads_to_parse)


def tick_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skipped documents whose content differs from the retained document with the same snapshot key."""
    return feed_audit.find_snapshot_conflicts(
        Dataset(spark, data_dir).payloads_to_parse
    )
