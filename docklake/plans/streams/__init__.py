"""Queries that replay a dataset through a streaming job, restarting it for each batch, and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docklake.functions.clock import SECONDS_PER_DAY
from docklake.operators import inventory
from docklake.schemas import RUN_KEY
from docklake.sources.dataset import Dataset
from docklake.sources.scratch import create_output_dir
from docklake.streaming.alerts import StockoutAlerts
from docklake.streaming.availability import HourlyAvailability
from docklake.streaming.breaches import CapacityBreaches
from docklake.streaming.health import FeedHealth
from docklake.streaming.ingest import StreamingIngest
from docklake.streaming.monitor import IntegrityMonitor
from docklake.streaming.outages import ServiceOutages
from docklake.streaming.replay import replay

# Jobs that accept late data process the latest third of the history first, so current metrics are available sooner.
_NEWEST_FIRST_ORDER = (2, 0, 1)


def ingest_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archive as a stream and list the documents stored in the lake."""
    data = Dataset(spark, data_dir)
    output_dir = output or create_output_dir(spark, "stream")
    job = StreamingIngest(spark, output_dir, data.registry_path, f"{output_dir}/lake")
    replay(job, data.payloads.repartition(*RUN_KEY))
    return inventory.summarize_stored_documents(job.lake.read_feeds()).drop("null_ids")


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly counts of unreadable documents per feed."""
    # Limit shuffle partitions: the state is small, and each partition gets a state store that Spark never coalesces.
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    job = FeedHealth(session, output or create_output_dir(spark, "stream"))
    replay(job, Dataset(session, data_dir).payloads)
    return FeedHealth(spark, job.folder).result()


def stream_integrity_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each system's integrity metrics as rows arrive."""
    job = IntegrityMonitor(spark, output or create_output_dir(spark, "stream"))
    replay(job, Dataset(spark, data_dir).status, order=_NEWEST_FIRST_ORDER)
    return job.result()


def stream_hourly_availability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly availability per system, handling late and duplicate rows."""
    job = HourlyAvailability(spark, output or create_output_dir(spark, "stream"))
    replay(job, Dataset(spark, data_dir).status, order=_NEWEST_FIRST_ORDER)
    return job.result()


def stream_service_outages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize incoming status rows in which a station is not renting."""
    job = ServiceOutages(spark, output or create_output_dir(spark, "stream"))
    replay(job, Dataset(spark, data_dir).status, order=_NEWEST_FIRST_ORDER)
    return job.result()


def stream_stockout_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert when a station has been empty for two hours, and clear it when bikes are available again."""
    job = StockoutAlerts(spark, output or create_output_dir(spark, "stream"))
    replay(job, Dataset(spark, data_dir).status)
    return job.result()


def stream_capacity_breaches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report bike counts above station capacity using a stream-stream join of status and information."""
    data = Dataset(spark, data_dir)
    job = CapacityBreaches(spark, output or create_output_dir(spark, "stream"))
    replay(job, data.status, data.information, unit_seconds=SECONDS_PER_DAY)
    return job.result()
