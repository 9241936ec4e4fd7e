"""Hourly counts of unreadable documents per feed, updated as documents arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from docklake.functions.clock import utc_date, utc_hour
from docklake.operators import documents
from docklake.schemas import DATE, DOCUMENT_KEY, INT, STRING, TIMESTAMP, table_schema
from docklake.streaming.hourly import HourlyJob

_FEED_SCHEMA = table_schema(system_key=STRING, feed_name=STRING)


class FeedHealth(HourlyJob):
    """Maintains a dashboard table of document, unreadable and fetch failure counts per feed and UTC hour.

    Each document is counted exactly once, regardless of its date or arrival time.
    """

    fact_schema = table_schema(
        _FEED_SCHEMA, snapshot_ts=TIMESTAMP, state=STRING, date=DATE
    )
    hour_schema = table_schema(
        _FEED_SCHEMA,
        hour_ts=TIMESTAMP,
        documents=INT,
        unreadable=INT,
        fetch_failures=INT,
        date=DATE,
    )

    def transform(self, payloads_df: DataFrame) -> DataFrame:
        return documents.parse(payloads_df).select(*DOCUMENT_KEY, "state", utc_date())

    def fold(self, facts_df: DataFrame) -> DataFrame:
        return facts_df.distinct()

    def summarise(self, facts_df: DataFrame) -> DataFrame:
        state = col("state")
        return (
            self.fold(facts_df)
            .groupBy("system_key", "feed_name", utc_hour())
            .agg(
                count("*").alias("documents"),
                count_if(state != documents.READABLE).alias("unreadable"),
                count_if(state == "fetch_failed").alias("fetch_failures"),
            )
        )
