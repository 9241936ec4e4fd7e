"""Ingest polled bike-share station feeds into a Parquet data lake with Spark, then validate and analyse the data."""

__version__ = "0.1.0"
