"""Replay historical data through a streaming job to backfill its tables or test it before going live."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from docklake.operators.periods import split_by_time
from docklake.session import run_concurrently
from docklake.sources import files
from docklake.streaming.base import StreamJob, read_file_stream


def replay(
    job: StreamJob,
    *input_dfs: DataFrame,
    order: Sequence[int] = (0, 1, 2),
    unit_seconds: int = 1,
) -> None:
    """Replay ``input_dfs``, one per input stream, through a new job in slices with equal numbers of timestamps.

    Slices are published in ``order``, which lists each index once, and are split only at ``unit_seconds`` boundaries.
    For each slice, the job resumes from its checkpoint, processes it as one batch and stops, like a scheduled run.
    """
    spark = job.spark
    landing_dirs = [f"{job.folder}/landing-{index}" for index in range(len(input_dfs))]
    write_tasks = []
    for df, landing_dir in zip(input_dfs, landing_dirs):
        slices = split_by_time(df, len(order), unit_seconds)
        write_tasks += [
            partial(slices[index].write.parquet, f"{landing_dir}/_{index}")
            for index in order
        ]
    run_concurrently(spark, *write_tasks)
    for index in order:
        for landing_dir in landing_dirs:
            files.publish(spark, f"{landing_dir}/_{index}", f"{landing_dir}/{index}")
        job.drain(
            *[
                read_file_stream(spark, landing_dir, df.schema)
                for df, landing_dir in zip(input_dfs, landing_dirs)
            ]
        )
