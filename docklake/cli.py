"""Command-line entry points for a scheduler: ``python -m docklake <command>``.

The exit code is 0 on success, 1 if any run failed to load, 2 if the command was rejected before writing
anything, and 4 if an integrity check of severity ``error`` failed. ``cycle`` sums 1 and 4 if both apply.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docklake import plans
from docklake.jobs import checks, compaction, ingest, mart, poll, repairs, upkeep
from docklake.operators.registry import SelectionError
from docklake.schemas import FEED_SCHEMAS, INFORMATION, PAYLOAD_SCHEMA, STATUS
from docklake.session import get_session
from docklake.sources.compacted import open_lake
from docklake.sources.lake import Lake
from docklake.sources.reports import ReportStore
from docklake.sources.tables import read_registry, read_request_settings
from docklake.sources.web import http_get
from docklake.streaming.alerts import StockoutAlerts
from docklake.streaming.availability import HourlyAvailability
from docklake.streaming.base import read_file_stream
from docklake.streaming.breaches import CapacityBreaches
from docklake.streaming.current import CurrentState
from docklake.streaming.health import FeedHealth
from docklake.streaming.ingest import StreamingIngest
from docklake.streaming.monitor import IntegrityMonitor
from docklake.streaming.outages import ServiceOutages

OK = 0
RUNS_FAILED = 1
REFUSED = 2
CHECKS_FAILED = 4

# Streaming jobs that read from the lake, with their source tables.
_STREAMING_JOBS = {
    "current": (CurrentState, [STATUS]),
    "availability": (HourlyAvailability, [STATUS]),
    "stockouts": (StockoutAlerts, [STATUS]),
    "outages": (ServiceOutages, [STATUS]),
    "integrity": (IntegrityMonitor, [STATUS]),
    "breaches": (CapacityBreaches, [STATUS, INFORMATION]),
}

_OPTIONS = {
    "--archive": {
        "required": True,
        "help": "Parquet file or folder of landed feed documents",
    },
    "--registry": {
        "required": True,
        "help": "the registry of systems, as Parquet or YAML",
    },
    "--lake": {"required": True, "help": "the lake's root folder"},
    "--reports": {"required": True, "help": "folder of the JSON reports"},
    "--state": {
        "required": True,
        "help": "folder for the stream's checkpoint and tables",
    },
    "--target": {"required": True, "help": "folder of the compacted editions"},
    "--data": {"required": True, "help": "a dataset folder or a lake"},
    "--system": {
        "action": "append",
        "default": [],
        "help": "load this system, even if disabled; repeatable",
    },
    "--retry-failed": {
        "action": "store_true",
        "help": "try the runs that failed before again",
    },
    "--date": {
        "action": "append",
        "type": date.fromisoformat,
        "help": "load only this UTC fetch date; repeatable",
    },
    "--repairs": {
        "required": True,
        "help": "Parquet file or folder of documents that were handed in again",
    },
    "--checkpoint": {
        "help": "folder that remembers the archive's files, so that only new ones are read"
    },
    "--mart": {"required": True, "help": "folder of the station days' editions"},
    "--user-agent": {
        "help": "how requests name the client, instead of the registry's user_agent"
    },
    "--timeout": {
        "type": float,
        "help": "seconds to wait, instead of the registry's request_timeout_seconds",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time to measure freshness at, UTC by default",
    },
    "--every": {
        "nargs": "?",
        "const": "30 minutes",
        "help": "keep running at this interval, 30 minutes by default",
    },
    "--table": {"choices": list(FEED_SCHEMAS), "default": STATUS},
    "--output": {
        "help": "where a query that stores a table, a model or reports keeps them"
    },
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
    "job": {"choices": list(_STREAMING_JOBS)},
    "name": {
        "choices": sorted(plans.catalog()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "statement": {
        "help": "Spark SQL over raw_station_status and raw_station_information"
    },
}


def _cmd_poll(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fetch one snapshot of each system into the archive."""
    overrides = {"user_agent": args.user_agent, "timeout_seconds": args.timeout}
    settings = read_request_settings(spark, args.registry) | {
        name: value for name, value in overrides.items() if value
    }
    registry = read_registry(spark, args.registry)
    lake = Lake(spark, args.lake)
    poll.poll(
        registry, args.archive, lake, args.system, get=partial(http_get, **settings)
    )
    return OK


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load an archive of feed documents into the lake."""
    paths = args.archive, args.registry, args.lake
    return _report_load_result(
        ingest.ingest_archive(spark, *paths, args.system, args.retry_failed, args.date)
    )


def _cmd_replay(spark: SparkSession, args: argparse.Namespace) -> int:
    """Retry failed runs that have newly resubmitted documents."""
    replay_result = repairs.replay_archive(spark, args.archive, args.repairs, args.lake)
    print(json.dumps(asdict(replay_result)))
    return RUNS_FAILED if replay_result.open_failures else OK


def _cmd_failures(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the runs whose last attempt failed. Their documents are included only with --save."""
    failures = ingest.open_failures(Lake(spark, args.lake))
    return _output_result(failures if args.save else failures.drop("body"), args.save)


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Incrementally load newly landed files, once or at an interval."""
    job = StreamingIngest(spark, args.state, args.registry, args.lake, args.system)
    job.start(
        read_file_stream(spark, args.archive, PAYLOAD_SCHEMA), every=args.every
    ).awaitTermination()
    return _report_load_result(job.loaded)


def _cmd_check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the integrity checks and store their report."""
    return _report_validation_result(
        checks.check_lake(spark, args.lake, args.reports, args.as_of)
    )


def _cmd_cycle(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load an archive and then validate the lake."""
    if args.checkpoint:
        job = StreamingIngest(
            spark, args.checkpoint, args.registry, args.lake, args.system
        )
        job.drain(read_file_stream(spark, args.archive, PAYLOAD_SCHEMA))
        return _report_load_result(job.loaded) + _cmd_check(spark, args)
    load_result, validation = checks.ingest_and_check(
        spark,
        args.archive,
        args.registry,
        args.lake,
        args.reports,
        args.as_of,
        args.system,
    )
    return _report_load_result(load_result) + _report_validation_result(validation)


def _cmd_gate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data quality gate on the lake and list the systems that fail a check."""
    validation = checks.check_systems(
        open_lake(spark, args.lake).read(STATUS), args.as_of
    )
    _output_result(
        validation.findings.filter("scope = 'lake' OR failed_checks != ''"), args.save
    )
    return OK if validation.passed else CHECKS_FAILED


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print the latest integrity report as JSON."""
    print(ReportStore(spark, args.reports).latest_json() or "null")
    return OK


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Refresh the compacted copy of a lake table. The target directory can be read as a lake."""
    return _report_compaction_result(
        compaction.compact(Lake(spark, args.lake), args.target, args.table)
    )


def _cmd_upkeep(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate the status table, refresh its compacted copy and compute totals per compacted partition."""
    validation, result = upkeep.check_and_compact(
        Lake(spark, args.lake), args.reports, args.target, args.as_of
    )
    return (
        _report_compaction_result(result)
        + _output_result(upkeep.compute_daily_totals(result.edition), args.save)
        + _report_validation_result(validation)
    )


def _cmd_mart(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish one clean, enriched row per station and local day."""
    lake = open_lake(spark, args.lake)
    status, information = (
        lake.read(table).select(schema.names) for table, schema in FEED_SCHEMAS.items()
    )
    return _output_result(
        mart.build_station_days(
            status, information, read_registry(spark, args.registry), args.mart
        ),
        None,
    )


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on the lake's new files, once or at an interval."""
    job_class, tables = _STREAMING_JOBS[args.job]
    job = job_class(spark, args.state)
    lake = Lake(spark, args.lake)
    streams = [
        read_file_stream(spark, lake.path(table), FEED_SCHEMAS[table])
        for table in tables
    ]
    job.start(*streams, every=args.every).awaitTermination()
    if isinstance(job, StockoutAlerts):
        print(json.dumps({"passed_over_rows": job.passed_over().count()}))
    return _output_result(job.result(), args.save)


def _cmd_health(spark: SparkSession, args: argparse.Namespace) -> int:
    """Update the hourly counts of malformed documents, once or at an interval."""
    job = FeedHealth(spark, args.state)
    job.start(
        read_file_stream(spark, args.archive, PAYLOAD_SCHEMA), every=args.every
    ).awaitTermination()
    return _output_result(job.result(), args.save)


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run SQL over the lake's two views."""
    return _output_result(open_lake(spark, args.lake).sql(args.statement), args.save)


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named query."""
    query = plans.catalog()[args.name]
    if args.output is None:
        return _output_result(query(spark, args.data), args.save)
    if "output" not in inspect.signature(query).parameters:
        return _reject_command(f"{args.name} takes no --output")
    return _output_result(query(spark, args.data, output=args.output), args.save)


def _reject_command(reason: object) -> int:
    print(f"docklake: {reason}", file=sys.stderr)
    return REFUSED


def _report_load_result(result: ingest.LoadResult) -> int:
    print(json.dumps(asdict(result)))
    return RUNS_FAILED if result.failed_runs else OK


def _report_compaction_result(result: compaction.CompactionResult) -> int:
    print(
        json.dumps(
            {
                "editions": result.edition.pinned,
                "rewritten_partitions": result.rewritten,
            }
        )
    )
    return OK


def _report_validation_result(result: checks.ValidationResult) -> int:
    result.findings.show(truncate=False)
    return OK if result.passed else CHECKS_FAILED


def _output_result(result: DataFrame, output_dir: str | None) -> int:
    if output_dir:
        result.write.parquet(output_dir, compression="zstd")
    else:
        result.show(truncate=False)
    return OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docklake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], int],
        *options: str,
    ) -> None:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    load_options = ("--archive", "--registry", "--lake", "--system")
    add_command("poll", _cmd_poll, *load_options, "--user-agent", "--timeout")
    add_command("ingest", _cmd_ingest, *load_options, "--retry-failed", "--date")
    add_command("replay", _cmd_replay, "--archive", "--repairs", "--lake")
    add_command("failures", _cmd_failures, "--lake", "--save")
    add_command("stream", _cmd_stream, *load_options, "--state", "--every")
    add_command("check", _cmd_check, "--lake", "--reports", "--as-of")
    add_command(
        "cycle", _cmd_cycle, *load_options, "--reports", "--as-of", "--checkpoint"
    )
    add_command("gate", _cmd_gate, "--lake", "--as-of", "--save")
    add_command("report", _cmd_report, "--reports")
    add_command("compact", _cmd_compact, "--lake", "--target", "--table")
    add_command(
        "upkeep", _cmd_upkeep, "--lake", "--reports", "--target", "--as-of", "--save"
    )
    add_command("mart", _cmd_mart, "--lake", "--registry", "--mart")
    add_command("watch", _cmd_watch, "job", "--lake", "--state", "--every", "--save")
    add_command("health", _cmd_health, "--archive", "--state", "--every", "--save")
    add_command("sql", _cmd_sql, "statement", "--lake", "--save")
    add_command("query", _cmd_query, "name", "--data", "--output", "--save")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    try:
        return args.run(get_session(), args)
    except SelectionError as error:
        return _reject_command(error)
