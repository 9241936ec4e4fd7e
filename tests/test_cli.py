import json

import pytest

from docklake import cli
from docklake.schemas import PAYLOAD_SCHEMA, REGISTRY_SCHEMA, REPAIR_SCHEMA, STATUS
from tests.builders import ABSENT, at, write_parquet_file, run, station_body, values


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that passes ``--<name>=<tmp_path>/<name>`` for each name in ``folders``."""
    write_parquet_file(
        tmp_path / "registry",
        REGISTRY_SCHEMA,
        [{"system_key": "town"}, {"system_key": "trial", "enabled": False}],
    )
    trial_payloads = run(at(0), 1, "trial", **{STATUS: ABSENT}) + run(
        at(1), 2, "trial", **{STATUS: station_body({})}
    )
    write_parquet_file(
        tmp_path / "archive",
        PAYLOAD_SCHEMA,
        run(at(0), 1) + run(at(30), 2) + trial_payloads,
    )

    def run_cli(*args, folders):
        return cli.main(
            [*args, *[f"--{name}={tmp_path / name}" for name in folders.split()]]
        )

    return run_cli


def test_exit_code_distinguishes_failed_runs_from_failed_checks(command, capsys):
    ingest_folders = "archive registry lake"
    assert command("ingest", "--system=nowhere", folders=ingest_folders) == cli.REFUSED
    assert (
        command("check", "--as-of=2026-03-02T00:00", folders="lake reports")
        == cli.CHECKS_FAILED
    )
    assert command("query", "payload_scan", folders="data output") == cli.REFUSED
    assert command("ingest", "--retry-failed", folders=ingest_folders) == cli.OK
    assert command("gate", folders="lake") == cli.OK
    exit_code = command(
        "cycle",
        "--system=trial",
        "--as-of=2026-03-02T01:00",
        folders=f"{ingest_folders} reports",
    )
    assert exit_code == cli.RUNS_FAILED + cli.CHECKS_FAILED

    capsys.readouterr()
    assert command("report", folders="reports") == cli.OK
    report = json.loads(capsys.readouterr().out)
    assert [check["observed"] for check in report["checks"]] == [3, 0, 1, 30, 2]


def test_streamed_lake_can_be_queried_monitored_and_compacted(spark, command, tmp_path):
    assert command("stream", folders="archive registry lake state") == cli.OK
    assert command("compact", folders="lake target") == cli.OK
    args_by_column = {
        "row_count": [
            "watch",
            "integrity",
            f"--lake={tmp_path}/lake",
            f"--state={tmp_path}/watch",
        ],
        "n": [
            "sql",
            "SELECT count(*) AS n FROM raw_station_status",
            f"--lake={tmp_path}/target",
        ],
        "snapshots": ["query", "hourly_coverage", f"--data={tmp_path}/lake"],
    }
    for column, args in args_by_column.items():
        assert cli.main([*args, f"--save={tmp_path / column}"]) == cli.OK
        assert values(spark.read.parquet(str(tmp_path / column)), column) == [2]


def test_scheduled_cycle_reads_only_new_files_and_repairs_resolve_failures(
    spark, command, tmp_path, capsys
):
    def run_cycle():
        exit_code = command(
            "cycle",
            "--as-of=2026-03-02T01:00",
            folders="archive registry lake reports checkpoint",
        )
        return exit_code, json.loads(capsys.readouterr().out.splitlines()[0])["runs"]

    assert run_cycle() == (cli.OK, 2)
    # Corrupt the first file so that any attempt to reread it fails.
    (tmp_path / "archive/0.parquet").write_bytes(b"PAR1")
    write_parquet_file(
        tmp_path / "archive", PAYLOAD_SCHEMA, run(at(days=-9), 3, **{STATUS: ABSENT})
    )
    assert run_cycle() == (cli.RUNS_FAILED, 1)

    write_parquet_file(
        tmp_path / "late", PAYLOAD_SCHEMA, run(at(days=-9), 3, **{STATUS: ABSENT})
    )
    write_parquet_file(
        tmp_path / "repairs",
        REPAIR_SCHEMA,
        [{**row, "repaired_ts": at()} for row in run(at(days=-9), 3)],
    )
    assert command("failures", folders="lake save") == cli.OK
    assert values(spark.read.parquet(str(tmp_path / "save")), "reason") == [
        "no_document"
    ]
    assert (
        command("replay", f"--archive={tmp_path}/late", folders="repairs lake")
        == cli.OK
    )
    assert (
        command("upkeep", "--as-of=2026-03-02T01:00", folders="lake reports target")
        == cli.OK
    )
    assert command("mart", folders="lake registry mart") == cli.OK


def test_poll_uses_registry_request_settings_unless_overridden(
    spark, tmp_path, monkeypatch
):
    pytest.importorskip("yaml")
    registry_path = tmp_path / "registry.yaml"
    request_settings = []
    registry_path.write_text(
        "user_agent: collector/2\nrequest_timeout_seconds: 7\nsystems:\n  - {key: town}\n"
    )
    monkeypatch.setattr(
        cli.poll, "poll", lambda *_, get: request_settings.append(get.keywords)
    )
    for extra_args in ([], ["--timeout=2.5"]):
        cli.main(
            [
                "poll",
                f"--registry={registry_path}",
                f"--archive={tmp_path}/archive",
                f"--lake={tmp_path}/lake",
                *extra_args,
            ]
        )
    assert request_settings == [
        {"user_agent": "collector/2", "timeout_seconds": seconds}
        for seconds in (7, 2.5)
    ]
