"""Tests for polling against stubbed publishers. No network access is required."""

import io

import pytest

from docklake.jobs.ingest import ingest_archive
from docklake.jobs.poll import poll
from docklake.schemas import DISCOVERY, INFORMATION, REGISTRY_SCHEMA, STATUS
from docklake.sources import web
from docklake.sources.lake import QUARANTINE, Lake
from docklake.sources.tables import read_payloads, read_registry
from tests.builders import at, discovery_body, write_parquet_file, station_body, values


def test_poll_archives_complete_runs_and_isolates_publisher_failures(spark, tmp_path):
    responses = {
        "https://town.example": discovery_body(STATUS, INFORMATION, "alerts"),
        f"https://feeds.example/{STATUS}": station_body({"station_id": 1}),
        f"https://feeds.example/{INFORMATION}": station_body({"station_id": 1}),
    }

    def fake_get(url):
        if url not in responses:
            raise TimeoutError("no answer")
        return responses[url]

    systems = [
        {
            "system_key": key,
            "discovery_url": f"https://{key}.example",
            "enabled": key != "paused",
        }
        for key in ("town", "dead", "paused")
    ]
    registry = write_parquet_file(tmp_path / "registry", REGISTRY_SCHEMA, systems)
    archive = str(tmp_path / "archive")
    lake = Lake(spark, str(tmp_path / "lake"))
    poll(read_registry(spark, registry), archive, lake, get=fake_get, now=at(0))
    ingest_archive(spark, archive, registry, lake.root)
    poll(
        read_registry(spark, registry),
        archive,
        lake,
        ["town"],
        get=fake_get,
        now=at(30),
    )

    assert values(lake.read(STATUS), "system_key", "station_id") == [("town", "1")]
    assert values(lake.read(QUARANTINE), "system_key", "fetch_error") == [
        ("dead", "TimeoutError: no answer")
    ]
    assert values(
        read_payloads(spark, archive).filter("system_key = 'town'"),
        "snapshot_ts",
        "feed_name",
    ) == [
        (at(0), DISCOVERY),
        (at(0), INFORMATION),
        (at(0), STATUS),
        (at(30), DISCOVERY),
        (at(30), STATUS),
    ]


@pytest.mark.parametrize(
    "url", ["file:///var/log/syslog", "ftp://feeds.example/status", ""]
)
def test_http_get_rejects_non_http_urls(url):
    with pytest.raises(ValueError, match="not an HTTP address"):
        web.http_get(url)


def test_http_get_sets_user_agent_and_timeout_and_strips_bom(monkeypatch):
    def fake_urlopen(request, timeout):
        return io.BytesIO(
            f"\ufeff{request.get_header('User-agent')} {timeout}".encode()
        )

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    assert web.http_get("https://feeds.example", 5, "tester") == "tester 5"
