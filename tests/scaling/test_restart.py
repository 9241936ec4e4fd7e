"""Tests for resuming an interrupted load. Malformed documents are intentional test data."""

import pytest

from docklake.jobs import ingest, parsing
from docklake.jobs.ingest import LoadResult
from docklake.operators import admission, joins
from docklake.schemas import STATUS
from docklake.sources.lake import QUARANTINE, Lake
from tests.builders import at, payload_table, registry_table, run, values

ARCHIVE = run(at(0), 1) + run(at(1), **{STATUS: "<html>"})


class InterruptedLake(Lake):
    def write(self, table, df):
        if table == STATUS:
            raise InterruptedError
        super().write(table, df)


def load(lake, rows):
    return ingest.load(
        lake, payload_table(lake.spark, rows), registry_table(lake.spark, town=None)
    )


def create_lake_after_interrupted_load(spark, root):
    with pytest.raises(InterruptedError):
        load(InterruptedLake(spark, str(root)), ARCHIVE)
    return Lake(spark, str(root))


@pytest.mark.parametrize("broadcast_limit", ["1", "1000000"])
def test_resumed_load_does_not_reparse_documents(
    spark, tmp_path, monkeypatch, settings, broadcast_limit
):
    settings({joins.BROADCAST_LIMIT_SETTING: broadcast_limit})
    lake = create_lake_after_interrupted_load(spark, tmp_path / "lake [1]")
    monkeypatch.setattr(
        admission, "examine", lambda payloads: pytest.fail("parsed again")
    )
    assert load(lake, ARCHIVE) == LoadResult(
        runs=2, failed_runs=1, status_rows=1, info_rows=1
    )
    assert values(lake.read(STATUS), "snapshot_ts") == [at(0)]
    assert values(lake.read(QUARANTINE), "body") == ["<html>"]


def test_resumed_load_picks_up_document_changed_after_interruption(spark, tmp_path):
    lake = create_lake_after_interrupted_load(spark, tmp_path)
    stale_cache_dirs = list(tmp_path.glob("_parsed-*"))
    assert load(lake, run(at(0), 1) + run(at(1), 2)).failed_runs == 0
    assert values(lake.read(STATUS), "feed_last_updated") == [1, 2]
    assert list(tmp_path.glob("_parsed-*")) == stale_cache_dirs


def test_version_change_invalidates_parsed_documents(spark, tmp_path, monkeypatch):
    lake = create_lake_after_interrupted_load(spark, tmp_path)
    original_examine = admission.examine
    parsed_counts = []
    monkeypatch.setattr(parsing, "__version__", "next")
    monkeypatch.setattr(
        admission,
        "examine",
        lambda payloads: parsed_counts.append(payloads.count())
        or original_examine(payloads),
    )
    load(lake, ARCHIVE)
    assert parsed_counts == [len(ARCHIVE)]
