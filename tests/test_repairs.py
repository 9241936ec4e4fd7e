"""Tests for replaying repaired documents. Malformed documents are intentional test inputs."""

import json
import random

from docklake.jobs import ingest, repairs
from docklake.schemas import DISCOVERY, INFORMATION, REPAIR_SCHEMA, STATUS
from docklake.sources.lake import Lake
from tests.builders import (
    ABSENT,
    at,
    read_data_files,
    discovery_body,
    payload,
    payload_table,
    run,
    station_body,
    table,
    values,
)

FEEDS = [DISCOVERY, STATUS, INFORMATION]


def make_repair_row(feed, body, ts, handed_in=1, system="town"):
    return payload(feed, body, ts, system, repaired_ts=at(days=handed_in))


def loaded(spark, lake_dir, rows):
    lake = Lake(spark, str(lake_dir))
    payloads = payload_table(spark, rows)
    ingest.load(lake, payloads, payloads.select("system_key"))
    return lake, lambda handed_in: repairs.replay(
        lake, payloads, table(spark, REPAIR_SCHEMA, handed_in)
    )


def attempt(documents, system, seen_keys):
    """Compute the expected outcome of a single run, adding the keys it stores to `seen_keys`.

    Return the row count and skipped flag per station feed, then the failed step, reason and failed body's length.
    """
    outcome = []
    for feed in FEEDS:
        body = documents.get(feed)
        if feed == INFORMATION and system in seen_keys:
            outcome += [0, True]
            continue
        if feed != DISCOVERY and feed not in documents[DISCOVERY]:
            reason = "not_listed"
        else:
            reason = (
                "no_document"
                if feed not in documents
                else "bad_json" if body in (None, "<html>") else None
            )
        if reason is None and feed != DISCOVERY:
            stations = json.loads(body)["data"]["stations"]
            key = (
                (system, json.loads(body)["last_updated"]) if feed == STATUS else system
            )
            if key in seen_keys:
                outcome += [0, True]
            elif None in stations:
                reason = "bad_shape"
            else:
                seen_keys.add(key)
                outcome += [len(stations), False]
        if reason:
            return *[*outcome, 0, False, 0, False][:4], feed, reason, body and len(body)
    return *outcome, None, None, None


def test_attempt_history_matches_sequential_processing(spark, tmp_path):
    rng = random.Random(1)

    def make_body(feed):
        if rng.random() < 0.25:
            return rng.choice([None, "<html>"])
        if feed == DISCOVERY:
            return discovery_body(
                *rng.sample([STATUS, INFORMATION], rng.choice([1, 2, 2, 2, 2]))
            )
        return station_body(
            *rng.choice([["null"], [], [{}], [{}, {}]]), tick=rng.randint(1, 4)
        )

    runs = [(at(minute), f"system {rng.randrange(100)}") for minute in range(500)]
    archive = {
        key: {
            feed: make_body(feed) for feed in rng.sample(FEEDS, rng.choice([2, 3, 3]))
        }
        for key in runs[20:]
    }
    versions = [
        (key, feed, make_body(feed), day)
        for key in runs
        for feed in FEEDS
        for day in (1, 2)
    ]
    versions = [version for version in versions if rng.random() < 0.4]

    seen_keys, expected = set(), []
    first_attempts = {
        key: attempt(documents, key[1], seen_keys) for key, documents in archive.items()
    }
    for key, outcome in first_attempts.items():
        latest_repairs = {
            feed: body for run_key, feed, body, _ in versions if run_key == key
        }
        should_retry = bool(outcome[4] and latest_repairs)
        expected.append(
            (key[1], key[0], 1, *outcome, bool(outcome[4]) and not should_retry)
        )
        if should_retry:
            retained_status = (
                {STATUS: archive[key][STATUS]} if outcome[4] == INFORMATION else {}
            )
            outcome = attempt(
                archive[key] | latest_repairs | retained_status, key[1], seen_keys
            )
            expected.append((key[1], key[0], 2, *outcome, bool(outcome[4])))

    lake, replay = loaded(
        spark,
        tmp_path,
        [payload(*pair, *key) for key in archive for pair in archive[key].items()],
    )
    repair_rows = [
        make_repair_row(feed, body, ts, day, system)
        for (ts, system), feed, body, day in versions
    ] * 2
    files_before = read_data_files(lake.root)
    assert replay(repair_rows).open_failures == sum(row[-1] for row in expected)
    history = ingest.get_attempt_history(lake)
    files_after = read_data_files(lake.root)
    assert values(history, *history.columns) == sorted(expected)
    assert lake.read(STATUS).count() == sum(row[3] for row in expected)
    assert replay(repair_rows).loaded == ingest.LoadResult()
    assert (
        files_before.items() < files_after.items() == read_data_files(lake.root).items()
    )


def test_newer_repairs_trigger_third_attempt_that_preserves_loaded_status(
    spark, tmp_path
):
    lake, replay = loaded(
        spark, tmp_path, run(at(), **{STATUS: "<html>", INFORMATION: ABSENT})
    )
    earlier = [make_repair_row(STATUS, station_body({}, tick=1), at())]
    later = [
        make_repair_row(feed, station_body({}, {}, tick=2), at(), handed_in=2)
        for feed in (STATUS, INFORMATION)
    ]
    assert [replay(rows).open_failures for rows in (earlier, earlier + later)] == [1, 0]
    assert values(
        ingest.get_attempt_history(lake),
        "attempt",
        "status_rows",
        "status_skipped",
        "info_rows",
        "reason",
    ) == [
        (1, 0, False, 0, "bad_json"),
        (2, 1, False, 0, "no_document"),
        (3, 0, True, 2, None),
    ]
