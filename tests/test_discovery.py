import json

from docklake.operators import discovery
from docklake.schemas import DISCOVERY, INFORMATION, STATUS
from tests.builders import (
    at,
    payloads_from_bodies,
    discovery_body,
    payload,
    payload_table,
    values,
)


def make_feed_listing(label):
    return {"feeds": [{"name": STATUS, "url": label}]}


def test_feed_list_precedence_is_flat_then_english_then_document_order(spark):
    cases = [
        ({"en": make_feed_listing("en")}, "en"),
        (make_feed_listing("flat"), "flat"),
        ({"fr": make_feed_listing("fr")}, "fr"),
        ({"en": make_feed_listing("en"), **make_feed_listing("flat")}, "flat"),
        ({"en": make_feed_listing("en"), "feeds": None}, "en"),
        ({"en-US": make_feed_listing("en-US"), "en": make_feed_listing("en")}, "en"),
        ({"fr": make_feed_listing("fr"), "en-US": make_feed_listing("en-US")}, "en-US"),
        (
            {
                "sv": {},
                "fr": make_feed_listing("fr"),
                "de": make_feed_listing("de"),
                "EN": make_feed_listing("EN"),
                "en": "soon",
            },
            "fr",
        ),
        ({"en": {}, "fr": make_feed_listing("fr")}, None),
        ({"feeds": [], "en": make_feed_listing("en")}, None),
        ({}, None),
        (None, None),
    ]
    entries_df = discovery.extract_feed_entries(
        payloads_from_bodies(
            spark, DISCOVERY, [json.dumps({"data": data}) for data, _ in cases]
        )
    )
    assert values(entries_df, "snapshot_ts", "source", "url") == [
        (at(minute), source, source)
        for minute, (_, source) in enumerate(cases)
        if source
    ]


def test_uses_url_from_last_complete_entry_even_if_null(spark):
    feeds = [
        {"name": "a", "url": "first"},
        {"name": "a", "url": "second"},
        {"name": "a"},
        {"name": "b", "url": "first"},
        {"name": "b", "url": None},
        {"name": None, "url": "nameless"},
        {"url": "incomplete"},
        "c",
    ]
    catalogue_df = discovery.build_feed_catalogues(
        payloads_from_bodies(spark, DISCOVERY, [json.dumps({"data": {"feeds": feeds}})])
    )
    assert values(catalogue_df, "name", "url") == [
        (None, "nameless"),
        ("a", "second"),
        ("b", None),
    ]


def test_run_without_discovery_reports_both_feeds_missing(spark):
    rows = [
        payload(DISCOVERY, discovery_body(STATUS, INFORMATION), at(0)),
        payload(DISCOVERY, discovery_body(STATUS, "alerts", "Zones", "alerts"), at(1)),
        payload(STATUS, discovery_body(STATUS, INFORMATION), at(2)),
    ]
    missing_feeds_df = discovery.find_runs_missing_feeds(payload_table(spark, rows))
    assert values(
        missing_feeds_df, "snapshot_ts", "lacks_status", "lacks_information", "offered"
    ) == [
        (at(1), False, True, "Zones,alerts,station_status"),
        (at(2), True, True, ""),
    ]
