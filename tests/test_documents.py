"""Tests for parsing, validating and flattening documents. Malformed documents are intentional test data."""

import json
import random

from docklake.operators import documents
from docklake.operators.admission import examine
from docklake.operators.feed_audit import profile_station_fields
from docklake.operators.normalize import normalize
from docklake.schemas import (
    DISCOVERY,
    INFORMATION,
    INFORMATION_SCHEMA,
    STATUS,
    STATUS_SCHEMA,
)
from tests.builders import (
    START,
    at,
    payloads_from_bodies,
    payload,
    payload_table,
    station_body,
    values,
)
from tests.messy import (
    generate_discovery_document,
    build_json_object,
    generate_station_document,
)


def test_body_is_readable_only_if_it_is_a_single_strict_json_object(spark):
    expected_states = {
        "{}": "readable",
        ' \r\n{"a":1,"a":2}\t': "readable",
        "[{}]": "not_object",
        "null": "not_object",
        '"{}"': "not_object",
        None: "bad_json",
        "": "bad_json",
        "<html>": "bad_json",
        '{"a":': "bad_json",
        '{"a":1,}': "bad_json",
        '{"a":NaN}': "bad_json",
        "{} trailing": "bad_json",
        "{}{}": "bad_json",
        "{},1": "bad_json",
        "{}] trailing": "bad_json",
        "\ufeff{}": "bad_json",
    }
    profile_df = documents.profile_documents(
        payloads_from_bodies(spark, STATUS, expected_states)
    )
    assert values(profile_df, "state", order="snapshot_ts") == list(
        expected_states.values()
    )


def test_fuzzed_bodies_match_strict_parser_state_without_failing_the_job(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_expected_state(text):
        try:
            return (
                "readable"
                if isinstance(json.loads(text, parse_constant=reject_constant), dict)
                else "not_object"
            )
        except ValueError:
            return "bad_json"

    rng = random.Random(0)
    fuzz_tokens = [
        *'{}[],:"\\/-+.eE019 \t\n\x00\x0c\u00a0',
        "",
        "",
        "null",
        "true",
        "NaN",
        "\\u12",
        "/**/",
        "1e999",
    ]
    rows = []
    for minute in range(3_000):
        feed = rng.choice([DISCOVERY, STATUS, INFORMATION])
        text = (
            generate_discovery_document(rng)
            if feed == DISCOVERY
            else generate_station_document(rng, feed, minute)
        )
        offset = rng.choice([0, len(text), *rng.choices(range(len(text)), k=8)])
        rows.append(
            payload(
                feed,
                text[:offset]
                + rng.choice(fuzz_tokens)
                + text[offset + rng.randrange(3) :],
                at(minute),
            )
        )
    parse_errors = values(
        examine(payload_table(spark, rows)).select("snapshot_ts", "facts.*"),
        "snapshot_ts",
        "read_fault",
    )
    assert [error or "readable" for _, error in parse_errors] == [
        get_expected_state(row["body"]) for row in rows
    ]
    examine(payload_table(spark, rows)).write.format("noop").mode("append").save()


def test_pathological_values_are_coerced_like_other_invalid_values(spark):
    nested_array = "[" * 990 + "]" * 990
    pathological_values = [
        nested_array,
        '{"a":' * 990 + "1" + "}" * 990,
        r'{"\ud800":1,"\udc00":2,"?":3}',
        "1e99999999999",
        "9" * 900,
    ]
    fields = ["station_id", "num_bikes_available", "is_renting"]
    stations = [
        build_json_object([(name, value) for name in fields])
        for value in pathological_values
    ]
    payloads_df = payloads_from_bodies(
        spark, STATUS, [station_body(*stations), f'{{"last_updated":{nested_array}}}']
    )
    assert (
        values(normalize(payloads_df, STATUS), *fields[1:])
        == [(None, None)] * 3 + [(None, True)] * 2
    )
    assert values(documents.get_snapshot_keys(payloads_df), "fell_back") == [True, True]
    assert set(values(profile_station_fields(payloads_df), "json_type", "entries")) == {
        ("array", 1),
        ("object", 2),
        ("number", 2),
    }


def test_only_unpaired_surrogates_are_replaced(spark):
    high, low = r"\ud83d", r"\uDEB2"
    name = rf'"{high}{low} {high} {low}{high}{high}{low} \\ud83d \\{high} é\n"'
    info_df = normalize(
        payloads_from_bodies(spark, INFORMATION, [station_body(f'{{"name":{name}}}')]),
        INFORMATION,
    )
    assert values(info_df, "name") == ["🚲 ? ??🚲 \\ud83d \\? é\n"]


def test_fetch_error_takes_precedence_over_valid_body_and_duplicates_count_once(spark):
    row = payload(STATUS, station_body({"name": "é"}), fetch_error="")
    profile_df = documents.profile_documents(payload_table(spark, [row, row]))
    assert values(profile_df, "state", "station_entries") == [("fetch_failed", None)]


def test_snapshot_key_falls_back_to_fetch_time_but_feed_last_updated_does_not(spark):
    timestamps = [
        "1700000000",
        '"17"',
        "17.9",
        "0",
        "null",
        "true",
        '"2026-03-02T00:00:00Z"',
    ]
    keys_df = documents.get_snapshot_keys(
        payloads_from_bodies(
            spark, STATUS, [f'{{"last_updated":{ts}}}' for ts in timestamps]
        )
    )
    assert values(
        keys_df, "feed_last_updated", "feed_stamp", "fell_back", order="snapshot_ts"
    ) == [
        (1_700_000_000, 1_700_000_000, False),
        (17, 17, False),
        (17, 17, False),
        (0, at(3).timestamp(), True),
        *[(None, at(minute).timestamp(), True) for minute in (4, 5, 6)],
    ]


def test_status_document_is_rejected_if_any_station_is_invalid(spark):
    overflowing_vehicle_types = [{"vehicle_type_id": "ebike", "count": 2**30}] * 2
    expected_results = {
        "{}": ("valid", 0),
        '{"data":{}}': ("valid", 0),
        station_body(
            {}, {"num_bikes_available": 2**31 - 1, "last_reported": 2**40, "name": 5}
        ): ("valid", 2),
        station_body({"num_ebikes_available": None, "vehicle_types_available": [1]}): (
            "valid",
            1,
        ),
        station_body({"num_bikes_available": 2**70}): ("valid", 1),
        '{"data":null}': ("bad_shape", None),
        '{"data":{"stations":null}}': ("bad_shape", None),
        '{"data":{"stations":{}}}': ("bad_shape", None),
        station_body({"num_bikes_available": 2**31}, "null"): ("bad_shape", None),
        station_body({"vehicle_types_available": [1]}): ("bad_shape", None),
        station_body({}, {"num_docks_disabled": "3000000000"}): ("bad_value", None),
        station_body({"vehicle_types_available": overflowing_vehicle_types}): (
            "bad_value",
            None,
        ),
    }
    result_df = documents.get_validation_results(
        payloads_from_bodies(spark, STATUS, expected_results)
    )
    assert values(result_df, "verdict", "station_rows", order="snapshot_ts") == list(
        expected_results.values()
    )


def test_information_fields_must_be_compatible_with_column_types(spark):
    expected_results = {
        station_body(
            {"name": None, "lat": True, "lon": 2, "capacity": "many", "region_id": []}
        ): "valid",
        station_body(
            {"num_bikes_available": 2**31, "vehicle_types_available": [1]}
        ): "valid",
        station_body({"lat": "1.5"}): "bad_value",
        station_body({"name": [{"text": "Quay"}]}): "bad_value",
        station_body({"station_type": 1}): "bad_value",
        station_body({"capacity": -(2**31) - 1}): "bad_value",
    }
    result_df = documents.get_validation_results(
        payloads_from_bodies(spark, INFORMATION, expected_results)
    )
    assert values(result_df, "verdict", order="snapshot_ts") == list(
        expected_results.values()
    )


def test_status_rows_are_coerced_but_not_cleaned(spark):
    stations = [
        {"station_id": 42},
        {"station_id": 42},
        '{"num_bikes_available":7,"num_bikes_available":-1}',
    ]
    status_df = normalize(
        payloads_from_bodies(
            spark,
            STATUS,
            [station_body(*stations, tick=1_700_000_000), station_body(tick=1)],
        ),
        STATUS,
    )
    assert status_df.schema.simpleString() == STATUS_SCHEMA.simpleString()
    assert values(
        status_df,
        "station_id",
        "num_bikes_available",
        "num_ebikes_available",
        "feed_last_updated",
    ) == [
        (None, -1, None, 1_700_000_000),
        ("42", None, None, 1_700_000_000),
        ("42", None, None, 1_700_000_000),
    ]


def test_information_fields_not_in_schema_are_dropped(spark):
    station = {
        "station_id": "a",
        "name": " Main St",
        "lat": 1.0,
        "lon": False,
        "capacity": "20",
        "has_kiosk": True,
    }
    info_df = normalize(
        payloads_from_bodies(
            spark, INFORMATION, [station_body({**station, "region_id": 7})]
        ),
        INFORMATION,
    )
    assert info_df.schema.simpleString() == INFORMATION_SCHEMA.simpleString()
    assert values(info_df, *info_df.columns) == [
        ("town", START, "a", " Main St", 1.0, 0.0, 20, "7", None)
    ]
