"""Table-driven tests for type coercion of raw JSON values."""

import json
import random

import pytest
from pyspark.sql.functions import concat, explode, lit, parse_json, variant_get

from docklake.functions import coercion
from docklake.functions.identifiers import stringify_ids
from docklake.operators.normalize import parse_ebike_counts, parse_ids
from docklake.schemas import INFORMATION, STATUS
from tests.builders import payloads_from_bodies, station_body, values

# Maps JSON text to the expected (flag, integer, identifier).
COERCION_CASES = {
    "null": (None, None, None),
    "true": (True, None, "True"),
    "false": (False, None, "False"),
    "0": (False, 0, "0"),
    "1": (True, 1, "1"),
    "42": (True, 42, "42"),
    "42.0": (True, 42, "42.0"),
    "0.4": (True, 0, "0.4"),
    "-3.7": (True, -3, "-3.7"),
    "1e1": (True, 10, "10.0"),
    "3000000000": (True, 3_000_000_000, "3000000000"),
    "9223372036854775807": (True, 2**63 - 1, "9223372036854775807"),
    "-9223372036854775808": (True, -(2**63), "-9223372036854775808"),
    "9223372036854775808": (True, None, "9223372036854775808"),
    "9.223372036854776E18": (True, None, "9.223372036854776e+18"),
    '"0"': (False, 0, "0"),
    '"1"': (True, 1, "1"),
    '"12"': (False, 12, "12"),
    '"042"': (False, 42, "042"),
    '"+5"': (False, 5, "+5"),
    '" -12 "': (False, -12, " -12 "),
    '"\\u00a07\\n"': (False, 7, "\u00a07\n"),
    '"9223372036854775808"': (False, None, "9223372036854775808"),
    '"3.7"': (False, None, "3.7"),
    '"1e1"': (False, None, "1e1"),
    '"1_000"': (False, None, "1_000"),
    '"٣"': (False, None, "٣"),
    '"true"': (True, None, "true"),
    '"\\tYes\\n"': (True, None, "\tYes\n"),
    '"\\u00a0TRUE"': (True, None, "\u00a0TRUE"),
    '"y"': (False, None, "y"),
    '"t"': (False, None, "t"),
    '""': (False, None, ""),
    '"null"': (False, None, "null"),
    '"plenty"': (False, None, "plenty"),
    '"2026-03-02T10:00:00Z"': (False, None, "2026-03-02T10:00:00Z"),
    "[1, 2]": (None, None, "[1, 2]"),
    '{"n": 1}': (None, None, "{'n': 1}"),
    f"1{'0' * 38}1": (True, None, f"1{'0' * 38}1"),
    f"1{'0' * 38}2": (True, None, f"1{'0' * 38}2"),
    "1e400": (True, None, "inf"),
}


def types(*entries):
    return {
        "vehicle_types_available": [
            {"vehicle_type_id": type_id, "count": count} for type_id, count in entries
        ]
    }


EBIKE_CASES = [
    ({"num_ebikes_available": 4}, 4, "field"),
    ({"num_ebikes_available": "4", **types(("ebike", 9))}, 4, "field"),
    ({"num_ebikes_available": None, **types(("electric_bike", 3))}, None, "field"),
    ({"num_ebikes_available": "n/a", **types(("electric_bike", 3))}, None, "field"),
    (types(("classic_bike", 7), ("electric_bike", 3)), 3, "types"),
    (
        types(("Electric_Scooter", 1), ("city_ebike", "2"), ("city_ebike", 2.9)),
        5,
        "types",
    ),
    (types(("EBIKE", None), ("ebike", True)), 0, "types"),
    (types(("ebike", 2**63 - 1), ("ebike", 1)), None, "types"),
    (
        {
            "vehicle_types_available": [
                "ebike",
                None,
                {"vehicle_type_id": "ebike", "count": 2},
            ]
        },
        2,
        "types",
    ),
    (types(("e-bike", 2), (7, 2), (None, 2), (["ebike"], 2)), None, "none"),
    ({"vehicle_types_available": {"ebike": 3}}, None, "none"),
    ({"Num_Ebikes_Available": 4}, None, "none"),
    ({"num_bikes_available": 5}, None, "none"),
]


@pytest.fixture(scope="module")
def typed(spark):
    value = parse_json("text")
    station = parse_json(stringify_ids(concat(lit('{"station_id":'), "text", lit("}"))))
    identifier = coercion.to_identifier(variant_get(station, "$.station_id", "variant"))
    input_df = spark.range(1).select(
        explode(lit([*COERCION_CASES, None])).alias("text")
    )
    rows = input_df.select(
        "text", coercion.to_flag(value), coercion.to_integer(value), identifier
    ).collect()
    return {row[0]: row[1:] for row in rows}


@pytest.mark.parametrize("text", COERCION_CASES)
def test_coerces_value_by_json_type(typed, text):
    assert typed[text] == COERCION_CASES[text]


def test_missing_value_coerces_to_null_for_all_types(typed):
    assert typed[None] == (None, None, None)


def test_ebike_count_falls_back_to_vehicle_types_only_when_key_is_missing(spark):
    payloads_df = payloads_from_bodies(
        spark, STATUS, [station_body(*[station for station, _, _ in EBIKE_CASES])]
    )
    actual = values(
        parse_ebike_counts(payloads_df),
        "num_ebikes_available",
        "source",
        order="position",
    )
    assert actual == [(count, source) for _, count, source in EBIKE_CASES]


def test_non_string_ids_are_formatted_like_python_str(spark):
    rng = random.Random(1)
    raw_ids = "1.50 -0.0 -0 0e0 1e15 1e16 0.0001 0.00001 2e23 5e-324 -1e400 0.30000000000000004".split()
    raw_ids += [
        repr(rng.uniform(-10, 10) * 10.0 ** rng.randint(-30, 15)) for _ in range(200)
    ]
    raw_ids += [
        "-" + "9" * 1_500,
        "[]",
        '{ "b" : [1.50, null, -0], "a":"x", "c":{"d":[[true]]}}',
    ]
    raw_ids += [
        json.dumps(
            ["it's", 'say "hi"', "both ' \"", "]}\\ \n\t\x00\x7f é​🚲\U000e0001", ""]
        )
    ]
    stations = [
        f'{{"name":"\\"station_id\\":true","station_id" : {text} ,"region_id":{text}}}'
        for text in raw_ids
    ]
    ids_df = parse_ids(
        payloads_from_bodies(spark, INFORMATION, [station_body(*stations)])
    )
    expected = [(str(json.loads(text)),) * 2 for text in raw_ids]
    assert values(ids_df, "station_id", "region_id", order="position") == expected


def test_stringifying_ids_does_not_repair_malformed_json(spark):
    malformed_ids = [
        "01.5",
        "1.",
        "True",
        "NaN",
        "[1,]",
        "{1:2}",
        "[1}",
        "1.5 2",
        "1.5\x01",
        "0" + "1" * 30,
    ]
    assert parse_ids(
        payloads_from_bodies(
            spark,
            STATUS,
            [station_body(f'{{"station_id":{text}}}') for text in malformed_ids],
        )
    ).isEmpty()
