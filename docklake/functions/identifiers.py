"""Normalize non-string ids in feed documents to their Python string representation.

Parsing would lose details that the representation needs: the digits of very large integers, the sign of zero and
object key order. The rare documents with such ids are therefore rewritten before parsing, with the id as a JSON string.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    lit,
    map_from_arrays,
    printf,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
)

# Ids nested deeper than this are left as JSON.
MAX_DEPTH = 12

# Python equivalents of JSON literals and separators.
_JSON_TO_PYTHON_TOKENS = {
    "true": "True",
    "false": "False",
    "null": "None",
    "-0": "0",
    ",": ", ",
    ":": ": ",
}
_CHARACTER_ESCAPES = {"\\": r"\\", "\n": r"\n", "\r": r"\r", "\t": r"\t"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER_PATTERN = r"\A-?[1-9][0-9]*+\z"
_SCALAR_PATTERN = r"[-+.0-9a-zA-Z]++"
_NESTED_PATTERN = reduce(
    lambda inner, _: rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN}|{inner})*+[\]}}]',
    range(MAX_DEPTH),
    "(?!)",
)
_ID_KEY_PATTERN = r'_id"(?<="station_id"|"region_id")\s*+:\s*+'
_NONSTANDARD_ID_LOOKAHEAD = r'(?!"|null|-?[0-9]{1,18}+\s*+[,}])'
# This control character never appears unescaped in valid JSON.
_SPLIT_MARKER = "\x01"


def stringify_ids(body: Column) -> Column:
    """Rewrite a JSON document so that each ``station_id`` and ``region_id`` is a string, null or a short integer.

    Invalid JSON remains invalid.
    """
    parts = split(
        regexp_replace(
            body,
            f"({_ID_KEY_PATTERN}){_NONSTANDARD_ID_LOOKAHEAD}({_SCALAR_PATTERN}|{_NESTED_PATTERN})",
            f"$1{_SPLIT_MARKER}$2{_SPLIT_MARKER}",
        ),
        _SPLIT_MARKER,
    )

    def quote_if_id(part: Column, index: Column) -> Column:
        is_json = (
            part.rlike(_INTEGER_PATTERN)
            | try_parse_json(concat(lit("["), part, lit("]"))).isNotNull()
        )
        is_id = (index % 2 == 1) & is_json
        return when(
            is_id, to_json(_json_to_python_repr(part).cast("variant"))
        ).otherwise(part)

    needs_rewrite = body.rlike(
        _ID_KEY_PATTERN + _NONSTANDARD_ID_LOOKAHEAD
    ) & ~body.contains(_SPLIT_MARKER)
    return when(needs_rewrite, array_join(transform(parts, quote_if_id), "")).otherwise(
        body
    )


def _json_to_python_repr(json_text: Column) -> Column:
    def convert_token(token: Column) -> Column:
        return (
            when(
                token.startswith('"'),
                _quote_string(try_parse_json(token).cast("string")),
            )
            .when(token.rlike("[0-9][.eE]"), _format_float(token.try_cast("double")))
            .otherwise(_lookup_replacement(token, _JSON_TO_PYTHON_TOKENS))
        )

    tokens = regexp_extract_all(
        json_text, lit(rf"{_STRING_PATTERN}|{_SCALAR_PATTERN}|\S"), 0
    )
    return array_join(transform(tokens, convert_token), "")


def _lookup_replacement(text: Column, replacements: dict[str, str]) -> Column:
    lookup = map_from_arrays(lit(list(replacements)), lit(list(replacements.values())))
    return coalesce(try_element_at(lookup, text), text)


def _format_float(number: Column) -> Column:
    """Return the shortest round-trip string for a double, in scientific notation below 0.0001 and at or above 1e16."""
    magnitude = F.abs(number)
    use_fixed = (magnitude == 0) | (magnitude >= 1e-4) & (magnitude < 1e16)

    def format_with_precision(precision: Column) -> Column:
        return printf(
            concat(
                lit("%."), precision.cast("string"), when(use_fixed, "f").otherwise("e")
            ),
            number,
        )

    candidates = transform(
        sequence(use_fixed.cast("int"), lit(20)), format_with_precision
    )
    shortest = get(
        F.filter(candidates, lambda text: text.try_cast("double") == number), 0
    )
    return replace(shortest, lit("Infinity"), lit("inf"))


def _quote_string(text: Column) -> Column:
    """Quote a string like Python's ``repr``: use single quotes unless double quotes avoid escaping."""
    quote = when(text.contains("'") & ~text.contains('"'), '"').otherwise("'")

    def escape_character(character: Column) -> Column:
        code_point = F.ascii(character)
        fmt = (
            when(code_point < 0x100, r"\x%02x")
            .when(code_point < 0x10000, r"\u%04x")
            .otherwise(r"\U%08x")
        )
        return (
            when(character == quote, concat(lit("\\"), character))
            .when(character.rlike(r"[\p{C}\p{Z}&&[^ \n\r\t]]"), printf(fmt, code_point))
            .otherwise(_lookup_replacement(character, _CHARACTER_ESCAPES))
        )

    characters = regexp_extract_all(text, lit("(?s)."), 0)
    return concat(quote, array_join(transform(characters, escape_character), ""), quote)
