"""Type coercion rules for feed values.

Publishers may send the same field as a number, string or boolean, so values are parsed as VARIANT and coerced
according to their runtime type. A missing key is an SQL null, whereas a JSON null is a value. Coercion never raises.

Common cases take a fast path through ``to_json``, which costs less than half as much as a VARIANT cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    schema_of_variant,
    to_json,
    when,
)

# Strings treated as true (case-insensitive).
TRUE_STRINGS = ("1", "true", "yes")
# A vehicle type is electric if its id contains one of these (case-insensitive).
ELECTRIC_MARKERS = ("electric", "ebike")

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_TRUE_PATTERN = (
    rf"(?i)\A{WHITESPACE_PATTERN}*+(?:{'|'.join(TRUE_STRINGS)}){WHITESPACE_PATTERN}*+\z"
)
_INTEGER_PATTERN = rf"\A{WHITESPACE_PATTERN}*+([+-]?[0-9]++){WHITESPACE_PATTERN}*+\z"
_JSON_INTEGER_PATTERN = r'\A"?(-?[0-9]++)"?\z'
_ELECTRIC_PATTERN = "(?i)" + "|".join(ELECTRIC_MARKERS)


def _is_number(variant_type: Column) -> Column:
    return variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith("DECIMAL")


def _is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def _is_array(value: Column) -> Column:
    return value.try_cast("array<struct<>>").isNotNull()


def _is_nested(value: Column) -> Column:
    """Detect objects and arrays. Call before ``schema_of_variant``, which overflows the JVM stack on deep nesting."""
    return _is_object(value) | _is_array(value)


def json_type(value: Column) -> Column:
    """Return the JSON type: null, boolean, number, string, array or object. A missing value counts as null."""
    variant_type = schema_of_variant(value)
    return (
        when(_is_object(value), "object")
        .when(_is_array(value), "array")
        .when(_is_number(variant_type), "number")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "STRING", "string")
        .otherwise("null")
    )


def to_flag(value: Column) -> Column:
    """Coerce booleans, numbers (true if nonzero) and strings (true if in ``TRUE_STRINGS``) to boolean, else null."""
    variant_type = schema_of_variant(value)
    return (
        when(to_json(value).isin("true", "1"), True)
        .when(_is_nested(value), None)
        .when(variant_type == "STRING", value.try_cast("string").rlike(_TRUE_PATTERN))
        .otherwise(value.try_cast("boolean"))
    )


def to_integer(value: Column) -> Column:
    """Truncate a number toward zero or parse an integer string. Return null for other values or 64-bit overflow."""

    def extract_integer(text: Column, pattern: str) -> Column:
        return get(regexp_extract_all(text, lit(pattern)), 0).try_cast("long")

    variant_type = schema_of_variant(value)
    fallback = (
        when(_is_nested(value), None)
        .when(
            variant_type == "STRING",
            extract_integer(value.try_cast("string"), _INTEGER_PATTERN),
        )
        # The cast would clamp 2^63 to Long.MAX_VALUE.
        .when((variant_type == "DOUBLE") & (value.try_cast("double") >= 2.0**63), None)
        .when(_is_number(variant_type), value.try_cast("long"))
    )
    return coalesce(extract_integer(to_json(value), _JSON_INTEGER_PATTERN), fallback)


def to_identifier(value: Column) -> Column:
    """Cast a string or integer id to string, so that 42 and "42" normalize to the same key.

    Ids of other types are converted to strings before parsing, by :mod:`docklake.functions.identifiers`.
    """
    return value.try_cast("string")


def to_text(value: Column) -> Column:
    """Return strings unchanged and null for any other type."""
    return when(_is_nested(value), None).when(
        schema_of_variant(value) == "STRING", value.try_cast("string")
    )


def to_coordinate(value: Column) -> Column:
    """Cast a value to double, with true as 1 and false as 0."""
    return value.try_cast("double")


def _filter_electric_types(station: Column) -> Column:
    return F.filter(
        station["vehicle_types_available"],
        lambda entry: to_text(entry["vehicle_type_id"]).rlike(_ELECTRIC_PATTERN),
    )


def ebike_source(station: Column) -> Column:
    """Return the source of a station's e-bike count: the dedicated ``field``, its vehicle ``types``, or ``none``."""
    return (
        when(station["num_ebikes_available"].isNotNull(), "field")
        .when(array_size(_filter_electric_types(station)) > 0, "types")
        .otherwise("none")
    )


def ebike_count(station: Column) -> Column:
    """Use the e-bike field if the key is present, even if null or invalid; otherwise sum the electric vehicle types.

    An electric type without a valid count contributes 0. The sum is null if the station has no electric types.
    """
    zero = lit(0)
    electric_total = aggregate(
        _filter_electric_types(station),
        lit(None).cast("decimal(38,0)"),
        lambda acc, entry: coalesce(acc, zero)
        + coalesce(to_integer(entry["count"]), zero),
    )
    field = station["num_ebikes_available"]
    return when(field.isNotNull(), to_integer(field)).otherwise(
        electric_total.try_cast("long")
    )
