"""Strict parsing of JSON text with an unknown schema.

Spark's JSON functions are permissive: they ignore trailing text after the first value and coerce
between types. These functions return null instead, so that malformed input can be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_MEMBER_PATTERN = rf"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}|null){_WHITESPACE_PATTERN}"
_FLAT_OBJECT_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:{_MEMBER_PATTERN}(?:,{_WHITESPACE_PATTERN}{_MEMBER_PATTERN})*+)?+\}}{_WHITESPACE_PATTERN}\z"

_END_SENTINEL = "end-4f1c9b7e"


def parse_value(text: Column) -> Column:
    """Parse a single JSON value as a variant. Invalid JSON or duplicate keys at any depth yield null.

    The text is wrapped in an array and followed by a sentinel. The sentinel is the second element
    only if the value has no trailing content.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap_single_value(pair: Column) -> Column:
        is_single_value = F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return F.when(is_single_value, F.try_variant_get(pair, "$[0]", "variant"))

    return F.transform(F.array(wrapped), unwrap_single_value)[0]


def parse_document(text: Column) -> Column:
    """Parse a JSON object with ``parse_value``. Any other input yields null."""
    return F.when(text.rlike(rf"\A{_WHITESPACE_PATTERN}\{{"), parse_value(text))


def parse_record(text: Column) -> Column:
    """Parse a flat JSON object of strings and nulls into a map, preserving key order.

    Objects with duplicate keys and all other input yield null.
    """

    def null_if_duplicate_keys(fields: Column) -> Column:
        return F.when(
            F.size(F.array_distinct(F.map_keys(fields))) == F.size(fields), fields
        )

    parsed = F.from_json(text, "map<string,string>")
    return F.when(
        text.rlike(_FLAT_OBJECT_PATTERN),
        F.transform(F.array(parsed), null_if_duplicate_keys)[0],
    )


def record_as_variant(text: Column) -> Column:
    """Parse the same input as ``parse_record``, returning a variant instead of a map."""
    return F.when(text.rlike(_FLAT_OBJECT_PATTERN), F.try_parse_json(text))


def get_field(document: Column, path: str) -> Column:
    """Return the variant at a dotted, case-sensitive path, or null if it is missing."""
    bracket_path = "".join(f'["{key}"]' for key in path.split("."))
    return F.try_variant_get(document, f"${bracket_path}", "variant")


def as_string(value: Column) -> Column:
    """Return the unescaped value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return a JSON number that fits in 64 bits and has no fraction or exponent, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_array(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other type."""
    return value.try_cast("array<variant>")


def as_object(value: Column) -> Column:
    """Return a JSON object as a map of variants, or null for any other type."""
    return value.try_cast("map<string,variant>")


def scalar_type(value: Column) -> Column:
    """Return the JSON type of a scalar value: ``string``, ``boolean``, ``null`` or ``number``."""
    type_names = F.create_map(
        *map(F.lit, ["STRING", "string", "BOOLEAN", "boolean", "VOID", "null"])
    )
    return F.coalesce(
        F.try_element_at(type_names, F.schema_of_variant(value)), F.lit("number")
    )
