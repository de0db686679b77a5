"""Encode typed values as text for landed files, and parse them back.

Landed files contain only text, so every file format can store every value losslessly. Parsing is
strict: text must fully match its type's pattern, and is never trimmed or rounded to fit.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from quayline.errors import ConfigError
from quayline.functions.json_text import parse_value
from quayline.functions.times import (
    EPOCH,
    TIME_OF_DAY,
    as_instant,
    to_utc_ntz,
    timestamp_literal,
)
from quayline.model import NULL_MARKER

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = "Z|[+-][0-9][0-9]:[0-9][0-9]"

# The text that each declared type accepts, besides the null marker. Integers may end in ".0"
# and timestamps may be date-only, because that is how pandas-based extractors format them.
_TYPE_PATTERNS = {
    "bigint": r"-?\d+(?:\.0)?",
    "double": r"-?(?:inf|Infinity|\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)",
    "boolean": r"(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp": f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
}

# A timestamp_tz without an offset is in UTC. Binary is hex-encoded, and a variant is JSON.
_EXTENDED_TYPE_PATTERNS = {
    "timestamp_tz": f"{_DATE_PATTERN}(?: {_TIME_PATTERN}(?:{_UTC_OFFSET_PATTERN})?)?",
    "time": _TIME_PATTERN,
    "binary": r"(?:[0-9A-Fa-f]{2})*+",
    "variant": r"(?s:.*+)",
}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Spark types with a non-null value that is encoded as null.
LOSSY_TYPES = ("float", "double", "string")

_DECIMAL_TYPE_PATTERN = re.compile(r"decimal\(([0-9]+), ?([0-9]+)\)")
_FLOAT_TYPES = (FloatType, DoubleType)
_NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)


def _get_type_pattern(declared: str) -> str | None:
    decimal_match = _DECIMAL_TYPE_PATTERN.fullmatch(declared)
    if not decimal_match:
        return _TYPE_PATTERNS.get(declared)
    precision, scale = map(int, decimal_match.groups())
    if not max(scale, 1) <= precision <= 38:
        return None
    integer_part = rf"\d{{1,{precision - scale}}}" if precision > scale else "0"
    fractional_part = rf"(?:\.\d{{1,{scale}}})?" if scale else ""
    return f"-?{integer_part}{fractional_part}"


def is_scalar(declared: object) -> bool:
    """Return whether this is a string, numeric, boolean, date or timezone-naive timestamp type."""
    return isinstance(declared, str) and (
        declared == "string" or _get_type_pattern(declared) is not None
    )


def is_supported_type(declared: object) -> bool:
    """Return whether this type is allowed in a column list."""
    return is_scalar(declared) or declared in list(_EXTENDED_TYPE_PATTERNS)


def column_list(schema: StructType) -> dict[str, str]:
    """Map each column in the schema to a declared type that round-trips its values losslessly."""

    def to_declared_type(data_type: DataType) -> str:
        if isinstance(data_type, IntegralType):
            return "bigint"
        if isinstance(data_type, _FLOAT_TYPES):
            return "double"
        if isinstance(data_type, _NESTED_TYPES):
            return "variant"
        if isinstance(data_type, TimestampType):
            return "timestamp_tz"
        if data_type.simpleString() == TIME_OF_DAY:
            return "time"
        type_name = data_type.simpleString().removesuffix("_ntz")
        return type_name if is_supported_type(type_name) else "string"

    return {field.name: to_declared_type(field.dataType) for field in schema}


def parse(text: Column, declared: str, marker: str = NULL_MARKER) -> Column:
    """Parse landed text as the declared type. The null marker and malformed text become null."""
    if not is_supported_type(declared):
        raise ConfigError(f"unknown column type {declared!r}")
    if declared == "string":
        return F.when(text != marker, text)
    if declared == "bigint":
        value = F.substring_index(text, ".", 1).try_cast("bigint")
    elif declared == "timestamp_tz":
        with_offset = F.when(
            text.rlike(f"({_UTC_OFFSET_PATTERN})$"), text.try_cast("timestamp_ltz")
        )
        value = with_offset.otherwise(as_instant(text.try_cast("timestamp_ntz")))
    elif declared == "binary":
        value = F.unhex(text)
    elif declared == "variant":
        value = parse_value(text)
    else:
        value = text.try_cast(_to_spark_type(declared))
    pattern = _EXTENDED_TYPE_PATTERNS.get(declared) or _get_type_pattern(declared)
    return F.when((text != marker) & text.rlike(rf"\A{pattern}\z"), value)


def build_cast_sql(text: str, declared: str) -> str:
    """Build Spark SQL that casts a text expression to the declared type, failing on bad input."""
    default_zone = f"if({text} RLIKE '({_UTC_OFFSET_PATTERN})$', '', 'Z')"
    special_casts = {
        "timestamp_tz": f"CAST({text} || {default_zone} AS TIMESTAMP_LTZ)",
        "binary": f"to_binary({text}, 'hex')",
        "variant": f"parse_json({text})",
    }
    return special_casts.get(declared, f"CAST({text} AS {_to_spark_type(declared)})")


def _to_spark_type(declared: str) -> str:
    return {"timestamp": "timestamp_ntz", "time": TIME_OF_DAY}.get(declared, declared)


def encode(value: Column, data_type: DataType, marker: str = NULL_MARKER) -> Column:
    """Encode a value as text. Null and NaN become the marker; timezone-aware timestamps use UTC."""
    if isinstance(data_type, _FLOAT_TYPES):
        text = F.when(~F.isnan(value), value.cast("string"))
    elif isinstance(data_type, _NESTED_TYPES):
        text = F.to_json(value, _JSON_OPTIONS)
    elif isinstance(data_type, BinaryType):
        text = F.hex(value)
    elif isinstance(data_type, TimestampType):
        text = to_utc_ntz(value).cast("string")
    elif data_type.simpleString() == TIME_OF_DAY:
        # An interval that is not a valid time of day keeps its date, so it is rejected on load.
        text = F.replace(
            (timestamp_literal(EPOCH) + value).cast("string"), F.lit(f"{EPOCH.date()} ")
        )
    else:
        # Unlike cast, try_cast never formats a decimal with an exponent, regardless of ANSI mode.
        text = value.try_cast("string")
    return F.coalesce(text, F.lit(marker))


def is_lossy(value: Column, data_type: DataType, marker: str = NULL_MARKER) -> Column:
    """Flag non-null values that are encoded as null: NaN and strings equal to the null marker."""
    if isinstance(data_type, _FLOAT_TYPES):
        return F.isnan(value)
    if isinstance(data_type, StringType):
        return value.eqNullSafe(marker)
    return F.lit(False)
