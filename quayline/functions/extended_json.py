"""Encode and decode Relaxed Extended JSON, which uses type tags for values with no JSON type.

    object id           {"$oid": "65858341cead93d20000022b"}
    timestamp           {"$date": "2024-01-01T00:03:52.824Z"}
    ... before 1970     {"$date": {"$numberLong": "-1000"}}
    decimal             {"$numberDecimal": "1.50"}
    bytes               {"$binary": {"base64": "AQI=", "subType": "00"}}
    NaN or infinity     {"$numberDouble": "NaN"}

Expressions are generated from a Spark schema, so arbitrary nesting is supported.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayline.functions import landed_text
from quayline.functions.columns import named
from quayline.functions.json_text import as_string, get_field
from quayline.functions.times import (
    EPOCH,
    MILLISECOND,
    as_instant,
    timestamp_literal,
    period_number,
    period_start,
    to_timestamp_ntz,
)

ID_FIELD = "_id"

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{3})?Z\z"
)
_MIN_EPOCH_MILLIS = (datetime.min - EPOCH) // MILLISECOND
_MAX_EPOCH_MILLIS = (datetime.max - EPOCH) // MILLISECOND
_DATETIME_TYPES = (TimestampNTZType, TimestampType, DateType)
_FLOAT_TYPES = (FloatType, DoubleType)


def parse_tagged_date(value: Column) -> Column:
    """Parse a ``$date`` variant as a timestamp. Plain strings, numbers and other values yield null."""
    iso_text = F.try_variant_get(value, '$["$date"]', "string")
    return _parse_iso_or_millis(
        iso_text, as_string(get_field(value, "$date.$numberLong"))
    )


def _parse_iso_or_millis(iso_text: Column, millis_text: Column) -> Column:
    epoch_millis = F.regexp_extract(millis_text, r"\A-?\d+\z", 0).try_cast("bigint")
    return F.when(
        iso_text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.rtrim(iso_text, F.lit("Z")).try_cast("timestamp_ntz"),
    ).when(
        epoch_millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS),
        period_start(epoch_millis, MILLISECOND),
    )


def parse_tagged_decimal(value: Column, declared_type: str) -> Column:
    """Parse a ``$numberDecimal`` variant if it fits the declared type without rounding."""
    return landed_text.parse(
        as_string(get_field(value, "$numberDecimal")), declared_type
    )


def parse_object_id(value: Column) -> Column:
    """Extract the ObjectId string from an ``$oid`` variant."""
    return as_string(get_field(value, "$oid"))


def to_extended_json(schema: StructType, id_column: str) -> Column:
    """Serialize a row as single-line Extended JSON, with ``_id`` first and null fields included."""
    object_id = F.when(named(id_column).isNotNull(), _tag("$oid", named(id_column)))
    non_id_fields = (f for f in schema if f.name != id_column)
    encoded_columns = [
        _encode_value(named(f.name), f.dataType).alias(f.name) for f in non_id_fields
    ]
    return F.to_json(
        F.struct(object_id.alias(ID_FIELD), *encoded_columns),
        {"ignoreNullFields": "false"},
    )


def parse_extended_json(text: Column, schema: StructType, id_column: str) -> Column:
    """Parse the schema's fields from Extended JSON, keeping type tags for ``decode_columns``."""
    tagged_schema = _to_tagged_type(
        StructType([f for f in schema if f.name != id_column])
    )
    return F.from_json(text, tagged_schema.add(ID_FIELD, _tag_struct_type("$oid")))


def decode_columns(parsed: Column, schema: StructType, id_column: str) -> list[Column]:
    """Decode the output of ``parse_extended_json`` into one typed column per schema field."""
    return [
        (
            parsed[ID_FIELD]["$oid"].alias(f.name)
            if f.name == id_column
            else _decode_value(parsed[f.name], f.dataType).alias(f.name)
        )
        for f in schema
    ]


def _tag(tag: str, content: Column) -> Column:
    return F.struct(content.alias(tag))


def _encode_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _encode_value(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, map_value: _encode_value(map_value, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        encoded = F.struct(
            *(_encode_value(value[f.name], f.dataType).alias(f.name) for f in data_type)
        )
    elif isinstance(data_type, _DATETIME_TYPES):
        encoded = _tag("$date", _encode_date(to_timestamp_ntz(value, data_type)))
    elif isinstance(data_type, DecimalType):
        encoded = _tag("$numberDecimal", value.try_cast("string"))
    elif isinstance(data_type, BinaryType):
        base64 = F.replace(F.base64(value), F.lit("\r\n"))
        encoded = _tag(
            "$binary", F.struct(base64.alias("base64"), F.lit("00").alias("subType"))
        )
    elif isinstance(data_type, _FLOAT_TYPES):
        tagged_non_finite = F.to_variant_object(
            _tag("$numberDouble", value.cast("string"))
        )
        encoded = F.when(F.isnan(value * 0), tagged_non_finite).otherwise(
            value.cast("variant")
        )
    else:
        return value
    return F.when(value.isNotNull(), encoded)


def _encode_date(timestamp: Column) -> Column:
    text = timestamp.cast("string")
    millis = F.rpad(F.substring(text, 21, 3), 3, "0")
    fraction = F.when(millis != "000", F.concat(F.lit("."), millis))
    iso_text = F.concat_ws(
        "",
        F.substring(text, 1, 10),
        F.lit("T"),
        F.substring(text, 12, 8),
        fraction,
        F.lit("Z"),
    )
    tagged_epoch_millis = _tag(
        "$numberLong", period_number(timestamp, MILLISECOND).cast("string")
    )
    in_iso_range = timestamp.between(
        timestamp_literal(EPOCH), timestamp_literal(datetime.max)
    )
    return F.when(in_iso_range, iso_text.cast("variant")).otherwise(
        F.to_variant_object(tagged_epoch_millis)
    )


def _tag_struct_type(tag: str, value_type: DataType | None = None) -> StructType:
    return StructType([StructField(tag, value_type or StringType())])


def _to_tagged_type(data_type: DataType) -> DataType:
    """Return the tagged type used to parse ``data_type`` from Extended JSON.

    Values with two possible encodings are read as strings, so Spark returns objects as raw JSON.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_tagged_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), _to_tagged_type(data_type.valueType))
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _to_tagged_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, _DATETIME_TYPES):
        return _tag_struct_type("$date")
    if isinstance(data_type, DecimalType):
        return _tag_struct_type("$numberDecimal")
    if isinstance(data_type, BinaryType):
        return _tag_struct_type("$binary", _tag_struct_type("base64"))
    return StringType() if isinstance(data_type, _FLOAT_TYPES) else data_type


def _extract_tag_text(value: Column, tag: str) -> Column:
    return F.when(value.startswith("{"), F.get_json_object(value, f"$.{tag}"))


def _decode_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _decode_value(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, map_value: _decode_value(map_value, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = (
            _decode_value(value[f.name], f.dataType).alias(f.name) for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, _DATETIME_TYPES):
        date_text = value["$date"]
        timestamp = _parse_iso_or_millis(
            date_text, _extract_tag_text(date_text, "$numberLong")
        )
        return (
            as_instant(timestamp)
            if isinstance(data_type, TimestampType)
            else timestamp.cast(data_type)
        )
    if isinstance(data_type, DecimalType):
        return value["$numberDecimal"].try_cast(data_type)
    if isinstance(data_type, BinaryType):
        return F.unbase64(value["$binary"]["base64"])
    if isinstance(data_type, _FLOAT_TYPES):
        return F.coalesce(_extract_tag_text(value, "$numberDouble"), value).try_cast(
            data_type
        )
    return value
