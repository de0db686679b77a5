from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from uuid import uuid4

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayline import Entity
from quayline.errors import ColumnMismatchError, ConfigError
from quayline.functions.landed_text import column_list, is_supported_type, parse
from quayline.jobs.extract import land, read_landed_run
from quayline.operators import shaping
from tests.support import ITEMS, LANDED_SCHEMA, RUN, landed, rows

WELL_FORMED = {
    "bigint": {"5": 5, "5.0": 5, "-007": -7, "-9223372036854775808": -(2**63)},
    "decimal(5,2)": {
        "123.45": Decimal("123.45"),
        "-1": Decimal(-1),
        "0.5": Decimal("0.5"),
    },
    "decimal(3,0)": {"123": Decimal(123)},
    "double": {"1": 1.0, "2.5e-05": 2.5e-05, "1.0E7": 1e7, "-inf": float("-inf")},
    "boolean": {"true": True, "FALSE": False},
    "date": {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
    "timestamp": {
        "2024-01-02": datetime(2024, 1, 2),
        "2024-03-31 02:30:00.5": datetime(2024, 3, 31, 2, 30, 0, 500000),
    },
    "string": {"": "", " NULL_VALUE": " NULL_VALUE"},
}

# Synthetic values that a lenient cast would accept, trim or truncate.
MALFORMED = {
    "bigint": [
        "",
        " 5",
        "5\n",
        "+5",
        "5.00",
        "12.5",
        "1e3",
        "٣",
        "9223372036854775808",
    ],
    "decimal(5,2)": ["1234", "1.234", "1.", ".5", "1e1", "1,5"],
    "decimal(3,0)": ["1.0"],
    "double": ["NaN", "1d", "0x1p3", "INF", "1.e5", " 1"],
    "boolean": ["1", "yes", "t", "falſe"],
    "date": ["2023-02-29", "0000-01-01", "2024-1-2", "2024-01-02 00:00:00"],
    "timestamp": [
        "2024-01-02T00:00:00",
        "2024-01-02 24:00:00",
        "2024-01-02 00:00:00.1234567",
    ],
    "string": [],
}

ALL_TYPES_SCHEMA = (
    "id bigint, text string, money decimal(38,10), ratio double, flag boolean, day date, "
    "time timestamp_ntz"
)


@pytest.mark.parametrize("declared", WELL_FORMED)
def test_parses_only_well_formed_values(frame, declared):
    expected = WELL_FORMED[declared] | dict.fromkeys(
        [*MALFORMED[declared], "NULL_VALUE"]
    )
    text_df = frame([(text,) for text in expected], "text string")
    assert (
        dict(text_df.select("text", parse(F.col("text"), declared)).collect())
        == expected
    )


@pytest.mark.parametrize(
    "declared", ["int", "decimal", "decimal(39,0)", "decimal(2,3)", None]
)
def test_rejects_unsupported_types(spark, declared):
    assert not is_supported_type(declared)
    with pytest.raises(ConfigError):
        parse(F.lit("1"), declared)


def values():
    unscaled_decimals = st.integers(-(10**38) + 1, 10**38 - 1)
    column_strategies = (
        st.integers(-(2**63), 2**63 - 1),
        st.text().filter(lambda text: text != "NULL_VALUE"),
        unscaled_decimals.map(lambda unscaled: Decimal(f"{unscaled}e-10")),
        st.floats(allow_nan=False),
        st.booleans(),
        st.dates(),
        st.datetimes(),
    )
    return st.tuples(*(strategy | st.none() for strategy in column_strategies))


@pytest.mark.parametrize("file_type", ["csv", "json", "parquet"])
@settings(max_examples=3)
@given(table=st.lists(values(), min_size=60, max_size=80))
def test_typed_values_round_trip_through_landing(frame, lake, file_type, table):
    source_df = frame(table, ALL_TYPES_SCHEMA)
    entity = Entity("everything", column_list(source_df.schema), file_type)
    landed_run = land(
        lake, entity, replace(RUN, run_id=uuid4().hex), {"all": lambda: source_df}
    )
    restored_df = read_landed_run(landed_run, entity).select(*source_df.columns)
    assert sorted(map(repr, restored_df.toArrow().to_pylist())) == sorted(
        map(repr, source_df.toArrow().to_pylist())
    )


def test_encodes_nan_nested_and_binary_values_as_strings(frame):
    source_df = frame(
        [(float("nan"), None, [1, None], b"\x01\xff")],
        "a double, b int, c array<int>, d binary",
    )
    assert rows(shaping.encode(source_df)) == [
        ("NULL_VALUE", "NULL_VALUE", "[1,null]", "01FF")
    ]
    assert rows(shaping.encode(source_df, marker="~").select("a", "b")) == [("~", "~")]


def test_column_names_are_normalised_before_comparison(frame):
    source_df = frame([(1, "x")], "`Item Id` int, `na.me` string")
    assert shaping.conform_columns(source_df, ["itemid", "NA.ME"]).columns == [
        "ITEMID",
        "NA.ME",
    ]


@pytest.mark.parametrize(
    ("found", "expected", "message"),
    [
        (["a"], ["a", "b"], r"missing \['B'\]"),
        (["a", "b"], ["a"], r"extra \['B'\]"),
        (["b", "a"], ["a", "b"], r"found \['B', 'A'\]"),
        (["a b", "AB"], ["ab", "ab"], "twice"),
        (["run_id"], ["run_id"], "twice"),
    ],
)
def test_column_mismatch_raises_descriptive_error(found, expected, message):
    with pytest.raises(ColumnMismatchError, match=message):
        shaping.check_columns(found, expected)


def test_validation_flags_invalid_records_and_preserves_raw_values(frame):
    records = [
        landed(1, "NULL_VALUE", "NULL_VALUE"),
        landed("NULL_VALUE"),
        (*landed("x")[:4], "soon"),
    ]
    validated_df = shaping.validate_records(frame(records, LANDED_SCHEMA), ITEMS)
    assert rows(
        validated_df.select("reject_reason", "id", "name", "run_id", "rejected_record")
    ) == [
        (None, 1, None, "NULL_VALUE", None),
        ("id", None, "n", "a", records[1]),
        ("id,job_run_at", None, "n", "a", records[2]),
    ]


def test_strict_cast_error_includes_invalid_value(frame):
    with pytest.raises(Exception, match="items.id is not a valid bigint: 1.5"):
        shaping.restore_types(frame([landed("1.5")], LANDED_SCHEMA), ITEMS).collect()
