import json
from datetime import datetime

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayline.functions import json_text
from quayline.functions.extended_json import parse_tagged_date
from quayline.sources.json_files import read_json_documents
from tests.support import rows

FLAT_JSON = [
    "{}",
    ' {"a" : null}\n',
    '{"b":"\\u00e9\\"","a":""}',
    json.dumps({"a": '"\\' * 50_000}),
]
NESTED_JSON = ['{"a":1}', '{"a":true}', '{"a":{"b":"c"}}', '{"a":["b"]}']

# Synthetic inputs that are intentionally invalid.
UNREADABLE_JSON = [
    None,
    "",
    "[]",
    '"x"',
    '{"a":"cut',
    '{"a":"1"} x',
    '{"a":"1"}]',
    '{"a":"1"},{"b":"2"}',
    '{"a":"1",}',
    "{'a':'1'}",
    '{"a":NaN}',
    '{"a":"raw\nbreak"}',
    '{"a":"1","\\u0061":"2"}',
    '{"a":[{"b":1,"b":2}]}',
]

FETCH_SCHEMA = "id string, fetched_at timestamp_ntz, text string"
MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)

TYPED_SCHEMA = (
    "id string, at timestamp_ntz, price decimal(20,8), blob binary, "
    "parts array<struct<weight:double>>, prices map<string,decimal(3,1)>"
)


def apply(frame, texts, column_fn):
    result_df = frame(enumerate(texts), "n int, text string").select(
        "n", column_fn(F.col("text"))
    )
    return [value for _, value in sorted(result_df.collect(), key=lambda row: row.n)]


@pytest.mark.parametrize(
    ("parser", "accepted"),
    [
        (json_text.parse_document, FLAT_JSON + NESTED_JSON),
        (json_text.parse_record, FLAT_JSON),
        (json_text.record_as_variant, FLAT_JSON),
    ],
)
def test_parses_only_well_formed_json_objects(frame, parser, accepted):
    texts = FLAT_JSON + NESTED_JSON + UNREADABLE_JSON
    valid_flags = apply(frame, texts, lambda text: parser(text).isNotNull())
    assert [text for text, is_valid in zip(texts, valid_flags) if is_valid] == accepted


def test_parse_record_preserves_key_order(frame):
    keys = apply(
        frame, FLAT_JSON[2:3], lambda text: F.map_keys(json_text.parse_record(text))
    )
    assert keys == [["b", "a"]]


def test_values_are_not_coerced_between_types(frame):
    texts = ["7", '"7"', "7.0", "7e0", str(2**63), "[7]", "null"]
    integers = apply(
        frame, texts, lambda text: json_text.as_integer(F.parse_json(text))
    )
    strings = apply(frame, texts, lambda text: json_text.as_string(F.parse_json(text)))
    assert integers == [7, *[None] * 6] and strings == [None, "7", *[None] * 5]


def test_parses_only_valid_extended_json_dates(frame):
    expected = {
        '{"$date":"2024-03-31T02:30:00Z"}': datetime(2024, 3, 31, 2, 30),
        '{"$date":"2024-01-01T00:00:00.120Z"}': datetime(2024, 1, 1, 0, 0, 0, 120000),
        '{"$date":{"$numberLong":"-1"}}': datetime(1969, 12, 31, 23, 59, 59, 999000),
        '{"$date":{"$numberLong":"999999999999999999"}}': None,
        '{"$date":{"$numberLong":1}}': None,
        '{"$date":1}': None,
        '{"$date":"2024-02-30T00:00:00Z"}': None,
        '{"$date":"2024-01-01"}': None,
        '"2024-01-01T00:00:00Z"': None,
    }
    actual = apply(frame, expected, lambda text: parse_tagged_date(F.parse_json(text)))
    assert actual == list(expected.values())


def flatten_json(value, path):
    if isinstance(value, dict) and list(value) == ["$oid"]:
        return [(path, "$oid", json.dumps(value["$oid"], sort_keys=True))]
    if not isinstance(value, (dict, list)):
        return [(path, "", json.dumps(value))]
    is_object = isinstance(value, dict)
    children = value.items() if is_object else enumerate(value)
    descendants = [
        node for key, child in children for node in flatten_json(child, f"{path}.{key}")
    ]
    return [(path, "object" if is_object else "array", ""), *descendants]


KEYS = st.sampled_from(["a", "b", "$oid", "x.y", ""])
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | st.sampled_from(["", "[{"]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(KEYS, children, max_size=3),
)


def test_reads_all_json_layouts_and_retains_rejected_records(spark, tmp_path):
    # Some inputs are intentionally malformed.
    contents = {
        "array 1%.json": '[{"n": 1}, 7,\n {"n": 2}]',
        "pretty.json": '{\n  "n": 3,\n  "parts": [\n    {"n": 0}\n  ]\n}\n',
        "lines.json": '{"n": \n\n{"n": 4}\n{"n": 5}\n',
        "cut.json": '[{"n": 0}, {"n"',
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    documents_df = read_json_documents(spark, str(tmp_path))
    numbers_df = documents_df.select(
        F.variant_get("document", "$.n", "int").alias("n"), "position"
    )
    assert rows(numbers_df.filter("n >= 0")) == [
        (1, 0),
        (2, 2),
        (3, None),
        (4, None),
        (5, None),
    ]
    assert rows(
        documents_df.select("reject_reason", "rejected_text").dropna("all")
    ) == [
        ("no_object", "7"),
        ("unreadable", contents["cut.json"]),
        ("unreadable", '{"n": '),
    ]
