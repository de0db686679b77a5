import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quayline import Entity
from quayline.errors import ColumnMismatchError
from quayline.jobs import stage
from quayline.operators import staged
from tests.support import RUN, rows

STAGE_SCHEMA = "entity string, run_id string, file_path string, landed_at timestamp_ntz, payload string"
PARTS = Entity(
    "parts", {"Part Id": "bigint", "Run_Id": "string", "Weight": "decimal(3,1)"}
)


@pytest.fixture
def records(frame):
    def make_records(*payloads, entity="parts", file="file"):
        texts = (
            json.dumps(payload) if isinstance(payload, dict) else payload
            for payload in payloads
        )
        landed_at = datetime(2024, 1, 1)
        return frame(
            [(entity, "a", file, landed_at, text) for text in texts], STAGE_SCHEMA
        )

    return make_records


def test_validates_file_columns_by_normalised_name_and_order(lake, records):
    staged_df = records(
        {"a b": "", "ß": "", "RUN_ID": ""},
        {"SS": "", "AB": ""},
        {"z": "", "AB": ""},
        {},
    )
    comparison_df = staged.compare_file_columns(
        staged_df.union(records({}, entity="x")), {"parts": ["A B", "ss"]}
    )
    assert rows(comparison_df.drop("file_path", "record_count")) == [
        ("parts", "", "different", "AB,SS", ""),
        ("parts", "AB,SS", "match", "", ""),
        ("parts", "SS,AB", "reordered", "", ""),
        ("parts", "Z,AB", "different", "SS", "Z"),
        ("x", "", "no_config", None, None),
    ]
    with pytest.raises(
        ColumnMismatchError, match=r"^4 .* missing \[AB,SS\] and extra \[Z\]"
    ):
        stage.require_matching_columns(lake.warehouse, comparison_df)
    assert rows(lake.warehouse.read(stage.COLUMN_MISMATCH_TABLE)) == rows(
        comparison_df.filter("verdict <> 'match'")
    )
    stage.require_matching_columns(
        lake.warehouse, comparison_df.filter("verdict = 'match'")
    )


def test_type_inference_requires_at_least_95_percent_match(records):
    payloads = [{"a": "1", "b": "1", "c": None}] * 18 + [
        {"a": "1", "b": "1.5"},
        {"a": "x", "b": "x"},
    ]
    drift_df = staged.detect_schema_drift(records(*payloads), {"parts": ["a"]})
    assert rows(
        drift_df.select("field_name", "absent_count", "null_count", "fitting_type")
    ) == [
        ("a", 0, 0, "bigint"),
        ("b", 0, 0, "decimal(18,2)"),
        ("c", 2, 18, None),
    ]


def test_loads_each_file_once_using_entity_schema(lake, records, caplog):
    initial_df = records(
        {"WEIGHT": "1.5", "PARTID": "1.0", "RUN_ID": "own"}, {"WEIGHT": "100"}, "{"
    )
    initial_df = initial_df.union(records({}, entity="unlisted"))
    report_df = stage.load_entities(lake.warehouse, [PARTS], RUN, initial_df)
    assert rows(report_df) == [("parts", "a", 1, 2, 0), ("unlisted", "a", 0, 1, 0)]
    assert "1 runs loaded no rows" in caplog.text

    with_late_file_df = initial_df.union(records({"partid": "2"}, file="late"))
    report_df = stage.load_entities(lake.warehouse, [PARTS], RUN, with_late_file_df)
    assert rows(report_df) == [("parts", "a", 2, 2, 3), ("unlisted", "a", 0, 1, 0)]
    parts_df = lake.warehouse.read("parts")
    assert parts_df.columns == ["partid", "run_id_", "weight", "run_id"]
    assert rows(parts_df) == [(None, None, None, "a"), (1, "own", 1.5, "a")]
    quarantine_df = lake.warehouse.read(stage.QUARANTINE_TABLE)
    assert rows(quarantine_df.select("reject_reason", "rejected_record.payload")) == [
        ("no_column_list", "{}"),
        ("unreadable", "{"),
        ("weight", '{"WEIGHT": "100"}'),
    ]
    assert rows(lake.warehouse.read("row_counts").select("total_rows_loaded")) == [
        (0,),
        (2,),
    ]


def test_raw_load_logs_zero_count_for_runs_without_files(lake, frame, records):
    audit_df = frame(
        [("parts", "a"), ("parts", "lost"), ("other", "c")],
        "entity string, run_id string",
    )
    staged_df = records({"ID": "1"}, '{"ID": 1}')
    for _ in range(2):
        assert rows(
            stage.load_raw(lake.warehouse, "raw", RUN, staged_df, audit_df)
        ) == [
            ("parts", "a", "file", 2, 1, 1, False),
            ("parts", "lost", None, 0, 0, 0, True),
        ]
    assert rows(lake.warehouse.read("raw").select(F.to_json("record"))) == [
        ('{"ID":"1"}',)
    ]
    counts_df = lake.warehouse.read("row_counts").select("run_id", "total_rows_loaded")
    assert rows(counts_df) == [("a", 1), ("lost", 0)]
