import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from quayline import Entity
from quayline.config import DocumentSelection, EntityConfig
from quayline.errors import ConfigError
from quayline.operators.slicing import (
    DateRange,
    plan_balanced_slices,
    explode_into_slices,
)
from quayline.plans import documents as plans
from quayline.sources.documents import DocumentStore, JsonCollection, TypedCollection
from tests.support import list_data_files, get_query_plan, rows
from tests.tables import get_data_folder

NOTES = Entity("notes", file_type="json", key="_id")
NOTE_SCHEMA = "_id string, created timestamp_ntz, updated timestamp_ntz"
DAY, NEXT_DAY = date(2024, 1, 2), date(2024, 1, 3)
ONE_DAY = DocumentSelection(("created", "updated"), DateRange(DAY, NEXT_DAY))


def at(hour, minute=0):
    return datetime(2024, 1, 2, hour, minute)


def count_lines_per_file(landed_run):
    files = list_data_files(landed_run.folder.path)
    return [(file.parent.name, len(file.read_text().splitlines())) for file in files]


def test_date_range_includes_today_and_trailing_days_take_precedence():
    today = date(2024, 1, 30)
    assert DateRange.resolve(today, DAY) == DateRange(DAY, date(2024, 1, 31))
    last_week = DateRange(date(2024, 1, 24), date(2024, 1, 31))
    assert DateRange.resolve(today, DAY, NEXT_DAY, trailing_days=7) == last_week


@pytest.mark.parametrize(
    "source",
    [
        {"date_field": "a", "start_date": "2024-01-02", "end_date": "2024-01-02"},
        {"date_field": "a", "start_date": "soon"},
        {"date_field": "a", "previous_x_days": 0},
        {"date_field": "a"},
        {"date_fields": [], "previous_x_days": 1},
    ],
)
def test_rejects_empty_or_invalid_selections(source):
    with pytest.raises(ConfigError):
        EntityConfig("notes", {"source": source}).document_selection(DAY)


def test_date_fields_are_merged_and_hours_interval_overrides_minutes():
    source = {
        "date_field": "a",
        "date_fields": ["b"],
        "hours_interval": 2,
        "minutes_interval": 5,
    }
    config = EntityConfig("notes", {"source": {**source, "previous_x_days": 1}})
    assert config.document_selection(DAY) == DocumentSelection(
        ("a", "b"), ONE_DAY.dates, 120
    )


@pytest.mark.parametrize(
    ("minutes", "labels"),
    [(50, ["0000-0050", "0050-0140", "2320-2400"]), (2000, ["0000-2400"] * 3)],
)
def test_slices_restart_at_midnight(frame, minutes, labels):
    times = [at(0), at(0, 50), datetime(1969, 12, 31, 23, 59, 59, 999999)]
    sliced_df = explode_into_slices(
        frame(enumerate(times), "n int, at timestamp_ntz"), [F.col("at")], minutes
    )
    assert rows(sliced_df) == [
        (n, time, time.date(), labels[n]) for n, time in enumerate(times)
    ]


def test_document_store_pushes_down_date_range_and_native_filters(frame):
    session = MagicMock()
    reader = session.read.options.return_value
    notes_df = frame([("a", at(1), None), ("b", at(1), None)], NOTE_SCHEMA)
    reader.option.return_value.load.return_value = notes_df
    native_filter = {"subject": {"$regex": "^x"}}
    selection = replace(ONE_DAY, filters=(native_filter, "_id = 'a'"))
    store = DocumentStore(session, {"collection": "notes"}, NOTE_SCHEMA)
    assert store.select(selection).count() == 1
    with pytest.raises(ConfigError, match="document_schema"):
        replace(store, schema=None)
    with pytest.raises(ConfigError, match="live document store"):
        TypedCollection(notes_df, "_id").select(selection)

    option_name, pipeline = reader.option.call_args.args
    bounds = {
        "$gte": {"$date": "2024-01-02T00:00:00Z"},
        "$lt": {"$date": "2024-01-03T00:00:00Z"},
    }
    date_filter = {"$or": [{"created": bounds}, {"updated": bounds}]}
    assert option_name == "aggregation.pipeline"
    assert json.loads(pipeline) == [{"$match": {"$and": [date_filter, native_filter]}}]


def test_date_ranges_and_nested_filters_are_pushed_down(spark, data_dir):
    plan = get_query_plan(plans.active_bulk_shipments(spark, data_dir))
    pushed_filters = next(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert "GreaterThanOrEqual(delivery.delivered_at" in pushed_filters
    assert "In(delivery.address.country" in pushed_filters
    assert "signature" not in plan and "weight_kg" not in plan


def test_oversized_one_minute_slice_is_flagged_instead_of_split(frame):
    times = [at(3, 10)] * 3 + [at(3, 11), at(23), None]
    slices_df = plan_balanced_slices(
        frame(zip(times), "at timestamp_ntz"), F.col("at"), batch_size=2
    )
    assert rows(slices_df) == [
        (DAY, "0310-0311", 3, True),
        (DAY, "0311-0322", 1, False),
        (DAY, "1200-2400", 1, False),
    ]


@pytest.mark.parametrize("plan", [plans.ingest_shipments, plans.latest_tickets])
def test_document_load_is_idempotent(spark, lake, plan):
    def run_and_capture_state():
        result_df = plan(spark, get_data_folder("sf0.001"), lake)
        row_counts = {
            name: table.read().count()
            for name, table in lake.warehouse.tables().items()
        }
        return Counter(map(repr, result_df.collect())), row_counts

    first_state = run_and_capture_state()
    assert run_and_capture_state() == first_state and first_state[1]["row_counts"] == 1


def test_sql_filters_apply_to_schemaless_documents(frame):
    created = {"created": {"$date": "2024-01-02T05:00:00Z"}}
    payloads = [
        {"n": 1e21, "by": {"id": "a"}},
        {"n": 2, "by": {"id": "a"}},
        {"n": 5, "by": None},
        {},
    ]
    json_rows = [(json.dumps(created | fields),) for fields in payloads]
    notes = JsonCollection(frame(json_rows, "body string"), "body")
    selected_df = notes.select(replace(ONE_DAY, filters=("n >= 3", "by.id = 'a'")))
    assert [json.loads(row.text) for row in selected_df.collect()] == [
        created | payloads[0]
    ]
