"""Test operators on small inputs with hand-computed expected results."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayline.jobs import stage
from quayline.operators import comparison, health_trends, lineage, profiles
from tests.support import FIXED_NOW, LOG_SCHEMA, rows

DAY = timedelta(days=1)
D1, D2, D3, D4 = (datetime(2024, 1, day) for day in range(1, 5))
SOURCE_SCHEMA = "id bigint, name string, at timestamp_ntz"
TARGET_SCHEMA = f"{SOURCE_SCHEMA}, job_run_at timestamp_ntz, job_id string"


def test_classifies_unmatched_keys_as_deleted_missed_or_pending(frame):
    source_df = frame(
        [(1, "both", D1), (2, "skipped", D1), (4, "new", D1)], SOURCE_SCHEMA
    )
    target_rows = [
        (1, "both", D1, D1, "a"),
        (3, "old", D1, D1, "z"),
        (3, "last", D1, D2, "a"),
    ]
    assert rows(
        comparison.find_unmatched_keys(
            source_df, frame(target_rows, TARGET_SCHEMA), "id", ["name"]
        )
    ) == [
        (2, "missed", 0, "skipped"),
        (3, "deleted", 2, "last"),
        (4, "pending", 0, "new"),
    ]


def test_classifies_value_differences_by_cause(frame):
    source_rows = [
        (1, "b", D4),
        (2, "b", D3),
        (3, "a ", D1),
        (4, "NULL_VALUE", D3),
        (5, "only", D1),
    ]
    target_rows = [
        *((key, "a", D1, D1, "j") for key in (1, 2, 3)),
        (4, None, D3, D3, "j"),
    ]
    input_dfs = frame(source_rows, SOURCE_SCHEMA), frame(target_rows, TARGET_SCHEMA)
    assert rows(comparison.find_value_differences(*input_dfs, "id", "at", D1)) == [
        (1, "name,at", "pending"),
        (2, "name,at", "missed_update"),
        (3, "name", "silent_change"),
    ]


def test_control_totals_balance_only_when_counts_and_amounts_match(frame):
    def make_amounts_df(*data):
        return frame(
            [(db, amount and Decimal(amount)) for db, amount in data],
            "db string, amount decimal(18,2)",
        )

    source_df = make_amounts_df(
        ("a", "1.10"), ("a", "2.20"), (None, None), ("b", "5.00")
    )
    target_df = make_amounts_df(("a", "3.30"), (None, None), ("b", "4.99"))
    assert rows(
        comparison.compute_control_totals(source_df, target_df, ["db"], "amount")
    ) == [
        (None, 1, 1, 0, 0, 0, True),
        ("a", 2, 1, Decimal("3.30"), Decimal("3.30"), 0, False),
        ("b", 1, 1, 5, Decimal("4.99"), Decimal("0.01"), False),
    ]


def test_sample_comparison_checks_only_sampled_keys(frame):
    # Keys 27, 60 and 63 are sampled because their MD5 hashes start with 0; key 1 is not.
    source_df = frame([(key, "db", D2) for key in (1, 27, 60, 63)], SOURCE_SCHEMA)
    target_rows = [
        (27, "db", D1, D1, "j"),
        (27, "db", D2, D2, "j"),
        (60, "db", D1, D1, "j"),
    ]
    result_df = comparison.compare_key_sample(
        source_df, frame(target_rows, TARGET_SCHEMA), "id", "name", ["at"]
    )
    assert rows(result_df) == [("db", 3, 1, 1, 2 / 3)]


def test_orphan_references_are_counted_per_child_table_and_classified(frame):
    schema = "id bigint, child_id string, created_at timestamp_ntz"
    child_dfs = {
        "payments": frame(
            [(1, "p", D1), (2, "q", D3), (2, "q", D2), (None, "r", D1)], schema
        ),
        "shipments": frame([(2, "s", D4), (3, "t", None)], schema),
    }
    loaded_parents_df = frame([(1,)], "id bigint")
    source_parents_df = frame([(1,), (2,)], "id bigint")
    assert rows(
        comparison.find_orphan_references(
            child_dfs, loaded_parents_df, source_parents_df, "id"
        )
    ) == [
        (2, 1, 1, D2, "not_loaded_yet"),
        (3, 0, 1, None, "unknown_at_source"),
    ]


def test_snapshot_diff_detects_inserts_updates_and_deletes(frame):
    new_df = frame(
        [(1, "NULL_VALUE", D1), (2, "B", D1), (4, None, None)], SOURCE_SCHEMA
    )
    old_df = frame([(1, None, D1), (2, "b", D1), (3, None, None)], SOURCE_SCHEMA)
    changes_df = comparison.diff_snapshots(new_df, old_df, "id").drop(
        "old_values", "new_values"
    )
    assert rows(changes_df) == [
        (2, "update", "name"),
        (3, "delete", None),
        (4, "insert", None),
    ]


def test_column_profile_counts_null_distinct_and_lossy_values(frame):
    data = [
        ("📦" * 11, 0.0),
        ("NULL_VALUE", -0.0),
        (None, float("nan")),
        ("NULL_VALUE", None),
    ]
    assert rows(
        profiles.profile_columns({"source": frame(data, "name string, rate double")})
    ) == [
        ("source", "name", 4, 1, 2, 2, 11),
        ("source", "rate", 4, 1, 2, 1, None),
    ]


def test_lineage_reports_furthest_stage_reached_by_each_job(frame):
    id_schema = "run_id string, job_id string"
    audit_rows = [("r", "empty", "erp", D1, '{"CONFIG_PARAMETER_01": "x"}')]
    detail_schema = "source_server string, created_at timestamp_ntz, data_json string"
    audit_df = frame(audit_rows, f"{id_schema}, {detail_schema}")
    landed_df = frame([("r", "waiting"), ("r", "once")], id_schema)
    target_df = frame(
        [("r", "once", 1), ("r", "twice", 1), ("r", "twice", 1)],
        f"{id_schema}, id bigint",
    )
    lineage_df = lineage.trace_jobs(audit_df, landed_df, target_df, "id")
    columns = ("job_id", "parameter_01", "landed_rows", "loaded_rows", "job_state")
    assert rows(lineage_df.select(*columns)) == [
        ("empty", "x", 0, 0, "no_data"),
        ("once", None, 1, 1, "loaded"),
        ("twice", None, 0, 2, "loaded_with_repeats"),
        ("waiting", None, 1, 0, "landed"),
    ]


def test_classifies_row_count_changes(frame):
    daily_counts = [(10, 10), (12, 12), (15, 12), (16, 20), (16, 16), (3, 16)]
    log_rows = [
        (1, server, str(day), "j", D1 + day * DAY, row_count, None)
        for day, counts in enumerate(daily_counts)
        for server, row_count in zip(("erp", "warehouse"), counts)
    ]
    assert rows(
        health_trends.count_movements(frame(log_rows, LOG_SCHEMA), "warehouse")
    ) == [
        (1, "2", 3, 0, "target_stalled"),
        (1, "3", 1, 8, "target_overshot"),
        (1, "4", 0, -4, "target_shrank"),
        (1, "5", -13, 0, "source_shrank"),
    ]


def test_growth_forecast_uses_least_squares_regression(frame):
    readings = [(1, -2, 0), (1, -1, 10), (1, -1, 10), (1, 0, 50), (2, 0, 7)]
    log_rows = [
        (table_id, "erp", "r", str(day), FIXED_NOW + day * DAY, row_count, None)
        for table_id, day, row_count in readings
    ]
    first, second = rows(
        health_trends.growth_forecast(frame(log_rows, LOG_SCHEMA), "wh", FIXED_NOW, 3)
    )
    assert first == pytest.approx((1, 3, 25, 120)) and second == (2, 1, None, None)


def test_routes_records_to_entity_table_or_dead_letter_table(frame, lake):
    data = [("items", '{"A": "1"}'), ("items", '{"A": 1}'), ("Items", "{")]
    with lake.warehouse.transaction(stage.DEAD_LETTER_TABLE) as commit:
        stage.route_records(
            commit, frame(data, "entity string, payload string"), ["items"], "b"
        )
    assert rows(lake.warehouse.read("raw_items").select(F.to_json("record"))) == [
        ('{"A":"1"}',)
    ]
    assert rows(lake.warehouse.read(stage.DEAD_LETTER_TABLE)) == [
        ("Items", "{", "unknown_entity"),
        ("items", '{"A": 1}', "unreadable"),
    ]
