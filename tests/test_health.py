from dataclasses import replace
from datetime import timedelta

import pytest
from quayline.operators import health
from tests.support import CATALOG_SCHEMA, FIXED_NOW, LOG_SCHEMA, make_catalog_row, rows


def make_reading(
    table_id, environment, total=1, age=timedelta(), run_id="r", job_id="j"
):
    latest_timestamp = None if age is None else FIXED_NOW - age
    return table_id, environment, run_id, job_id, FIXED_NOW, total, latest_timestamp


def test_row_count_alarms(frame):
    # (source count, target count, threshold %, expected difference %, expected alarm)
    cases = [
        (100, 95, 5.0, 5.0, 0),
        (100, 106, 5.0, 6.0, 1),
        (0, 0, 0.0, 0.0, 0),
        (0, 1, 5.0, None, 1),
        (None, 1, 5.0, None, 1),
        (100, 0, None, 100.0, 0),
        (2**62, -(2**62), 5.0, 200.0, 1),
    ]
    log_rows = [
        make_reading(n, environment, total)
        for n, case in enumerate(cases)
        for environment, total in zip(("erp", "warehouse"), case)
    ]
    catalog_rows = [
        make_catalog_row(n, "target", percent=case[2]) for n, case in enumerate(cases)
    ]
    results_df = health.evaluate_checks(
        frame(log_rows, LOG_SCHEMA), frame(catalog_rows, CATALOG_SCHEMA), "warehouse"
    )
    actual_df = results_df.select(
        "tgt_table_id", "row_count_difference_percentage", "row_count_alarm"
    )
    assert rows(actual_df) == [(n, *case[3:]) for n, case in enumerate(cases)]


def test_freshness_minutes_are_truncated_toward_zero(frame):
    ages = [
        *(timedelta(seconds=seconds) for seconds in (3659.999999, 3660, -119)),
        None,
    ]
    log_rows = [
        make_reading(n, env, age=age)
        for n, age in enumerate(ages)
        for env in ("erp", "warehouse")
    ]
    catalog_df = frame(
        [make_catalog_row(n, "target") for n in range(4)], CATALOG_SCHEMA
    )
    results_df = health.evaluate_checks(
        frame(log_rows, LOG_SCHEMA), catalog_df, "warehouse"
    )
    actual_df = results_df.select(
        "tgt_table_id", "data_freshness_difference_minutes", "data_freshness_alarm"
    )
    assert rows(actual_df) == [(0, 60, 0), (1, 61, 1), (2, -1, 0), (3, None, 1)]


def test_readings_are_matched_only_within_the_same_run(frame, monkeypatch):
    monkeypatch.setattr(health, "_RUNS_PER_PAGE", 1)
    log_rows = [
        make_reading(1, "erp", total=1, job_id="j1"),
        make_reading(1, "erp", total=2, job_id="j2"),
        make_reading(1, "warehouse"),
        make_reading(1, "warehouse", run_id="half"),
        make_reading(9, "erp", run_id="none"),
    ]
    catalog_df = frame(
        [make_catalog_row(1, "target"), make_catalog_row(1, "source")], CATALOG_SCHEMA
    )
    inputs = (frame(log_rows, LOG_SCHEMA), catalog_df, "warehouse")
    assert rows(health.evaluate_checks(*inputs).select("run_id", "src_row_count")) == [
        ("r", 2)
    ]
    assert rows(health.find_unmeasured_entries(*inputs).select("run_id", "reason")) == [
        ("half", "source_missing"),
        ("none", "both_missing"),
    ]
