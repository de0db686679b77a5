from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayline.operators.comparison import backfill_windows, chunk_checksums
from quayline.operators.key_ranges import find_key_gaps
from quayline.operators.timelines import Timeline
from quayline.plans import reconciliation
from tests.support import get_query_plan, rows


def loaded(table):
    return table.withColumns({"job_run_at": F.lit(1), "job_id": F.lit("j")})


def test_checksums_detect_moved_values_but_ignore_lossy_landing_conversions(frame):
    schema = "id bigint, a string, b string, rate double"
    source = [
        (0, "x", None, 0.0),
        (10, "ab", "c", 0.0),
        (20, "x", "", 1.0),
        (21, "y", "", 1.0),
    ]
    target = [
        (0, None, "x", 0.0),
        (10, "a", "bc", 0.0),
        (20, "y", "", 1.0),
        (21, "x", "", 1.0),
    ]
    source += [(-1, "NULL_VALUE", "", float("nan")), (-2, "", "", -0.0)]
    target += [(-1, None, "", None), (-2, "", "", 0.0), (-2, "", "", 0.0)]
    chunks = chunk_checksums(
        frame(source, schema), loaded(frame(target, schema)), "id", width=10
    )
    assert rows(chunks.select("chunk_start", "in_sync")) == [
        (-10, True),
        (0, False),
        (10, False),
        (20, False),
    ]


def test_backfill_windows_merge_across_midnight(frame):
    schema = "id bigint, at timestamp_ntz"
    times = [
        datetime(2024, 1, 2),
        datetime(2024, 1, 2, 0, 0, 1),
        datetime(2024, 1, 2, 3),
    ]
    target = frame([(0, None), (9, times[2])], schema)
    assert rows(
        backfill_windows(frame(enumerate(times), schema), target, "id", "at")
    ) == [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1), 2, 1),
        (datetime(2024, 1, 2, 2), datetime(2024, 1, 2, 3), 1, 1),
    ]


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([], []),
        ([5], []),
        ([*range(10), 18], []),
        ([*range(10), 19], [(9, 19, 10, False, 1)]),
        (
            [*range(-(2**63), 9 - 2**63), 2**63 - 1],
            [(8 - 2**63, 2**63 - 1, 2**64 - 9, True, 1)],
        ),
    ],
)
def test_reports_only_key_gaps_above_five_times_the_average(frame, keys, expected):
    assert (
        rows(find_key_gaps(frame(zip(keys), "id bigint"), "id", factor=5, reach=10))
        == expected
    )


@settings(max_examples=3)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 9) | st.none()), min_size=40)
)
def test_block_partitioning_does_not_change_timeline_results(frame, values):
    df = frame([(n, *row) for n, row in enumerate(values)], "n int, key int, value int")

    def scan_timeline(block):
        timeline = Timeline(["key"], ["n"], block)
        result = timeline.scan(df, ["value"], ["value"], {"total": F.col("value")})
        return rows(result.select("n", "previous", "following", "total"))

    assert scan_timeline(F.floor(F.col("n") / 4)) == scan_timeline(None)


def test_comparison_prunes_unused_columns(spark, data_dir):
    for build_query in (
        reconciliation.unmatched_payments,
        reconciliation.mismatch_ranges,
    ):
        query_plan = get_query_plan(build_query(spark, data_dir))
        assert "memo" not in query_plan and "partial_max_by" in query_plan
        assert "NestedLoop" not in query_plan and "Python" not in query_plan
