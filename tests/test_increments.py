from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayline.config import Overrides
from quayline.errors import ConfigError
from quayline.operators.increments import Increment, SourceIncrements, high_watermark
from quayline.sources.dataset import Dataset
from tests.support import FIXED_NOW, get_query_plan, rows

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def test_key_increment_rounds_up_to_full_chunks():
    assert Increment.after(1000, 2000, 5000, FIXED_NOW) == Increment(1000, 7000, 2000)


def test_last_time_chunk_is_truncated_at_upper_bound():
    start = datetime(2023, 12, 1)
    durations = [
        chunk.end - chunk.start
        for _, chunk in Increment.after(start, 7, 10, FIXED_NOW).chunks()
    ]
    assert durations == [7 * DAY, 3 * DAY]


def test_upper_bound_just_after_now_extends_to_now_plus_one_day():
    assert Increment.after(FIXED_NOW - DAY, 1, 1, FIXED_NOW).end == FIXED_NOW
    assert (
        Increment.after(FIXED_NOW - DAY + TICK, 1, 1, FIXED_NOW).end == FIXED_NOW + DAY
    )


@pytest.mark.parametrize(("size", "offset"), [(0, 1), (-1, 1), (1, -1)])
def test_rejects_invalid_chunk_size_or_offset(size, offset):
    with pytest.raises(ConfigError):
        Increment.after(0, size, offset, FIXED_NOW)


@given(st.integers(-50, 50), st.integers(1, 9), st.integers(0, 60), st.integers(1, 20))
def test_batched_chunks_cover_increment_without_gaps_or_overlaps(
    start, size, offset, stride
):
    increment = Increment.after(start, size, offset, FIXED_NOW)
    chunks = [chunk for batch in increment.pieces(stride) for chunk in batch.chunks()]
    covered = [
        (key, n) for n, chunk in chunks for key in range(chunk.start + 1, chunk.end + 1)
    ]
    assert covered == [
        (key, (key - start - 1) // size) for key in range(start + 1, increment.end + 1)
    ]
    assert all(left.end == right.start for (_, left), (_, right) in pairwise(chunks))


def test_boundary_row_belongs_to_exactly_one_chunk(frame):
    keys_df = frame([(key,) for key in (None, -5, -4, 0, 1, 5, 6)], "id bigint")
    assert rows(Increment(-5, 5, 5).take(keys_df, "id")) == [
        (-4, 0),
        (0, 0),
        (1, 1),
        (5, 1),
    ]
    start_inclusive = Increment(-5, 5, 5, include_start=True)
    assert rows(start_inclusive.take(keys_df, "id")) == [
        (-5, 0),
        (-4, 0),
        (0, 1),
        (1, 1),
    ]


def test_time_chunks_keep_microsecond_precision_across_dst_transition(frame):
    start = datetime(2023, 3, 25, 12)
    times = [start, start + TICK, start + DAY, start + DAY + TICK]
    chunked_df = Increment(start, start + 2 * DAY, DAY).take(
        frame(zip(times), "at timestamp_ntz"), "at"
    )
    assert rows(chunked_df) == [(times[1], 0), (times[2], 0), (times[3], 1)]


def test_increment_handles_max_bigint_key(frame):
    increment = Increment.after(2**63 - 3, 100, 100, FIXED_NOW)
    assert rows(increment.take(frame([(2**63 - 1,)], "id bigint"), "id")) == [
        (2**63 - 1, 0)
    ]


def test_increment_uses_single_scan_with_predicate_pushdown(spark, data_dir):
    plan = get_query_plan(
        Increment(10, 90, 5).take(
            Dataset(spark, data_dir)["src_payments"], "payment_id"
        )
    )
    assert "GreaterThan(payment_id,10), LessThanOrEqual(payment_id,90)" in plan
    assert "Exchange" not in plan and "Union" not in plan


@pytest.mark.parametrize(
    ("keys", "expected"), [([], -1), ([None], -1), ([0], 0), ([3, 7], 7)]
)
def test_default_watermark_applies_only_to_empty_or_all_null_input(
    frame, keys, expected
):
    assert high_watermark(frame(zip(keys), "id bigint"), "id", -1) == expected


def test_multi_source_chunks_match_single_source_chunks(frame):
    starts = {
        "old": FIXED_NOW - 40 * DAY,
        "recent": FIXED_NOW - 2 * DAY,
        "ahead": FIXED_NOW + 2 * DAY,
    }
    increments = SourceIncrements(
        frame(starts.items(), "db string, start timestamp_ntz"), "db", 2, 5, FIXED_NOW
    )
    assert rows(increments.chunks()) == sorted(
        (name, number, chunk.start, chunk.end)
        for name, start in starts.items()
        for number, chunk in Increment.after(start, 2, 5, FIXED_NOW).chunks()
    )


def test_parses_typed_and_unset_overrides():
    assert Overrides.parse("NOTSET", "NOTSET", "NOTSET", "NOTSET") == Overrides()
    assert Overrides.parse("0", "integer", offset="45") == Overrides(0, 45)
    assert Overrides.parse("05.12.2023", "datetime", "%d.%m.%Y").start == datetime(
        2023, 12, 5
    )


@pytest.mark.parametrize(
    "given_as", [("1", "float"), ("soon", "datetime"), ("1.5", "integer")]
)
def test_rejects_invalid_overrides(given_as):
    with pytest.raises(ConfigError):
        Overrides.parse(*given_as)
