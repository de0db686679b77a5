from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark import TaskContext

from quayline import Entity
from quayline.errors import RowCountMismatchError, StaleRunError, IncompleteRunError
from quayline.jobs import load
from quayline.jobs.extract import extract
from quayline.jobs.ingest import (
    Cursor,
    ingest_until_caught_up,
    ingest,
    ingest_with_lookback,
)
from quayline.operators.increments import Increment
from quayline.session import run_concurrently
from tests.support import (
    FIXED_NOW,
    ITEM_SCHEMA,
    ITEMS,
    LANDED_SCHEMA,
    RUN,
    list_data_files,
    landed,
    rows,
)


@pytest.fixture
def items(frame):
    return lambda *keys: frame([(key, "n") for key in keys], ITEM_SCHEMA)


def stored(lake):
    return rows(lake.warehouse.read("items").select("id", "run_id"))


def read_logged_row_counts(lake):
    return rows(lake.warehouse.read("row_counts").select("run_id", "total_rows_loaded"))


def test_rejects_run_that_has_not_landed(lake):
    with pytest.raises(IncompleteRunError):
        load.load_run(lake, ITEMS, RUN)


def test_loads_pending_runs_once_and_skips_incomplete_runs(lake, items):
    extract(lake, ITEMS, RUN, items(1, 2))
    lake.landing.run(ITEMS, "only started").resume_at(2)
    assert load.load_pending_runs(lake, ITEMS, RUN) == {"run-1": 2}
    assert load.load_pending_runs(lake, ITEMS, RUN) == {}


def test_failed_snapshot_load_preserves_previous_snapshot(lake, frame, items):
    extract(lake, ITEMS, RUN, items(1))
    load.load_run(lake, ITEMS, RUN, replace_table=True)
    second_run = replace(RUN, run_id="run-2")
    extract(
        lake,
        ITEMS,
        second_run,
        frame([("2", "n"), ("three", "n")], "id string, name string"),
    )
    with pytest.raises(Exception, match="not a valid bigint: three"):
        load.load_run(lake, ITEMS, second_run, replace_table=True)
    assert stored(lake) == [(1, "run-1")] and read_logged_row_counts(lake) == [
        ("run-1", 1)
    ]


def test_missing_landed_file_raises_row_count_mismatch(lake, items):
    chunked_df = Increment(0, 2, 1).take(items(1, 2), "id")
    list_data_files(extract(lake, ITEMS, RUN, chunked_df).folder.path)[0].unlink()
    with pytest.raises(RowCountMismatchError, match="extracted 2 rows, landed 1"):
        load.load_run(lake, ITEMS, RUN)
    assert "items" not in lake.warehouse.tables()


def test_loads_same_run_id_from_multiple_servers_concurrently(lake, items):
    def extract_and_load(server_index):
        entity = replace(ITEMS, server=f"erp-{server_index}")
        extract(lake, entity, RUN, items(server_index))
        load.load_run(lake, entity, RUN)

    run_concurrently(extract_and_load, range(3))
    assert stored(lake) == [(0, "run-1"), (1, "run-1"), (2, "run-1")]
    assert read_logged_row_counts(lake) == [("run-1", 1)] * 3


def test_load_quarantines_invalid_records_and_is_idempotent(lake, frame, caplog):
    records = [landed(1), landed(1), landed("x"), landed("y", run_id="b")]
    for _ in range(2):
        unloaded_df = load.get_unloaded_runs(
            lake.warehouse, ITEMS, frame(records, LANDED_SCHEMA)
        )
        load.load_runs(lake.warehouse, ITEMS, RUN, unloaded_df)
        assert stored(lake) == [(1, "a"), (1, "a")] and read_logged_row_counts(
            lake
        ) == [("a", 2), ("b", 0)]
        quarantined_df = lake.warehouse.read(ITEMS.quarantine).select(
            "rejected_record.*"
        )
        assert rows(quarantined_df) == records[2:]
    assert "1 runs loaded no rows" in caplog.text


def test_strict_load_rejects_entire_run_and_logs_reason(lake, frame, caplog):
    records_df = frame([landed(1), landed("x"), landed(2, run_id="b")], LANDED_SCHEMA)
    counts_df = load.load_runs(
        lake.warehouse, ITEMS, RUN, records_df, all_or_nothing=True
    )
    assert rows(counts_df) == [("a", 1, 1), ("b", 1, 0)]
    assert stored(lake) == [(2, "b")] and read_logged_row_counts(lake) == [("b", 1)]
    assert "run a of items is refused: id is 'x'" in caplog.text


@pytest.mark.parametrize("autocommit", [False, True])
def test_restart_completes_load_that_failed_before_logging_row_counts(
    lake, frame, monkeypatch, autocommit
):
    records_df = frame([landed(1), landed(2, run_id="b")], LANDED_SCHEMA)
    load.load_runs(lake.warehouse, ITEMS, RUN, records_df.filter("run_id = 'a'"))

    def load_unlogged_runs():
        unlogged_df = load.get_unlogged_runs(lake.warehouse, ITEMS, records_df)
        return load.load_runs(
            lake.warehouse, ITEMS, RUN, unlogged_df, autocommit=autocommit
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(load, "log_row_counts", lambda *_: 1 / 0)
        load_unlogged_runs()
    assert len(stored(lake)) == (2 if autocommit else 1) and read_logged_row_counts(
        lake
    ) == [("a", 1)]
    assert rows(load_unlogged_runs()) == [("b", 1, 0)]
    assert stored(lake) == [(1, "a"), (2, "b")] and read_logged_row_counts(lake) == [
        ("a", 1),
        ("b", 1),
    ]


def test_keeps_only_latest_job_per_run(frame):
    latest_record = ("3", "n", "a", "first-by-name", "2024-01-02 00:00:00")
    records_df = frame(
        [landed(1), landed(2), latest_record, landed(4, run_id="b")], LANDED_SCHEMA
    )
    assert rows(load.get_latest_jobs(records_df)) == [
        ("a", "first-by-name", 2),
        ("b", "j", 0),
    ]
    assert rows(load.drop_superseded_jobs(records_df)) == [
        latest_record,
        landed(4, run_id="b"),
    ]


def test_ingest_retry_reuses_increment_unless_run_is_stale(lake, items):
    source_df = items(*range(10))
    cursor = Cursor("id", -1, size=2, offset=4)
    first_increment = ingest(lake, ITEMS, RUN, source_df, cursor)
    assert (
        ingest(lake, ITEMS, replace(RUN, job_id="job-2"), source_df, cursor)
        == first_increment
    )
    assert (
        ingest(lake, ITEMS, replace(RUN, run_id="run-2"), source_df, cursor).start == 3
    )
    with pytest.raises(StaleRunError):
        ingest(lake, ITEMS, RUN, source_df, cursor)
    assert stored(lake) == [(key, "run-1" if key < 4 else "run-2") for key in range(8)]
    assert read_logged_row_counts(lake) == [("run-1", 4), ("run-2", 4)]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    source_df = spark.range(50_000, numPartitions=2).selectExpr("id", "'n' AS name")
    flaky_df = source_df.mapInArrow(fail_first_attempt, ITEM_SCHEMA)
    extract(lake, ITEMS, RUN, flaky_df)
    assert load.load_run(lake, ITEMS, RUN) == 50_000
    assert lake.warehouse.read("items").select("id").distinct().count() == 50_000


def test_backfill_does_not_lower_watermark(lake, items):
    lake.warehouse.put("items", items(7), "earlier")
    lake.warehouse.put("items", items(2), "backfill")
    assert (
        ingest(lake, ITEMS, RUN, items(2, 7), Cursor("id", -1, size=2, offset=4)).start
        == 7
    )


def test_catch_up_stalls_at_key_gap_and_resumes_once_filled(lake, items, caplog):
    cursor = Cursor("id", -1, size=2, offset=4)
    runs_df = ingest_until_caught_up(lake, ITEMS, RUN, items(0, 3, 9), cursor)
    assert rows(runs_df) == [(1, -1, 2, 2, 1), (2, 3, 0, 0, 1)]
    assert "stalled at 3 with 1 rows" in caplog.text
    ingest_until_caught_up(
        lake, ITEMS, RUN, items(0, 3, 6, 9), replace(cursor, offset=6)
    )
    assert [key for key, _ in stored(lake)] == [0, 3, 6, 9]


def test_lookback_loads_late_arriving_rows_once(lake, frame):
    entity = Entity("items", {"id": "bigint", "at": "timestamp"}, key="id")
    day = timedelta(days=1)
    cursor = Cursor("at", FIXED_NOW - 9 * day, size=7, offset=30)

    def run_ingest(run_id, source_rows):
        source_df = frame(source_rows, "id bigint, at timestamp_ntz")
        run = replace(RUN, run_id=run_id)
        loaded_df = ingest_with_lookback(lake, entity, run, source_df, cursor, 2 * day)
        return rows(loaded_df.select("id", "was_late"))

    assert run_ingest("a", [(1, FIXED_NOW - day)]) == [(1, False)]
    next_snapshot = [
        (1, FIXED_NOW - day),
        (2, FIXED_NOW - 3 * day),
        (3, FIXED_NOW - 4 * day),
        (4, FIXED_NOW),
        (5, None),
    ]
    assert (
        run_ingest("b", next_snapshot)
        == run_ingest("b", next_snapshot)
        == [(2, True), (4, False)]
    )
    assert stored(lake) == [(1, "a"), (2, "b"), (4, "b")]


def test_watermark_is_tracked_per_server(lake, items):
    cursor = Cursor("id", -1, size=100, offset=100)
    ingest(lake, replace(ITEMS, server="a"), RUN, items(50, 60), cursor)
    ingest(lake, replace(ITEMS, server="a/b"), RUN, items(1, 2, 70), cursor)
    second_run = replace(RUN, run_id="run-2")
    increment = ingest(
        lake, replace(ITEMS, server="a"), second_run, items(60, 61), cursor
    )
    assert increment.start == 60 and [key for key, _ in stored(lake)] == [
        1,
        2,
        50,
        60,
        61,
        70,
    ]


def test_snapshot_overwrites_only_rows_from_the_same_server(lake, items):
    for server, run_id, keys in (("a", "1", [1, 2]), ("b", "1", [3]), ("a", "2", [4])):
        entity = replace(ITEMS, server=server, server_column="server")
        extract(lake, entity, replace(RUN, run_id=run_id), items(*keys))
        load.load_run(lake, entity, replace(RUN, run_id=run_id), replace_table=True)
    assert rows(lake.warehouse.read("items").select("id", "server")) == [
        (3, "b"),
        (4, "a"),
    ]


def test_row_count_log_includes_all_empty_runs_and_is_not_rewritten(
    lake, frame, caplog
):
    records = [landed("bad", run_id=f"run {number}") for number in range(50)]
    load.load_runs(lake.warehouse, ITEMS, RUN, frame(records, LANDED_SCHEMA))
    assert (
        "50 runs loaded no rows" in caplog.text
        and len(read_logged_row_counts(lake)) == 50
    )
    folders_before = lake.warehouse.table("row_counts").folders
    load.load_runs(lake.warehouse, ITEMS, RUN, frame([landed(1)], LANDED_SCHEMA))
    assert folders_before.items() < lake.warehouse.table("row_counts").folders.items()


def test_get_unloaded_runs_scales_to_many_runs(spark, lake):
    def make_runs_df(count):
        return spark.range(count).selectExpr("CAST(id AS STRING) AS run_id")

    lake.warehouse.replace("items", make_runs_df(150_000))
    assert rows(
        load.get_unloaded_runs(lake.warehouse, ITEMS, make_runs_df(150_001))
    ) == [("150000",)]


def test_watermark_and_overwrite_are_scoped_by_server_in_shared_part(
    lake, frame, items
):
    lake.warehouse.replace(
        "items", frame([(5, "a"), (90, "b")], "id bigint, server string")
    )
    entity = replace(ITEMS, server="a", server_column="server")
    assert (
        ingest(lake, entity, RUN, items(5, 6), Cursor("id", -1, size=9, offset=9)).start
        == 5
    )
    extract(lake, entity, replace(RUN, run_id="full"), items(7))
    load.load_run(lake, entity, replace(RUN, run_id="full"), replace_table=True)
    assert rows(lake.warehouse.read("items").select("id", "server")) == [
        (7, "a"),
        (90, "b"),
    ]
