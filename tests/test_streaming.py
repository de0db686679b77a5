from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayline.jobs.extract import extract
from quayline.jobs.merge import KeyedTable
from quayline.model import LINEAGE_COLUMNS
from quayline.sources.formats import stream_text_files
from quayline.streaming import documents, health, loading, revisions
from quayline.streaming.sinks import run_available_now
from tests.support import (
    CATALOG_SCHEMA,
    ITEM_SCHEMA,
    ITEMS,
    LANDED_SCHEMA,
    LOG_SCHEMA,
    RUN,
    make_catalog_row,
    make_failing_source,
    landed,
    rows,
)

MINUTE = timedelta(minutes=1)

# One hour before month end, so the revised results span two partitions.
START = datetime(2024, 1, 31, 23)


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Return a helper that appends input rows and runs a streaming job from its checkpoint."""

    def append_and_run(job, schema, data):
        input_dir = str(tmp_path / "inbox")
        if data:
            frame(data, schema).coalesce(1).write.mode("append").parquet(input_dir)
        run_available_now(job(spark.readStream.schema(schema).parquet(input_dir)))

    return append_and_run


def delete_last_checkpoint_commit(lake):
    """Simulate a Spark crash between the warehouse commit and the checkpoint commit."""
    (commits_dir,) = Path(lake.root.path).glob("checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink()


def test_each_landed_file_is_loaded_once(spark, lake, tmp_path):
    header = "ID,NAME,RUN_ID,JOB_ID,JOB_RUN_AT\n"
    input_dir = tmp_path / "inbox"
    for run_id, key in (("a", "1"), ("b", "oops"), ("c", "2"), ("c", "2")):
        (input_dir / run_id).mkdir(parents=True, exist_ok=True)
        (input_dir / run_id / "0.csv").write_text(
            f"{header}{key},,{run_id},j,2024-01-01\n"
        )
        stream_df = stream_text_files(
            spark, str(input_dir), "csv", [*ITEMS.columns, *LINEAGE_COLUMNS]
        )
        run_available_now(loading.append_landed(stream_df, lake, ITEMS))
    assert rows(lake.warehouse.read("items").select("id", "name")) == [(1, ""), (2, "")]
    assert rows(lake.warehouse.read(ITEMS.quarantine).select("rejected_record.ID")) == [
        ("oops",)
    ]


def test_replayed_batch_is_not_merged_twice(lake, deliver):
    table = KeyedTable("newest", ["id"], rank=["name"], totals=["seen"])
    job = partial(loading.upsert_landed, lake=lake, entity=ITEMS, table=table)
    deliver(job, LANDED_SCHEMA, [landed(1, "b"), landed(1, "b")])
    delete_last_checkpoint_commit(lake)
    deliver(job, LANDED_SCHEMA, [landed(1, "a")])
    assert rows(lake.warehouse.read("newest").select("id", "name", "seen")) == [
        (1, "b", 3)
    ]


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    lake, deliver, monkeypatch, tmp_path
):
    job = partial(loading.append_landed, lake=lake, entity=ITEMS)
    deliver(job, LANDED_SCHEMA, [landed(1)])
    monkeypatch.setattr(lake, "checkpoint", lambda _: str(tmp_path / "new checkpoint"))
    with pytest.raises(Exception, match="behind the warehouse or new"):
        deliver(job, LANDED_SCHEMA, [landed(2)])


def test_stream_loads_landed_runs_exactly_once(frame, lake):
    def extract_and_load(run_id, keys, fail_at=99):
        source_df = make_failing_source(
            frame([(key, "n") for key in keys], ITEM_SCHEMA), fail_at
        )
        with suppress(PySparkException):
            extract(lake, ITEMS, replace(RUN, run_id=run_id), source_df)
        run_available_now(loading.stream_landed_runs(lake, ITEMS))
        return [key for (key,) in rows(lake.warehouse.read("items").select("id"))]

    run_available_now(loading.stream_landed_runs(lake, ITEMS))
    assert (
        extract_and_load("a", [1, 2])
        == extract_and_load("b", [3, 4], fail_at=4)
        == [1, 2]
    )
    assert extract_and_load("b", [3, 4]) == [1, 2, 3, 4]
    assert extract_and_load("a", [2]) == [2, 3, 4]


def test_deduplication_state_survives_crash(lake, deliver):
    schema = "id string, body string"
    job = partial(
        documents.drop_redelivered,
        lake=lake,
        table="states",
        identity="id",
        text="body",
    )
    deliver(job, schema, [("a", "{}"), ("a", "{}"), ("b", "{}"), ("c", None)])
    delete_last_checkpoint_commit(lake)
    deliver(job, schema, [("a", "{}"), ("a", "{ }")])
    states_df = lake.warehouse.read("states").select("id", "body")
    assert rows(states_df) == [("a", "{ }"), ("a", "{}"), ("b", "{}")]


def test_late_record_merges_two_sessions(lake, deliver):
    def sessionize(*arrivals):
        job = partial(loading.track_sessions, lake=lake, quiet=30 * MINUTE)
        data = [("items", file, START + minutes * MINUTE) for file, minutes in arrivals]
        deliver(job, "entity string, file_path string, landed_at timestamp_ntz", data)
        return [
            (
                (start - START) // MINUTE,
                (end - START) // MINUTE,
                record_count,
                file_count,
            )
            for _, start, end, record_count, file_count in rows(
                lake.warehouse.read(loading.SESSIONS_TABLE)
            )
        ]

    initial_sessions = sessionize(("a", -100), ("a", 0), ("b", 20), ("a", 80))
    assert initial_sessions == [(-100, -100, 1, 1), (0, 20, 2, 2), (80, 80, 1, 1)]
    assert sessionize(("b", 50)) == [(-100, -100, 1, 1), (0, 80, 4, 2)]


def test_late_source_reading_is_joined_to_target(lake, deliver):
    def run_pairing_job(*readings):
        job = partial(
            health.pair_readings,
            lake=lake,
            target_server="warehouse",
            within=60 * MINUTE,
        )
        data = [
            (1, server, "r", job_id, START + n * MINUTE, 1, None)
            for server, job_id, n in readings
        ]
        deliver(job, LOG_SCHEMA, data)
        return rows(
            lake.warehouse.read(health.PAIRS_TABLE).select(
                "target_job_id", "source_job_id"
            )
        )

    assert run_pairing_job(("warehouse", "t", 70), ("erp", "too early", 9)) == [
        ("t", None)
    ]
    late_readings = [
        ("erp", "first", 10),
        ("erp", "last", 70),
        ("erp", "after", 71),
        ("warehouse", "t", 70),
    ]
    assert run_pairing_job(*late_readings) == [("t", "first"), ("t", "last")]


def test_alarm_state_survives_restart_and_handles_late_readings(frame, lake, deliver):
    catalog_df = frame([make_catalog_row(1, "target")], CATALOG_SCHEMA)

    def run_staleness_job(stale=(), fresh=()):
        job = partial(
            health.notify_staleness,
            catalog=catalog_df,
            lake=lake,
            target_server="warehouse",
        )
        timestamps = {n: START + n * 20 * MINUTE for n in (*stale, *fresh)}
        data = [
            (
                1,
                "warehouse",
                "r",
                str(n),
                timestamp,
                1,
                timestamp if n in fresh else None,
            )
            for n, timestamp in timestamps.items()
        ]
        deliver(job, LOG_SCHEMA, data)
        transitions_df = lake.warehouse.read(health.TRANSITIONS_TABLE)
        return rows(transitions_df.select(F.col("job_id").cast("int"), "transition"))

    assert run_staleness_job(fresh=[0], stale=[1]) == [(1, "raised")]
    assert run_staleness_job(stale=[4], fresh=[5]) == [(1, "raised"), (5, "cleared")]
    revised_transitions = run_staleness_job(fresh=[2])
    assert revised_transitions == [
        (1, "raised"),
        (2, "cleared"),
        (4, "raised"),
        (5, "cleared"),
    ]


def test_late_reading_does_not_rewrite_results_for_other_tables(lake, deliver):
    job = partial(
        health.pair_readings, lake=lake, target_server="warehouse", within=60 * MINUTE
    )
    for table_id in (1, 2):
        deliver(job, LOG_SCHEMA, [(table_id, "warehouse", "r", "t", START, 1, None)])
    _, unaffected_folder = lake.warehouse.table(health.PAIRS_TABLE).folders.values()
    deliver(job, LOG_SCHEMA, [(1, "erp", "r", "late", START - MINUTE, 1, None)])
    pairs_table = lake.warehouse.table(health.PAIRS_TABLE)
    assert unaffected_folder in pairs_table.folders.values()
    assert rows(pairs_table.read().select("table_id", "source_job_id")) == [
        (1, "late"),
        (2, None),
    ]


def test_skewed_join_returns_all_pairs_and_spreads_across_tasks(frame):
    data = [(1, "r", START, str(n), 1, n < 1000) for n in range(1200)]
    schema = "table_id long, run_id string, log_datetime timestamp_ntz, job_id string, total long"
    pairs_df = health.reading_pairs(
        frame(data, f"{schema}, is_target boolean"), 60 * MINUTE
    )
    rows_per_task = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task) == 1000 * 200 and max(rows_per_task) < sum(rows_per_task) / 3
    )


def test_batch_partitions_are_compacted_by_day(frame, lake, monkeypatch):
    monkeypatch.setattr(revisions, "MAX_BATCH_PARTS", 1)
    timestamps = [START + minutes * MINUTE for minutes in (0, 70, 10, 20, 80)]
    for batch_id, timestamp in enumerate(timestamps):
        with lake.warehouse.transaction("t") as commit:
            table = revisions.TimeIndexedTable(commit, "t", "at")
            added_df = table.add(
                frame([(1, timestamp)], "key int, at timestamp_ntz"), str(batch_id)
            )
    assert len(lake.warehouse.table("t").labels) == 3
    recent_df = table.rows_of(
        revisions.AffectedKeys(added_df, ["key"], F.col("at")), 60 * MINUTE
    )
    assert rows(recent_df) == [(1, timestamp) for timestamp in sorted(timestamps)[2:]]
