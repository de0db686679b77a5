from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quayline import Entity
from quayline.errors import CommitConflictError
from quayline.jobs import load, maintenance, merge
from quayline.jobs.extract import extract
from quayline.sources.warehouse import PART_LABEL
from tests.support import (
    ITEM_SCHEMA,
    ITEMS,
    LANDED_SCHEMA,
    RUN,
    list_data_files,
    make_failing_source,
    landed,
    rows,
)

VERSION_SCHEMA = "id bigint, version int, seen bigint"
STAGE_SCHEMA = (
    "record_id bigint, entity string, landed_at timestamp_ntz, payload string"
)


@pytest.fixture
def warehouse(lake):
    return lake.warehouse


@pytest.fixture
def table(spark):
    return merge.KeyedTable("t", ["id"])


def merge_changes(warehouse, table, changes_df):
    with warehouse.transaction(table.name) as commit:
        table.merge(commit, changes_df)


def test_merge_is_order_independent(frame, warehouse, table):
    batches = [
        [(1, 2, 1), (1, None, 1), (-1, None, 1)],
        [(1, 1, 1), (-1, 0, 1), (25, 1, 1)],
    ]
    for name, ordered_batches in (("forward", batches), ("backward", batches[::-1])):
        ranked_table = replace(table, name=name, rank=["version"], totals=["seen"])
        for batch in ordered_batches:
            merge_changes(warehouse, ranked_table, frame(batch, VERSION_SCHEMA))
        assert rows(warehouse.read(name)) == [(-1, 0, 2), (1, 2, 3), (25, 1, 1)]


@pytest.mark.parametrize(
    "key", ["(id - 9) * abs(id - 9)", "format_string('é %06d', id)"]
)
def test_merge_splits_growing_partitions_and_rewrites_only_affected_ones(
    spark, warehouse, table, key
):
    def make_items(start, end, name):
        return spark.range(start, end).selectExpr(f"{key} AS id", f"'{name}' AS name")

    table.fill(warehouse, make_items(0, 20_000, "old"))
    initial_partition_count = len(warehouse.table("t").labels)
    merge_changes(warehouse, table, make_items(10_000, 200_000, "old"))
    before = warehouse.table("t")
    sizes = [
        size for _, size in before.labelled().groupBy(PART_LABEL).count().collect()
    ]
    assert len(sizes) > 2 * initial_partition_count and max(sizes) < 3 * sum(
        sizes
    ) / len(sizes)

    merge_changes(warehouse, table, make_items(199_990, 200_010, "new"))
    after = warehouse.table("t")
    rewritten = after.only(
        label for label, _ in after.folders.items() - before.folders.items()
    )
    assert rewritten.read().count() < 0.2 * 200_000
    assert rows(after.read().groupBy("name").count()) == [("new", 20), ("old", 199_990)]


def test_merges_into_table_created_by_full_load(frame, warehouse, table):
    warehouse.replace("t", frame([(1, "old"), (2, "old")], ITEM_SCHEMA))
    merge_changes(warehouse, table, frame([(2, "new")], ITEM_SCHEMA))
    assert rows(warehouse.read("t")) == [(1, "old"), (2, "new")]


def test_concurrent_merge_raises_commit_conflict(frame, warehouse, table):
    with pytest.raises(CommitConflictError), warehouse.transaction("t") as stale_commit:
        table.merge(stale_commit, frame([(1, "slow")], ITEM_SCHEMA))
        merge_changes(warehouse, table, frame([(2, "quick")], ITEM_SCHEMA))
    assert rows(warehouse.read("t")) == [(2, "quick")]


def test_failed_upsert_leaves_all_tables_unchanged(
    frame, warehouse, table, monkeypatch
):
    merge.upsert(warehouse, table, ITEMS, RUN, frame([landed(1, "old")], LANDED_SCHEMA))
    before = warehouse.tables()
    monkeypatch.setattr(merge, "log_row_count", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        changes_df = frame([landed(1, "new"), landed("x")], LANDED_SCHEMA)
        merge.upsert(warehouse, table, ITEMS, replace(RUN, run_id="run-2"), changes_df)
    assert warehouse.tables() == before


def test_repair_is_idempotent_and_restores_soft_deleted_rows(frame, warehouse, table):
    target_df = frame([(1, None), (2, "cut"), (3, "gone")], ITEM_SCHEMA).withColumn(
        "run_id", F.lit("a")
    )
    table.fill(warehouse, merge.add_repair_columns(target_df))
    source_rows = [(1, "NULL_VALUE"), (2, "cut off"), (4, None)]
    merge.repair_from_source(warehouse, table, frame(source_rows, ITEM_SCHEMA), RUN)
    assert rows(warehouse.read("t")) == [
        (1, None, "a", False, "unchanged"),
        (2, "cut off", "run-1", False, "updated"),
        (3, "gone", "run-1", True, "deleted"),
        (4, None, "run-1", False, "inserted"),
    ]
    repaired_tables = warehouse.tables()
    assert merge.repair_from_source(
        warehouse, table, frame(source_rows, ITEM_SCHEMA), RUN
    ).isEmpty()
    assert warehouse.table("t").folders == repaired_tables["t"].folders
    restored_df = merge.repair_from_source(
        warehouse, table, frame([*source_rows, (3, "gone")], ITEM_SCHEMA), RUN
    )
    assert rows(restored_df) == [(3, "gone", "run-1", False, "inserted")]


def test_rollback_modifies_only_partitions_containing_the_run(frame, warehouse):
    schema = "id bigint, run_id string"
    warehouse.put("t", frame([(1, "bad 1%"), (2, "good")], schema), "mixed")
    warehouse.put("t", frame([(3, "bad 1%"), (4, "good")], schema), F.col("run_id"))
    unaffected_folder = warehouse.table("t").folders["good"]
    removed_df = maintenance.roll_back(warehouse, Entity("t"), "bad 1%")
    assert rows(removed_df.select("id")) == [(1,), (3,)]
    after = warehouse.table("t")
    assert (
        after.labels == {"mixed", "good"} and after.folders["good"] == unaffected_folder
    )
    assert rows(after.read()) == [(2, "good"), (4, "good")]
    assert maintenance.roll_back(warehouse, Entity("t"), "bad 1%").isEmpty()
    assert warehouse.table("t") == after


def test_failed_rewrite_leaves_table_readable(spark, warehouse, monkeypatch):
    warehouse.replace("t", spark.range(4).withColumn("name", F.lit("n")))
    monkeypatch.setattr(
        maintenance, "without_copies", lambda df, _: make_failing_source(df, 2)
    )
    with pytest.raises(Exception, match="connection lost"):
        maintenance.deduplicate_table(warehouse, "t")
    assert warehouse.read("t").count() == 4


def test_deduplication_removes_duplicates_and_keeps_distinct_versions(frame, warehouse):
    first_run_at = datetime(2024, 1, 1)
    second_run_at = datetime(2024, 1, 2)
    nan = float("nan")
    data = [
        (1, nan, "b", "j2", second_run_at),
        (1, nan, "a", "j1", first_run_at),
        (1, None, "c", "j3", second_run_at),
        (1, None, "c", "j3", second_run_at),
    ]
    schema = (
        "id bigint, rate double, run_id string, job_id string, job_run_at timestamp_ntz"
    )
    warehouse.replace("t", frame(data, schema))
    deduplicated_df = maintenance.deduplicate_table(warehouse, "t").select(
        "run_id", "copies"
    )
    assert rows(deduplicated_df) == [("a", 2), ("c", 2)]
    assert rows(maintenance.deduplicate_table(warehouse, "t").select("copies")) == [
        (1,),
        (1,),
    ]


def test_load_retry_after_deduplication_does_not_double_load(frame, lake, warehouse):
    extract(lake, ITEMS, RUN, frame([(1, "n"), (1, "n"), (2, "n")], ITEM_SCHEMA))
    load.load_run(lake, ITEMS, RUN)
    assert maintenance.deduplicate_table(warehouse, "items").count() == 2
    load.load_run(lake, ITEMS, RUN)
    assert rows(warehouse.read("items").select("id")) == [(1,), (1,), (2,)]


def test_rollback_resets_row_count_and_prevents_reload(frame, lake, warehouse):
    for run_id in ("run-1", "run-10"):
        extract(
            lake, ITEMS, replace(RUN, run_id=run_id), frame([(1, "n")], ITEM_SCHEMA)
        )
    load.load_pending_runs(lake, ITEMS, RUN)
    maintenance.roll_back(warehouse, ITEMS, "run-1")
    counts_df = warehouse.read("row_counts").select(
        "run_id", "total_rows_loaded", "rolled_back"
    )
    assert rows(counts_df) == [("run-1", 0, True), ("run-10", 1, False)]
    assert load.load_pending_runs(lake, ITEMS, RUN) == {}


def test_archive_adds_only_new_records_and_limits_rows_per_file(frame, warehouse):
    sunday = datetime(2024, 1, 7, 23, 59)
    monday = datetime(2024, 1, 8)
    records = [(n, "items", sunday, None) for n in range(5)] + [
        (5, "items", monday, "{")
    ]
    maintenance.archive(warehouse, "archive", frame(records[:4], STAGE_SCHEMA))
    maintenance.archive(
        warehouse, "archive", frame(records[2:], STAGE_SCHEMA), rows_per_file=2
    )
    archive = warehouse.table("archive")
    assert rows(archive.read().drop("week_start")) == records
    assert len(list_data_files(archive.folders["items/2024-01-01"])) == 3
