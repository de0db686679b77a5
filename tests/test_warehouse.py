from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quayline import Lake, frames
from quayline.errors import (
    ColumnMismatchError,
    CommitConflictError,
    ConfigError,
    TableNotFoundError,
)
from quayline.session import run_concurrently
from quayline.sources.locations import folder_name, scratch, scratch_scope
from quayline.sources.manifest import Manifest
from quayline.sources.warehouse import PART_LABEL
from tests.support import ITEM_SCHEMA, list_data_files, get_query_plan, rows


@pytest.fixture
def warehouse(lake):
    return lake.warehouse


def test_put_overwrites_only_the_matching_partition(spark, warehouse):
    warehouse.put("t", spark.range(0, 2), "first")
    warehouse.put("t", spark.range(2, 4), "second")
    warehouse.put("t", spark.range(9, 10), "first")
    assert rows(warehouse.read("t")) == [(2,), (3,), (9,)]


def test_multi_table_transaction_is_atomic(spark, warehouse):
    warehouse.replace("old", spark.range(1))
    with pytest.raises(ZeroDivisionError), warehouse.transaction("old") as commit:
        commit.replace("old", warehouse.stage(spark.range(5)))
        commit.put("new", warehouse.stage(spark.range(5)))
        assert commit.table("old").read().count() == 5
        raise ZeroDivisionError
    assert rows(warehouse.read("old")) == [(0,)]
    assert len(warehouse.unreferenced()) == 2
    with pytest.raises(TableNotFoundError):
        warehouse.read("new")


def test_autocommit_persists_changes_made_before_failure(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.transaction(
        "t", autocommit=True
    ) as commit:
        commit.put("t", warehouse.stage(spark.range(1)))
        raise ZeroDivisionError
    assert rows(warehouse.read("t")) == [(0,)]


def test_concurrent_write_to_same_partition_raises_commit_conflict(spark, warehouse):
    with pytest.raises(CommitConflictError), warehouse.transaction("t") as stale_commit:
        stale_commit.put("t", warehouse.stage(spark.range(5), "part"))
        warehouse.put("t", spark.range(1), "part")
    assert rows(warehouse.read("t")) == [(0,)]


def test_concurrent_writes_to_different_partitions_succeed(spark, lake):
    def write_partition(index):
        Lake(spark, lake.root.path).warehouse.put(
            "t", spark.range(index, index + 1), str(index)
        )

    run_concurrently(write_partition, range(8))
    assert rows(lake.warehouse.read("t")) == [(index,) for index in range(8)]


def test_schema_evolution_allows_new_and_missing_columns_but_not_type_changes(
    frame, warehouse
):
    warehouse.put("t", frame([(1, "n")], ITEM_SCHEMA), "first")
    warehouse.put("t", frame([(True, 2)], "flag boolean, id bigint"), "second")
    with pytest.raises(ColumnMismatchError, match="id is stored as long"):
        warehouse.put("t", frame([("3",)], "id string"), "third")
    assert rows(warehouse.read("t")) == [(1, "n", None), (2, None, True)]
    warehouse.replace("t", frame([("3",)], "id string"))
    assert rows(warehouse.read("t")) == [("3",)]


def test_partition_labels_accept_arbitrary_strings(frame, warehouse):
    labels = ["", "007", "a/b", "a=b", "{A-1}", "*", "100%25", "..", "_hidden", "a b"]
    warehouse.put("t", frame(enumerate(labels), ITEM_SCHEMA), F.col("name"))
    assert warehouse.table("t").labels == set(labels)
    assert rows(warehouse.read("t")) == list(enumerate(labels))
    assert rows(warehouse.table("t").only(["*"]).read()) == [(5, "*")]
    assert rows(warehouse.table("t").labelled().select("id", PART_LABEL)) == list(
        enumerate(labels)
    )


def test_external_dataset_files_are_never_modified(spark, warehouse, tmp_path):
    external_path = str(tmp_path / "original")
    spark.range(3).write.parquet(external_path)
    original_files = list_data_files(external_path)
    warehouse.adopt("t", external_path)
    warehouse.put("t", spark.range(3, 4), "more")
    warehouse.adopt("t", external_path)
    assert warehouse.read("t").count() == 4
    warehouse.replace("t", spark.range(0))
    assert (
        warehouse.read("t").count() == 0
        and list_data_files(external_path) == original_files
    )


@pytest.mark.parametrize("value", ["..", "../up", "/", "_x", ".x", "a\\b", "a:b"])
def test_folder_name_prevents_path_traversal_and_hidden_names(value):
    name = folder_name(value)
    assert Path(name).name == name and name[0] not in "._"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = scratch(spark, "x").path
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir) and path != scratch(spark, "x").path


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped = frames.MaterializedFrame(spark.range(1))
    with scratch_scope():
        scoped = frames.MaterializedFrame(unscoped.rows)
        assert scoped.rows.count() == 1
    assert unscoped.folder.exists() and not scoped.folder.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        scratch(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_lookup_table_is_broadcast_only_within_row_limit(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 3)
    for size, is_broadcast in ((3, True), (4, False)):
        joined_df = frames.LookupTable(session.range(size)).join(
            session.range(10), "id"
        )
        assert joined_df.count() == size
        assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast


def test_commit_does_not_read_other_owners_manifests(spark, lake):
    def load(owner):
        warehouse = Lake(spark, lake.root.path).warehouse
        with warehouse.transaction(owner) as commit:
            commit.put(owner, warehouse.stage(spark.range(2), "run"))
            commit.put("counts", warehouse.stage(spark.range(1), "run"))

    load("a")
    load("b")
    assert lake.warehouse.read("counts").count() == 2
    with pytest.raises(CommitConflictError):
        lake.warehouse.replace("counts", spark.range(1))
    # Deliberately corrupt owner a's manifest so that any attempt to read it fails.
    next(Path(lake.root.path).glob("warehouse/commits/a/*.json")).write_text("{")
    load("b")


def test_manifest_size_is_proportional_to_changes(lake):
    expected = {}
    for index in range(64):
        expected = {
            k: v for k, v in expected.items() if k != str(index - 5 * (index % 2))
        }
        expected[str(index)] = "x" * 100
        Manifest(lake.root).update(lambda _: expected)
        assert Manifest(lake.root).read() == expected
    assert lake.root.size() < 4 * 64 * 120


def test_log_append_is_idempotent_and_needs_no_manifest(spark, lake, warehouse):
    for entry in ("first", "second", "first"):
        warehouse.append("log", spark.range(1), entry)
    assert warehouse.read("log").count() == 2 and (lake.root / "warehouse").names() == [
        "logs"
    ]


def test_row_index_is_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).withColumn("kind", F.when(F.col("id") % 10 > 0, "common"))
    indexed_df = frames.add_row_index(df, ["kind"], ["id"], "n").select("id", "n")
    assert rows(indexed_df) == [
        (n, n - n // 10 - 1 if n % 10 else n // 10) for n in range(1000)
    ]
