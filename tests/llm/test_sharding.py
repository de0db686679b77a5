from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from quayline.llm import plans
from quayline.llm.sharding import (
    Shard,
    assign_shards,
    expand_tree,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows

NUM_KEYS = 60_000


def count_shard_moves(spark, before, after):
    """Count the keys for each (old shard, new shard) pair when switching between two trees."""
    pairs = spark.range(NUM_KEYS).select(
        *(shard_for_key(F.col("id"), tree) for tree in (before, after))
    )
    return Counter(map(tuple, pairs.toDF("before", "after").collect()))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id, row.slot)
    ):
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_keys_are_distributed_by_weight_regardless_of_shard_order(spark):
    tree = [shard._replace(weight=shard.number) for shard in build_uniform_tree(7)]
    counts = count_shard_moves(spark, tree, tree[::-1])
    assert set(counts) == {(shard_id, shard_id) for shard_id in range(1, 7)}
    for (shard_id, _), count in counts.items():
        assert count == pytest.approx(NUM_KEYS * shard_id / 21, rel=0.05)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    counts = count_shard_moves(spark, build_uniform_tree(8), build_uniform_tree(9))
    moved = {
        (before, after): n for (before, after), n in counts.items() if before != after
    }
    assert {after for _, after in moved} == {8}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 9, rel=0.05)


@pytest.mark.parametrize("count", [1, 3, 6])
def test_expanding_tree_moves_rows_only_to_new_shards_in_any_rack(spark, count):
    tree = build_uniform_tree(count)
    for added in (
        build_uniform_tree(count + 1)[count:],
        build_uniform_tree(count + 4)[count + 1 :],
    ):
        counts = count_shard_moves(spark, tree, tree := expand_tree(tree, added))
        moved = {
            (before, after): n
            for (before, after), n in counts.items()
            if before != after
        }
        assert {after for _, after in moved} == {shard.number for shard in added}
        assert sum(moved.values()) == pytest.approx(
            NUM_KEYS * len(added) / len(tree), rel=0.05
        )


def test_rows_move_only_into_subtrees_that_gained_weight(spark):
    tree = build_uniform_tree(12)
    for before, after in count_shard_moves(
        spark, tree, [tree[0]._replace(weight=3), *tree[1:]]
    ):
        if before != after:
            depth = next(n for n in (1, 2, 3) if tree[before][:n] != tree[after][:n])
            assert tree[after][:depth] == tree[0][:depth]


def test_stored_corpus_is_sharded_by_key(spark, data_dir, documents):
    rows = plans.document_shards(spark, data_dir).collect()
    expected = {
        i: (len(t.encode()) + 1, crc32(t.encode()), "key") for i, t in documents.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32, row.law) for row in rows} == expected
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    assert_contiguous_slots(rows)


def test_edge_case_rows_and_hot_key_get_contiguous_slots(corpus):
    rows = [*EDGE_CASE_ROWS, *((n % 3 and n, "text") for n in range(900))]
    docs = corpus(rows).withColumn("slot", F.lit("taken"))
    assigned = assign_shards(docs, build_uniform_tree(3)).collect()
    assert sort_rows((row.doc_id, row.text) for row in assigned) == sort_rows(rows)
    assert_contiguous_slots(assigned)
    assert assign_shards(corpus([]), build_uniform_tree(3)).isEmpty()


def test_duplicate_keys_are_written_to_same_shard(spark, corpus, tmp_path):
    docs = corpus([(doc_id, f"text {doc_id % 20}") for doc_id in range(200)])
    write_shards(docs, build_uniform_tree(4), str(tmp_path / "shards"), key="text")
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        written.count() == 200
        and written.select("text", "shard").distinct().count() == 20
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "b", 0, -1)], [Shard("a", "b", 0)] * 2]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), tree)
