"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by hashing the row's key with the child's name and scaling by
its weight, as in CRUSH straw2, and the highest score is selected. Selection probability is
proportional to weight, and a child's score is independent of its siblings. Changing a shard's
weight therefore only moves rows into or out of subtrees containing that shard, never between
subtrees with unchanged weights. Only built-in Spark functions are used.

Rows that move into a region are distributed across all its shards. To minimize data movement, add
shards as a new generation, whose share of each region and rack is scored separately.
"""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.frames import MaterializedFrame, add_row_index
from quayline.functions.columns import nested_literal, named
from quayline.llm.expressions import let

_TREE_DEPTH = 3
_LEAVES_TYPE = "array<struct<name string, weight double, number int>>"
_RACKS_TYPE = f"array<struct<name string, weight double, children {_LEAVES_TYPE}>>"
_REGIONS_TYPE = f"array<struct<name string, weight double, children {_RACKS_TYPE}>>"


class Shard(NamedTuple):
    """A leaf node. Rack and region weights are sums of shard weights; weight 0 drains a shard."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    generation: int = 0


def build_uniform_tree(
    shard_count: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions sequentially.

    Adding the first shard of a region moves rows only to that shard. Adding any other shard also
    moves some rows into the rest of its rack and region, unless it is added with ``expand_tree``.
    """
    racks = (number // shards_per_rack for number in range(shard_count))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def expand_tree(shards: Sequence[Shard], new_shards: Sequence[Shard]) -> list[Shard]:
    """Return the tree with a new generation of shards in any racks. Rows move only to those."""
    generation = max((shard.generation + 1 for shard in shards), default=0)
    return [*shards, *(shard._replace(generation=generation) for shard in new_shards)]


def shard_for_key(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the shard number, determined only by the key and the tree. Null is a valid key."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("two shards have the same number")
    if not any(shard.weight for shard in shards) or any(
        shard.weight < 0 for shard in shards
    ):
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 1
        ) / 2.0**53
        return F.log(uniform) / child["weight"]

    def select_child(children: Column) -> Column:
        best_position = let(
            F.transform(children, score_child),
            lambda scores: F.array_position(scores, F.array_max(scores)),
        )
        return F.element_at(children, best_position.cast("int"))

    active_shards = sorted((shard for shard in shards if shard.weight), key=_shard_path)
    region = select_child(
        nested_literal(_build_subtrees(active_shards, 1), _REGIONS_TYPE)
    )
    rack = let(region["children"], select_child)
    return let(rack["children"], select_child)["number"]


def assign_shards(
    df: DataFrame, shards: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, ordered by key.

    Existing columns with those names are replaced. Rows with equal keys, including null keys and
    duplicate rows, share a shard and get consecutive slots; use the text as the key to co-locate
    duplicates. No other column affects the shard. Empty input produces an empty result. Slots are
    computed over range partitions, so no task has to hold an entire shard. All columns are
    shuffled, so pass only those you need.
    """
    df = df.drop("shard", "slot")
    sharded_df = df.select(
        F.struct("*").alias("row"),
        shard_for_key(named(key), shards).alias("shard"),
        named(key).alias("key"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    indexed_df = add_row_index(
        MaterializedFrame(sharded_df).rows, ["shard"], ["key", "arrival"], "slot"
    )
    return indexed_df.select("row.*", "shard", "slot")


def write_shards(
    df: DataFrame, shards: Sequence[Shard], output_path: str, key: str = "doc_id"
) -> None:
    """Write evenly sized Parquet files to a new directory, partitioned as ``shard=<n>``."""
    sharded_df = df.withColumn("shard", shard_for_key(named(key), shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_path
    )


def _shard_path(shard: Shard) -> tuple[str, str, int]:
    region = f"{shard.region}@{shard.generation}" if shard.generation else shard.region
    return region, shard.rack, shard.number


def _build_subtrees(shards: list[Shard], depth: int) -> list[dict]:
    """Build the nodes at ``depth`` from sorted shards. Each node is named by its full path."""
    nodes = []
    for path, group in groupby(shards, lambda shard: _shard_path(shard)[:depth]):
        leaves = list(group)
        node = {
            "name": "/".join(map(str, path)),
            "weight": sum(shard.weight for shard in leaves),
        }
        if depth == _TREE_DEPTH:
            nodes.append(node | {"number": leaves[0].number})
        else:
            nodes.append(node | {"children": _build_subtrees(leaves, depth + 1)})
    return nodes
