"""Connected components of a graph given as an edge list of 64-bit node IDs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.frames import LookupTable, MaterializedFrame

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges_df`` has two columns of node IDs. Each iteration contracts every partition's edges into
    stars, then repoints each edge to its root's smallest root (pointer jumping). The edge count
    never grows, and a chain converges in a logarithmic number of iterations. Edges are never
    grouped by root, so a component of any size stays distributed across all tasks.
    """
    edges = MaterializedFrame(edges_df.toDF("node", "root"))
    num_partitions = edges.row_count // edges_per_task + 1
    partitioned_df = edges.rows.repartition(num_partitions, "node", "root")
    while True:
        stars = MaterializedFrame(
            partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        min_roots = LookupTable(
            stars.rows.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        has_one_root_per_node = min_roots.row_count == stars.row_count
        if (
            has_one_root_per_node
            and min_roots.join(stars.rows, "root", "left_semi").isEmpty()
        ):
            return stars.rows
        repointed_df = min_roots.join(stars.rows, "root", "left")
        repointed_df = repointed_df.select(
            "node", F.coalesce("above", "root").alias("root")
        )
        partitioned_df = repointed_df.repartition(num_partitions, "node")


def build_star_forest(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return a spanning forest linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (roots_differ := parent[src] != parent[dst]).any():
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    is_leaf = nodes[parent] != nodes
    return pa.table({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        yield from build_star_forest(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()
