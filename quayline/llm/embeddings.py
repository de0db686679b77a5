"""Near-duplicate embedding detection using random hyperplane LSH and sorted neighbourhood search.

Each pass hashes every vector to a key of 64 random hyperplane signs and sorts by that key. Similar
vectors share long key prefixes, so each is compared only with a window of the following vectors.
Verified pairs from all passes are merged into connected components. Unit vectors are mean-centred
before hashing, because embeddings often share a direction and would otherwise be poorly separated
by hyperplanes through the origin.

Dense clusters need a longer prefix before all vectors sharing it fit in one window. Every pass
measures that length per vector to estimate how many passes the vector requires. A pair is covered
once either of its vectors has had enough passes. The remaining vectors get additional passes among
themselves while that is cheaper, then fall back to exact comparison in tiles of bounded size.

A window can miss neighbours in a dense cluster, so edges are then counted exactly within each
component. Vectors within half the threshold angle of the component's centroid are guaranteed to
match each other and need no comparison. Only pairs involving a peripheral vector are compared, in
tiles of bounded size that emit counts rather than pairs.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayline.frames import (
    LookupTable,
    MaterializedFrame,
    add_row_index,
    shuffle_partitions,
    union_all,
)
from quayline.functions.columns import zero_if_null, truncating_divide
from quayline.llm.components import EDGE_SCHEMA, connected_components, build_star_forest
from quayline.llm.expressions import let

KEY_BITS = 64
BIT_VALUES = np.uint64(1) << np.arange(KEY_BITS, dtype=np.uint64)
WINDOWS_PER_BLOCK = 8
WINDOWS_PER_TILE = 32
STRIP_ROWS = 48
PASSES_PER_SHUFFLE = 32
# Allow for skew: even without dense clusters, some prefixes are several times as common as average.
SPARE_BITS = 2
# Approximate cost of one pass per vector, measured in comparisons. Does not affect recall.
PASS_COST = 4096
ROUNDING_MARGIN = 1e-9

# Each row is an edge (``root``), an unmet pass count (``needs``) or a boundary row (``stretch``).
_SEARCHED = pa.schema(
    dict.fromkeys(["node", "root", "series", "stretch", "place", "key"], pa.int64())
    | {"needs": pa.float64()}
)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    window: int = 256,
    recall: float = 0.999,
    seed: int = 0,
    count_links: bool = True,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors match when their cosine similarity, in double precision, is at least ``threshold``.
    Enough passes run to find a pair at the threshold with probability ``recall``; more similar
    pairs have higher recall. This also holds in dense clusters, where runtime can be quadratic in
    cluster size. ``component_id`` is the smallest id in the connected component, and that row is
    marked ``kept``. Counting edges takes quadratic time for large, dispersed components. Set
    ``count_links=False`` to skip it and omit ``n_links``.

    Null, empty and zero vectors, and those containing null or non-finite values, match nothing.
    Vectors of different dimensions never match. Identical vectors, including duplicate rows, are
    searched once and all match each other. A null id is never the ``component_id`` of a component
    with a non-null id. Empty input produces an empty result. Columns other than ``vec_id`` and
    ``embedding`` are ignored, regardless of name.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window >= 1):
        raise ValueError(
            "needs 0 < threshold <= 1, 0 < recall < 1 and a window of 1 or more"
        )
    input_df = embeddings.select("vec_id", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = input_df.where(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    distinct_vectors = MaterializedFrame(
        valid_df.groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    roots_df = _find_components(distinct_vectors, threshold, window, recall, seed)
    connected_df = roots_df.union(roots_df.select("root", "root").distinct())
    members_df = (
        distinct_vectors.rows.join(connected_df, "node", "left")
        .where(F.isnotnull("root") | (F.col("copies") > 1))
        .withColumn("root", F.coalesce("root", "node"))
    )
    members_df = MaterializedFrame(members_df).rows
    component_ids = LookupTable(
        members_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    count_cols = [zero_if_null("n_links").alias("n_links")] if count_links else []
    if count_links:
        members_df = _add_neighbor_counts(
            members_df, threshold, window * WINDOWS_PER_BLOCK
        )
    duplicates = LookupTable(
        component_ids.join(members_df, "root").select(
            "embedding", *count_cols, "component_id"
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return duplicates.join(input_df, "embedding", "left").select(
        "vec_id",
        *count_cols,
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def estimate_required_passes(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes needed to reach ``recall`` at the threshold, assuming uniform keys.

    A pass finds a pair if their keys have a common prefix shared by at most ``window`` vectors.
    """
    prefix_bits = (
        math.log2(num_vectors / window) + SPARE_BITS if num_vectors > window else 0
    )
    return max(
        math.ceil(
            _passes_for_prefix_collision(prefix_bits, math.acos(threshold), recall)
        ),
        1,
    )


def _passes_for_prefix_collision(
    bits: ArrayLike, angle: ArrayLike, recall: float
) -> np.ndarray:
    """Return the passes a pair at ``angle`` needs to share a prefix with probability ``recall``."""
    with np.errstate(divide="ignore", over="ignore"):
        return math.log1p(-recall) / np.log1p(-((1 - angle / math.pi) ** bits))


def _estimate_passes_per_vector(
    unit_vectors: np.ndarray,
    keys: np.ndarray,
    mean: np.ndarray,
    threshold: float,
    window: int,
    recall: float,
) -> np.ndarray:
    """Estimate the passes each key-sorted vector needs, assuming this pass is representative."""
    key_xor = (keys[:-window] ^ keys[window:]).view(np.uint64)
    common_prefix_bits = KEY_BITS - np.searchsorted(BIT_VALUES, key_xor, side="right")
    # One bit beyond the prefix shared with vectors a window away confines collisions to the window.
    bits = np.zeros(len(keys), np.int64)
    bits[:-window] = common_prefix_bits + 1
    bits[window:] = np.maximum(bits[window:], common_prefix_bits + 1)

    # Take the tighter of two bounds on the angle to any neighbour after mean-centring.
    chord = math.sqrt(2 - 2 * threshold)
    radius = np.linalg.norm(unit_vectors - mean, axis=1)
    angle = np.full(len(keys), math.pi)
    angle[radius > chord] = np.arcsin(chord / radius[radius > chord])
    angle = np.minimum(
        angle, math.acos(threshold) + 2 * math.asin(min(np.linalg.norm(mean), 1))
    )
    return np.where(
        bits > KEY_BITS, math.inf, _passes_for_prefix_collision(bits, angle, recall)
    )


def _find_components(
    vectors: MaterializedFrame, threshold: float, window: int, recall: float, seed: int
) -> DataFrame:
    """Map each connected ``node`` to its component ``root``, omitting the roots themselves."""
    mean, result_dfs = _mean_direction(vectors), []
    passes = range(
        estimate_required_passes(vectors.row_count, threshold, window, recall)
    )
    while passes:
        result_dfs += [
            MaterializedFrame(
                _find_window_edges(
                    vectors.rows, mean, pass_ids, threshold, window, recall, seed
                )
            ).rows
            for pass_ids in batched(passes, PASSES_PER_SHUFFLE)
        ]
        combined_df = union_all(result_dfs)
        roots_df = connected_components(
            combined_df.where(F.isnotnull("root")).select("node", "root")
        )
        required_passes_df = combined_df.where(F.col("needs") > passes.stop)
        required_passes_df = required_passes_df.groupBy("node").agg(
            F.max("needs").alias("needs")
        )
        pending_df = vectors.rows.select("node", "first_id", "embedding").join(
            required_passes_df, "node"
        )
        pending_df = pending_df.join(roots_df, "node", "left")
        vectors = MaterializedFrame(
            pending_df.withColumn("root", F.coalesce("root", "node"))
        )
        if vectors.row_count < 2:
            return roots_df
        passes = range(passes.stop, _choose_pass_count(vectors, passes.stop))
    exact_edges_df = _find_exact_edges(vectors.rows, threshold, window)
    return connected_components(roots_df.union(exact_edges_df))


def _choose_pass_count(pending: MaterializedFrame, completed_passes: int) -> int:
    """Return the cheapest total pass count, assuming vectors needing more are compared exactly."""
    log2_passes = F.ceil(F.least(F.log2("needs"), F.lit(KEY_BITS)))
    histogram = {
        2**power: count
        for power, count in pending.rows.groupBy(log2_passes).count().collect()
    }
    sizes_df = pending.rows.groupBy("root").count()
    costs = {
        completed_passes: (
            pending.row_count**2 - sizes_df.agg(F.sum(F.pow("count", 2))).first()[0]
        )
        / 2
    }
    for total in sorted(histogram):
        remaining = sum(count for passes, count in histogram.items() if passes > total)
        costs[total] = (
            total - completed_passes
        ) * pending.row_count * PASS_COST + remaining**2 / 2
    return min(costs, key=costs.get)


def _mean_direction(vectors: MaterializedFrame) -> np.ndarray:
    """Return the mean unit vector, rounded to remove noise from task summation order."""
    elements_df = vectors.rows.select(
        F.posexplode(_normalize_vector(F.col("embedding")))
    )
    sums = sorted(elements_df.groupBy("pos").sum("col").collect())
    return np.array([total / vectors.row_count for _, total in sums]).round(6)


def _find_window_edges(
    vectors_df: DataFrame,
    mean: np.ndarray,
    pass_ids: tuple,
    threshold: float,
    window: int,
    recall: float,
    seed: int,
) -> DataFrame:
    """Return edges connecting all verified pairs at most ``window`` apart in any given pass.

    Rows with a null ``root`` flag a ``node`` whose required pass count (``needs``) is not yet met.

    A ``series`` is one pass over the vectors of one dimension. It is sorted once, and each segment
    (``stretch``) that arrives in a single Arrow batch is searched locally. Only the first and last
    window of a segment can pair with another segment, so only those rows are indexed and regrouped.
    """
    block_size = window * WINDOWS_PER_BLOCK

    def add_lsh_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by(batches, "length"):
            dim = batch["length"][0].as_py()
            centred = _to_normalized_matrix(batch["embedding"]) - mean[:dim]
            keys = np.empty((len(batch), len(pass_ids)), np.int64)
            for i, pass_id in enumerate(pass_ids):
                hyperplanes = np.random.default_rng([seed, pass_id]).normal(
                    size=(dim, KEY_BITS)
                )
                keys[:, i] = np.packbits(centred @ hyperplanes > 0).view(">i8")
            yield batch.append_column("keys", pa.array(list(keys)))

    def search_block(block: pa.RecordBatch | pa.Table, group_col: str) -> pa.Table:
        unit_vectors = _to_normalized_matrix(block["embedding"])
        nodes, keys, groups = (
            block[name].to_numpy() for name in ("node", "key", group_col)
        )
        left_idx, right_idx = _find_similar_pairs(
            unit_vectors, block_size, threshold, window
        )
        is_cross_group = groups[left_idx] != groups[right_idx]
        edges = build_star_forest(
            nodes[left_idx[is_cross_group]], nodes[right_idx[is_cross_group]]
        )
        required_passes = _estimate_passes_per_vector(
            unit_vectors, keys, mean[: unit_vectors.shape[1]], threshold, window, recall
        )
        pending = pa.table({"node": nodes, "needs": required_passes}).filter(
            required_passes > pass_ids[-1] + 1
        )
        return pa.concat_tables([edges, pending], promote_options="default")

    def search_within_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment in _split_batches_by(batches, "series"):
            results = [_SEARCHED.empty_table(), _get_boundary_windows(segment, window)]
            for start in range(0, len(segment), block_size):
                results.append(
                    search_block(
                        segment.slice(start, block_size + window), group_col="node"
                    )
                )
            yield from pa.concat_tables(
                results, promote_options="permissive"
            ).to_batches()

    def search_across_segments(block: pa.Table) -> pa.Table:
        return search_block(block.sort_by("position"), group_col="stretch")

    keyed_df = vectors_df.select(
        "node", "first_id", F.size("embedding").alias("length"), "embedding"
    )
    keyed_df = keyed_df.withColumn("first_id", F.col("first_id").cast("bigint"))
    keyed_df = keyed_df.mapInArrow(
        add_lsh_keys, f"{keyed_df.schema.toDDL()}, keys array<bigint>"
    )
    within_df = _explode_and_sort_by_key(keyed_df).mapInArrow(
        search_within_segments, from_arrow_schema(_SEARCHED)
    )
    within_df = MaterializedFrame(within_df).rows

    boundary_df = within_df.where(F.isnotnull("stretch")).drop("root", "needs")
    indexed_df = add_row_index(boundary_df, ["series"], ["place"], "position")
    block_id = truncating_divide(F.col("position"), F.lit(block_size))
    # Blocks overlap: the first window of each block also belongs to the previous block.
    in_overlap = (block_id > 0) & (F.col("position") % block_size < window)
    block_ids = F.explode(
        F.sequence(block_id - in_overlap.cast("int"), block_id)
    ).alias("block")
    blocks_df = indexed_df.join(vectors_df.select("node", "embedding"), "node")
    blocks_df = blocks_df.select(
        "series", block_ids, "position", "stretch", "key", "node", "embedding"
    )
    schema = f"{EDGE_SCHEMA}, needs double"
    across_df = blocks_df.groupBy("series", "block").applyInArrow(
        search_across_segments, schema
    )
    result_df = (
        within_df.where(F.isnull("stretch")).select(across_df.columns).union(across_df)
    )
    return result_df.groupBy("node", "root").agg(F.max("needs").alias("needs"))


def _explode_and_sort_by_key(keyed_df: DataFrame) -> DataFrame:
    """Explode ``keys``, sort by series and key, and add a monotonically increasing ``place``."""
    exploded_df = keyed_df.select("*", F.posexplode("keys").alias("pass", "key"))
    series = (
        F.col("length").cast("bigint") * PASSES_PER_SHUFFLE + F.col("pass")
    ).alias("series")
    # Spark sorts fast only when the first sort column has few ties, so combine series and key.
    sort_prefix = F.col("series") + F.col("key") / 2.0 ** (KEY_BITS + 1)
    return (
        exploded_df.select(series, "key", "first_id", "node", "embedding")
        .repartitionByRange("series", "key", "first_id")
        .sortWithinPartitions(sort_prefix, "key", "first_id")
        .withColumn("place", F.monotonically_increasing_id())
        .drop("first_id")
    )


def _split_batches_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the distinct values of ``column``, preserving row order."""
    for batch in batches:
        for value in pc.unique(batch[column]):
            yield batch.filter(pc.equal(batch[column], value))


def _get_boundary_windows(segment: pa.RecordBatch, window: int) -> pa.Table:
    """Return the first and last window without embeddings. ``stretch`` is the first ``place``."""
    indices = np.arange(len(segment))
    boundary = pa.table(segment.drop_columns("embedding")).filter(
        np.minimum(indices, indices[::-1]) < window
    )
    return boundary.append_column(
        "stretch", pa.repeat(boundary["place"][0], len(boundary))
    )


def _find_similar_pairs(
    unit_vectors: np.ndarray, num_rows: int, threshold: float, window: int
) -> np.ndarray:
    """Return index pairs of the first ``num_rows`` vectors and their matches in the next window.

    Candidates form a band of the similarity matrix, which thin strips cover with little extra work.
    """
    pairs = []
    num_rows = min(num_rows, len(unit_vectors))
    for start in range(0, num_rows, STRIP_ROWS):
        stop = min(start + STRIP_ROWS, num_rows)
        left_idx, right_idx = _nonzero_indices(
            unit_vectors[start:stop] @ unit_vectors[start : stop + window].T
            >= threshold
        )
        in_window = (left_idx < right_idx) & (right_idx <= left_idx + window)
        pairs.append(np.stack([left_idx[in_window], right_idx[in_window]]) + start)
    return np.hstack(pairs)


def _nonzero_indices(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` from flat indices, as it is several times slower on 2-D arrays."""
    return np.divmod(np.flatnonzero(matrix), matrix.shape[1])


def _find_exact_edges(
    vectors_df: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return edges connecting each vector's ``root`` to the roots of all its matches in the input.

    Blocks are ordered by root, and tiles that fall within a single component are skipped. This
    avoids comparing the members of a dense cluster that is already connected.

    Few vectors have a new match. A single-precision prefilter, with a margin of twice its
    worst-case rounding error, prunes the rest at half the cost. Edges are verified in double
    precision.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        unit_vectors = _to_normalized_matrix(tile["embedding"])
        roots = tile["root"].to_numpy()
        block_ids = tile["block"].to_numpy()
        left = np.flatnonzero(block_ids == block_ids.min())
        right = block_ids == block_ids.max()
        right_vectors = unit_vectors[right].T
        right_roots = roots[right]
        edges = []
        right_vectors_f32 = right_vectors.astype(np.float32)
        prefilter_threshold = (
            threshold - (unit_vectors.shape[1] + 3) * np.finfo(np.float32).eps
        )
        for chunk in np.split(left, range(window, len(left), window)):
            is_candidate = (
                unit_vectors[chunk].astype(np.float32) @ right_vectors_f32
                >= prefilter_threshold
            )
            is_candidate &= roots[chunk, None] != right_roots
            has_candidate = is_candidate.any(axis=1)
            chunk = chunk[has_candidate]
            is_candidate = is_candidate[has_candidate]
            left_idx, right_idx = _nonzero_indices(
                is_candidate & (unit_vectors[chunk] @ right_vectors >= threshold)
            )
            edges.append(
                build_star_forest(roots[chunk[left_idx]], right_roots[right_idx])
            )
        return pa.concat_tables(edges)

    with_length_df = vectors_df.select(
        F.size("embedding").alias("length"), "root", "node", "embedding"
    )
    block_id = truncating_divide(F.col("position"), F.lit(window * WINDOWS_PER_TILE))
    blocks_df = add_row_index(
        with_length_df, ["length"], ["root", "node"], "position"
    ).withColumn("block", block_id)
    bounds_df = MaterializedFrame(
        blocks_df.groupBy("length", "block").agg(F.min("root"), F.max("root"))
    ).rows
    low_blocks_df = bounds_df.toDF("length", "low", "first", "last").drop("last")
    high_blocks_df = bounds_df.toDF("length", "high", "first", "last").drop("first")
    tiles_df = low_blocks_df.join(high_blocks_df, "length").where(
        "low <= high AND first != last"
    )
    tile_blocks = F.explode(F.array_distinct(F.array("low", "high"))).alias("block")
    tile_rows_df = LookupTable(
        tiles_df.select("length", "low", "high", tile_blocks)
    ).join(blocks_df, ["length", "block"])
    tile_rows_df = tile_rows_df.repartition(
        shuffle_partitions(vectors_df.sparkSession), "length", "low", "high"
    )
    return (
        tile_rows_df.groupBy("length", "low", "high")
        .applyInArrow(search_tile, EDGE_SCHEMA)
        .distinct()
    )


def _add_neighbor_counts(
    members: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return each member's ``embedding``, ``root`` and neighbour count (``n_links``)."""
    sums_df = members.select(
        "root", F.posexplode(_normalize_vector(F.col("embedding")))
    )
    sums_df = sums_df.groupBy("root", "pos").agg(F.sum("col").alias("total"))
    centroid = _normalize_vector(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    )
    centroids = LookupTable(sums_df.groupBy("root").agg(centroid.alias("centre")))
    half_angle_cosine = math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN
    is_central = (
        _dot(_normalize_vector(F.col("embedding")), F.col("centre"))
        >= half_angle_cosine
    ).eqNullSafe(True)
    members = (
        centroids.join(members, "root")
        .withColumn("is_central", is_central)
        .drop("centre")
    )
    members = MaterializedFrame(members).rows

    component_stats = LookupTable(
        members.groupBy("root").agg(
            F.sum(F.when(F.col("is_central"), F.col("copies"))).alias("central_rows"),
            F.count_if(~F.col("is_central")).alias("outer_members"),
            F.count("*").alias("members"),
        )
    )
    members = component_stats.join(members, "root")
    peripheral_counts_df = _count_peripheral_edges(
        members.where("outer_members > 0"), threshold, tile_size
    )
    guaranteed_count = (
        F.when(F.col("is_central"), F.col("central_rows")).otherwise(F.col("copies"))
        - 1
    )
    return members.join(peripheral_counts_df, "node", "left").select(
        "embedding", "root", (guaranteed_count + zero_if_null("links")).alias("n_links")
    )


def _count_peripheral_edges(
    members: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Count matching rows (``links``) per ``node``, excluding pairs of two central vectors."""

    def count_tile_edges(tile: pa.Table) -> pa.Table:
        unit_vectors = _to_normalized_matrix(tile["embedding"])
        nodes, copies, is_central, block_ids = (
            tile[name].to_numpy() for name in ("node", "copies", "is_central", "block")
        )
        left = block_ids == block_ids.min()
        right = block_ids == block_ids.max()
        adjacency = unit_vectors[left] @ unit_vectors[right].T >= threshold
        adjacency &= ~np.outer(is_central[left], is_central[right]) & (
            nodes[left, None] != nodes[right]
        )
        edge_counts = np.zeros(len(nodes), np.int64)
        edge_counts[left], edge_counts[right] = (
            adjacency @ copies[right],
            copies[left] @ adjacency,
        )
        return pa.table({"node": nodes, "links": edge_counts})

    def get_block_id(position: Column) -> Column:
        return truncating_divide(position, F.lit(tile_size))

    indexed_df = add_row_index(members, ["root"], ["is_central", "node"], "position")
    block_id = get_block_id(F.col("position"))
    last_peripheral = get_block_id(F.col("outer_members") - 1)
    last_block = F.when(
        block_id <= last_peripheral, get_block_id(F.col("members") - 1)
    ).otherwise(last_peripheral)
    replicated_df = indexed_df.select(
        "*", block_id.alias("block"), F.explode(F.sequence(F.lit(0), last_block))
    )
    tiles_df = replicated_df.withColumns(
        {"low": F.least("block", "col"), "high": F.greatest("block", "col")}
    )
    counts_df = tiles_df.groupBy("root", "low", "high").applyInArrow(
        count_tile_edges, "node bigint, links bigint"
    )
    return counts_df.groupBy("node").agg(F.sum("links").alias("links"))


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _normalize_vector(vector: Column) -> Column:
    """L2-normalize a vector, scaling it first so that squaring cannot overflow."""

    def divide_by_scalar(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda scalar: F.transform(
                values, lambda value: F.try_divide(value, scalar)
            ),
        )

    scaled = let(
        vector.cast("array<double>"),
        lambda values: divide_by_scalar(
            values, F.greatest(F.array_max(values), -F.array_min(values))
        ),
    )
    return let(
        scaled, lambda values: divide_by_scalar(values, F.sqrt(_dot(values, values)))
    )


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as matrix rows, normalized as in ``_normalize_vector``."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix
