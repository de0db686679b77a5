import math
from itertools import product

import numpy as np
import pytest

from quayline.frames import literal_rows
from quayline.llm import embeddings, plans
from quayline.llm.embeddings import (
    find_near_duplicate_vectors,
    estimate_required_passes,
)
from tests.llm.corpora import groups, sort_rows, collect_sorted_tuples
from tests.support import count_shuffled_rows

SCHEMA = "vec_id bigint, embedding array<double>"
NODE_SCHEMA = "node bigint, first_id bigint, embedding array<double>"


def brute_force_duplicate_groups(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = groups(range(len(matrix)), np.argwhere(adjacency).tolist())
    return sort_rows(
        (i, int(adjacency[i].sum()), min(c), i == min(c)) for i, c in components.items()
    )


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def reference_pass(vectors_by_node, pass_index, window):
    """Return one pass's edges and per-node estimates of required passes, for vectors of equal dimension."""
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors_by_node.values()]
    )
    hyperplanes = np.random.default_rng([0, pass_index]).normal(
        size=(unit_vectors.shape[1], 64)
    )
    keys = np.packbits(unit_vectors @ hyperplanes > 0).view(">i8").astype(np.int64)
    order = np.argsort(keys, kind="stable")
    nodes = np.array(list(vectors_by_node))[order]
    unit_vectors = unit_vectors[order]
    keys = keys[order]
    edges = nodes[
        np.argwhere(np.tril(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1), window))
    ]
    estimates = embeddings._estimate_passes_per_vector(
        unit_vectors, keys, np.zeros(unit_vectors.shape[1]), 0.9, window, 0.999
    )
    return edges.tolist(), dict(zip(nodes.tolist(), estimates))


def test_dense_clusters_chains_and_duplicates_match_brute_force(frame):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(200, 24)))
    vectors += [make_vector_at_cosine(vectors[0], 0.995, rng) for _ in range(120)]
    vectors += [
        make_vector_at_cosine(vectors[1], rng.uniform(0.92, 1), rng) for _ in range(150)
    ]
    for _ in range(30):
        vectors.append(make_vector_at_cosine(vectors[-1], 0.93, rng))
    vectors += [vectors[-1]] * 40 + [vectors[2], 3 * vectors[2]]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    result_df = find_near_duplicate_vectors(frame(rows, SCHEMA), window=8)
    assert collect_sorted_tuples(result_df) == brute_force_duplicate_groups(
        np.array(vectors)
    )


@pytest.mark.parametrize("shared_direction", [0, 1])
def test_isolated_pairs_near_threshold_meet_recall_target(frame, shared_direction):
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(shared_direction, size=(3000, 64)))
    vectors += [
        make_vector_at_cosine(vectors[i], 0.9001 if i < 500 else 0.8999, rng)
        for i in range(1000)
    ]
    df = frame([(i, vector.tolist()) for i, vector in enumerate(vectors)], SCHEMA)
    result_df = find_near_duplicate_vectors(
        df, window=32, recall=0.97, count_links=False
    )
    duplicates = result_df.filter("NOT kept").collect()
    assert all(row.component_id == row.vec_id - 3000 < 500 for row in duplicates)
    assert len(duplicates) >= 0.95 * 500


@pytest.mark.parametrize("topic_cosine, has_cheap_passes", [(0.8, False), (0.75, True)])
def test_pairs_in_dense_topic_cluster_match_brute_force(
    frame, monkeypatch, topic_cosine, has_cheap_passes
):
    if has_cheap_passes:
        # Simulate a much larger table, where extra passes are worthwhile before the exact comparison.
        monkeypatch.setattr(embeddings, "PASS_COST", 1, raising=False)
    rng = np.random.default_rng(2)
    centre, *vectors = rng.normal(size=(2401, 128))
    cluster = [
        make_vector_at_cosine(centre, math.sqrt(topic_cosine), rng) for _ in range(800)
    ]
    vectors += cluster + [
        make_vector_at_cosine(vector, 0.905, rng) for vector in cluster[:400]
    ]
    df = frame([(i, vector.tolist()) for i, vector in enumerate(vectors)], SCHEMA)
    actual = collect_sorted_tuples(find_near_duplicate_vectors(df, window=8))
    expected = brute_force_duplicate_groups(np.array(vectors))
    assert sum(not is_kept for *_, is_kept in actual) == 400
    assert actual == expected


@pytest.mark.parametrize(
    "size, rows, window", [(1, 8, 1), (9, 8, 1), (70, 64, 8), (300, 512, 64)]
)
def test_block_search_finds_all_similar_pairs_within_window(size, rows, window):
    angles = np.random.default_rng(3).uniform(0, 2, size)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    expected = np.argwhere(
        np.tril(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1), window)[:rows]
    )
    assert (
        embeddings._find_similar_pairs(unit_vectors, rows, 0.9, window).T.tolist()
        == expected.tolist()
    )


def test_block_search_limits_comparisons_outside_window():
    comparison_counts = []

    class CountingArray(np.ndarray):
        def __matmul__(self, other):
            comparison_counts.append(len(self) * other.shape[1])
            return np.asarray(self) @ np.asarray(other)

    embeddings._find_similar_pairs(np.eye(2304, 16).view(CountingArray), 2048, 0.9, 256)
    assert 2048 * 256 <= sum(comparison_counts) < 1.25 * 2048 * 256


@pytest.mark.parametrize("batch_rows", [3, 11, 10_000])
def test_pass_results_are_independent_of_arrow_batch_size(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(4)
    passes = (5, 6)
    window = 4
    vectors = [*rng.normal(size=(600, 8)), *rng.normal(size=(50, 5)), np.ones(2)]
    vectors += [scale * vectors[0] for scale in range(2, 20)]
    edges, required_passes = [], dict.fromkeys(range(len(vectors)), 0)
    for pass_index, dim in product(passes, (2, 5, 8)):
        vectors_by_node = {
            node: vector for node, vector in enumerate(vectors) if len(vector) == dim
        }
        pass_edges, estimates = reference_pass(vectors_by_node, pass_index, window)
        edges += pass_edges
        required_passes |= {
            node: max(required_passes[node], value) for node, value in estimates.items()
        }

    df = literal_rows(
        session, [(n, n, v.tolist()) for n, v in enumerate(vectors)], NODE_SCHEMA
    )
    actual = embeddings._find_window_edges(
        df, np.zeros(8), passes, 0.9, window, 0.999, 0
    ).collect()
    assert groups(
        required_passes, (row[:2] for row in actual if row.root is not None)
    ) == groups(required_passes, edges)
    assert {row.node: row.needs for row in actual if row.root is None} == pytest.approx(
        {
            node: value
            for node, value in required_passes.items()
            if value > passes[-1] + 1
        }
    )


def test_only_batch_boundary_rows_are_joined_to_vectors(frame):
    vectors = np.random.default_rng(5).normal(size=(2000, 32))
    passes = tuple(range(10))
    df = frame(
        [(n, n, vector.tolist()) for n, vector in enumerate(vectors)], NODE_SCHEMA
    )
    edges_df = embeddings._find_window_edges(df, np.zeros(32), passes, 0.9, 8, 0.999, 0)
    assert max(count_shuffled_rows(edges_df)) < len(vectors) * len(passes) / 2


@pytest.mark.parametrize("length", [64, 1536])
def test_exact_search_distinguishes_cosines_beyond_single_precision(frame, length):
    rng = np.random.default_rng(6)
    vectors = list(rng.normal(size=(100, length)))
    vectors += [
        make_vector_at_cosine(vectors[i], 0.9 + (-1) ** i * 1e-12, rng)
        for i in range(100)
    ]
    rows = [(node, node, vector.tolist()) for node, vector in enumerate(vectors)]
    candidates_df = frame(rows, "node bigint, root bigint, embedding array<double>")
    expected = [(i + 100, i) for i in range(0, 100, 2)]
    assert collect_sorted_tuples(
        embeddings._find_exact_edges(candidates_df, 0.9, 4)
    ) == sort_rows(expected)


def test_preserves_edges_for_null_ids_and_duplicate_rows(frame):
    rows = [
        (1, [1.0, 0.0]),
        (None, [1.0, 0.1]),
        (2, [0.0, 1.0]),
        (2, [-1.0, 0.0]),
        (3, None),
    ] * 2
    expected = [
        (1, 3, 1, True),
        (None, 3, 1, False),
        *[(2, 1, 2, True)] * 2,
        (3, 0, 3, True),
    ] * 2
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(frame(rows, SCHEMA), window=1)
    ) == sort_rows(expected)


def test_invalid_vectors_have_no_edges(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, -0.0]),
    ]
    rows += [(21, [1.0, 0.0, 0.0]), (22, [1.0, -0.0]), (None, [0.0, 1e-300])]
    df = frame(rows, SCHEMA).selectExpr("*", "1 AS node", "2 AS root", "3 AS n_links")
    assert collect_sorted_tuples(find_near_duplicate_vectors(df)) == sort_rows(
        [
            (vec_id, 0, vec_id, True)
            for vec_id in (*range(len(invalid_vectors)), 21, None)
        ]
        + [
            (20, 3, 20, True),
            (20, 3, 20, True),
            (22, 3, 20, False),
            (None, 3, 20, False),
        ]
    )


def test_stored_vectors_match_brute_force(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").collect()
    )
    expected = brute_force_duplicate_groups(np.array([row.embedding for row in rows]))
    assert (
        collect_sorted_tuples(plans.near_duplicate_embeddings(spark, data_dir))
        == expected
    )


def test_empty_input_returns_no_rows(frame):
    assert find_near_duplicate_vectors(frame([], SCHEMA)).isEmpty()


def test_pass_count_grows_with_table_size_and_invalid_window_raises(frame):
    pass_counts = [
        estimate_required_passes(size, 0.9, 256, 0.999)
        for size in (0, 256, 10**5, 10**9)
    ]
    assert pass_counts[:2] == [1, 1] and 1 < pass_counts[2] < pass_counts[3]
    with pytest.raises(ValueError):
        find_near_duplicate_vectors(frame([], SCHEMA), window=0)
