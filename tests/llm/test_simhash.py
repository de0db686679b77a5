import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayline.frames import MaterializedFrame
from quayline.llm import plans, simhash
from quayline.llm.simhash import (
    find_fingerprint_pairs,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    groups,
    sort_rows,
    prose,
    collect_sorted_tuples,
)
from tests.support import count_shuffled_rows


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority = ["01"[2 * column.count("1") > len(bits)] for column in zip(*bits)]
    return int("".join(majority) or "0", 2)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_components(rows):
    hashes = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    components = groups(
        range(len(rows)),
        (p for p in pairs if hamming_distance(*(hashes[i] for i in p)) <= 3),
    )
    for index, (doc_id, _) in enumerate(rows):
        ids = {rows[member][0] for member in components[index]} - {None}
        yield doc_id, hashes[index], min(ids, default=None)


def test_stored_corpus_matches_brute_force(spark, data_dir, documents):
    expected = [
        (i, f"{fp:016x}", c)
        for i, fp, c in brute_force_components(list(documents.items()))
    ]
    assert collect_sorted_tuples(
        plans.near_duplicate_documents(spark, data_dir)
    ) == sort_rows(expected)
    assert len({component for *_, component in expected}) < len(documents)


def test_edge_case_rows_and_transitive_near_duplicates_match_brute_force(corpus):
    rows = [*EDGE_CASE_ROWS, *((100 - n, prose(1, 3000)[15 * n :]) for n in range(40))]
    actual = [
        (i, fp % 2**64, c) for i, fp, c in find_near_duplicates(corpus(rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_components(rows))
    assert (9003, 0, 9001) in actual and len({fp for _, fp, c in actual if c == 61}) > 1


def test_single_shingle_fingerprint_equals_its_hash(spark):
    assert (
        fingerprint(b" A\tb\n", 3)
        == spark.range(1).select(F.xxhash64(F.lit("a b"))).first()[0]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 5])
def test_pairs_connect_exactly_the_fingerprints_within_hamming_radius(frame, radius):
    rng = random.Random(radius)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(40):
        current = rng.getrandbits(64)
        for num_flips in (0, radius, radius, radius + 1, max(radius - 1, 0)):
            current ^= sum(1 << bit for bit in rng.sample(range(64), num_flips))
            values.add(current)
    hashes = [value - 2**64 * (value >> 63) for value in values]
    materialized = MaterializedFrame(
        frame([(value,) for value in hashes], "fingerprint bigint")
    )
    pairs = find_fingerprint_pairs(materialized, radius).collect()
    expected = [
        pair for pair in combinations(hashes, 2) if hamming_distance(*pair) <= radius
    ]
    assert all(hamming_distance(*pair) <= radius for pair in pairs)
    assert groups(hashes, pairs) == groups(hashes, expected)


@pytest.mark.parametrize("variants_per_cell, most_copies", [(1_000_000, 20), (500, 30)])
def test_fingerprints_are_shuffled_instead_of_their_variants(
    frame, monkeypatch, variants_per_cell, most_copies
):
    # A low VARIANTS_PER_CELL simulates the cell count of a much larger corpus.
    monkeypatch.setattr(simhash, "VARIANTS_PER_CELL", variants_per_cell, raising=False)
    rng = random.Random(0)
    originals = [rng.getrandbits(64) for _ in range(1000)]
    expected = [
        (fp, fp ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
        for fp in originals[:200]
    ]
    rows = [
        (fp - 2**63,) for fp in (*originals, *(neighbor for _, neighbor in expected))
    ]
    pairs = find_fingerprint_pairs(
        MaterializedFrame(frame(rows, "fingerprint bigint")), 3
    )
    assert len(rows) < sum(count_shuffled_rows(pairs)) < most_copies * len(rows)
    assert {frozenset(fp + 2**63 for fp in pair) for pair in pairs.collect()} == {
        frozenset(pair) for pair in expected
    }


def test_large_near_duplicate_cluster_does_not_skew_cells():
    rng = random.Random(0)
    parity_groups = simhash._parity_groups(10**10)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, 5))
        for _ in range(20_000)
    }
    cells = Counter(
        tuple((fp & mask).bit_count() % 2 for mask in parity_groups) for fp in cluster
    )
    assert max(cells.values()) < 0.02 * len(cluster)


def test_null_texts_and_duplicate_rows_match_brute_force(corpus):
    rows = [
        *EDGE_CASE_ROWS[:9],
        (None, None),
        *((n, prose(1, 3000)[15 * n :]) for n in range(8)),
    ] * 2
    actual = [
        (i, fp % 2**64, c) for i, fp, c in find_near_duplicates(corpus(rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_components(rows))


def test_deduplication_keeps_exactly_one_row_per_component(corpus):
    long_text = prose(1, 3000)
    duplicates = [(20 + n, long_text + " extra" * (n % 3)) for n in range(60)] + [
        (None, long_text)
    ]
    docs = corpus([*EDGE_CASE_ROWS, *duplicates, (5, prose(2))])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [9001, None, 9004, 9005, 9005, -7, 9006, 9007, 20, 5]
    assert sort_rows(row.doc_id for row in deduplicated.collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_empty_results(corpus):
    assert (
        find_near_duplicates(corpus([])).isEmpty()
        and drop_near_duplicates(corpus([])).isEmpty()
    )
