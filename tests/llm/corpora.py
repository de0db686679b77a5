"""Synthetic documents and helpers shared by the corpus operator tests."""

import random
from collections.abc import Hashable, Iterable
from functools import partial

DOCS_SCHEMA = "doc_id bigint, text string"
CLASHING_COLUMNS = "key row count fingerprint spans stratum kept range a.b".split()

# Nulls, empty and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9005, "one id"),
    (9005, "with two texts"),
    (-7, "É 📦 жук\x00 <|endoftext|>    it's  ▁"),
    (9006, "x" * 200_000),
    (9007, " ".join(f"w{i * i % 9973}" for i in range(80_000))),
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

sort_rows = partial(sorted, key=repr)


def prose(seed: int, words: int = 120) -> str:
    """Generate deterministic synthetic text with twelve words per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return "\n".join(" ".join(tokens[i : i + 12]) + "." for i in range(0, words, 12))


def collect_sorted_tuples(df) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
