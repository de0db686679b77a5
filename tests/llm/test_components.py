import random

import pytest

from quayline.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpora import groups


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_chains_stars_and_cycles_match_reference(frame, links_per_task):
    nodes = random.Random(1).sample(range(-(2**61), 2**61), 260)
    chain = nodes[:120]
    leaves = nodes[120:250]
    hub = 2**63 - 1
    edges = [
        *zip(chain, chain[1:]),
        *((hub, leaf) for leaf in leaves),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    components = groups({node for edge in edges for node in edge}, edges)
    expected = {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
    actual = connected_components(frame(edges, EDGE_SCHEMA), links_per_task).collect()
    assert dict(actual) == expected and len(actual) == len(expected)


def test_empty_edge_list_returns_no_rows(frame):
    assert connected_components(frame([], EDGE_SCHEMA)).isEmpty()
