import random

import pytest

from tests.support import to_multiset, create_df, rows
from tradespan import operators as ops

SCHEMA = "node bigint, parent bigint"


def build_edge_case_graph():
    """Return a node-to-parent map with a long shuffled chain, a hub, a cycle with a tail and a self-loop."""
    chain = random.Random(1).sample(range(100, 170), 70)
    parents = dict(zip(chain[1:], chain))
    parents |= {leaf: 250 for leaf in range(200, 300) if leaf != 250}
    return parents | {1: 2, 2: 3, 3: 4, 4: 5, 5: 3, 9: 9}


def walk_to_root(parents, node):
    for depth in range(len(parents) + 1):
        if node not in parents:
            return node, depth
        node = parents[node]
    return None, None


def test_follow_links_returns_root_or_null_for_cycles(spark, either_join):
    parents = build_edge_case_graph()
    roots_df = ops.follow_links(create_df(spark, list(parents.items()), SCHEMA))
    assert rows(roots_df) == to_multiset(
        (node, *walk_to_root(parents, node)) for node in parents
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 7, 8])
def test_chains_near_power_of_two_length_are_not_flagged_as_cycles(spark, length):
    nodes = range(1, length + 1)
    roots_df = ops.follow_links(
        create_df(spark, [(node, node - 1) for node in nodes], SCHEMA)
    )
    assert rows(roots_df) == to_multiset((node, 0, node) for node in nodes)


def test_connected_components_are_labelled_by_min_node_id(spark, either_join):
    rng = random.Random(2)
    edges = [
        *build_edge_case_graph().items(),
        *((rng.randrange(-90, -10), rng.randrange(-90, -10)) for _ in range(60)),
    ] * 2
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    components_df = ops.connected_components(create_df(spark, edges, SCHEMA))
    assert rows(components_df) == to_multiset(
        (node, min(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    )
