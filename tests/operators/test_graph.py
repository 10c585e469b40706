"""Tests for the graph operators, checked against a brute-force traversal."""

import random

from mergeproof.operators.graph import connected_components, resolve_terminal_nodes
from tests.brute_force import components, find_terminal_node
from tests.support import to_multiset, table


def test_resolves_terminal_nodes_and_handles_cycles():
    long_path = {node: node + 1 for node in range(70)}
    cycle = {100: 101, 101: 102, 102: 103, 103: 100}
    successors = {**long_path, **cycle, 104: 100, 105: 104, 200: 35, 300: 301}
    terminals_df = resolve_terminal_nodes(
        table("node int, successor int", *successors.items())
    )
    assert to_multiset(terminals_df) == to_multiset(
        (node, *find_terminal_node(successors, node)) for node in successors
    )


def test_connected_components_of_paths_stars_and_random_edges():
    rng = random.Random(3)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(199, leaf) for leaf in range(100, 160)],
        *[(rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(50)],
        (300, 300),
    ]
    expected = [
        (node, min(component))
        for component in components(edges)
        for node in component - {min(component)}
    ]
    assert to_multiset(
        connected_components(table("a int, b int", *edges, (1, None)))
    ) == to_multiset(expected)


def test_only_final_iteration_remains_on_disk(scratch):
    roots_df = connected_components(
        table("a int, b int", *zip(range(20), range(1, 21)))
    )
    assert to_multiset(roots_df) == to_multiset((node, 0) for node in range(1, 21))
    assert len(list(scratch.iterdir())) == 1


def test_empty_graph_returns_no_rows():
    assert resolve_terminal_nodes(table("node int, successor int")).isEmpty()
    assert connected_components(table("a int, b int")).isEmpty()
