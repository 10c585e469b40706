"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Iterable


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


def components(edges: Iterable[Iterable]) -> list[set]:
    """Return the connected components formed by merging ``edges`` that share a node."""
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return groups


def find_terminal_node(successors: dict, node) -> tuple:
    """Return the terminal node and path length from ``node``, or (None, None) on a cycle."""
    for hops in range(len(successors) + 1):
        if node not in successors:
            return node, hops
        node = successors[node]
    return None, None
