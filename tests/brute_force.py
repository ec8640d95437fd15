"""Brute-force reference implementations of the algorithms under test."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def build_adjacency(edges: Iterable[tuple[int, Hashable]]) -> dict[int, set[int]]:
    """Map each node to the nodes it shares a hub with."""
    nodes_by_hub = defaultdict(set)
    adjacency = defaultdict(set)
    for node, hub in edges:
        if hub is not None:
            nodes_by_hub[hub].add(node)
    for nodes in nodes_by_hub.values():
        for node in nodes:
            adjacency[node] |= nodes
    return adjacency


def distances_from(start: int, graph: dict[int, set[int]]) -> dict[int, int]:
    """Return the hop count from ``start`` to every reachable node, including itself."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in graph[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def find_nearest_origins(
    origins: Iterable[int], graph: dict[int, set[int]]
) -> dict[int, tuple[int, int]]:
    """Map each reachable node to ``(hops, nearest origin)``, breaking ties by the smallest origin."""
    candidates_by_node = defaultdict(list)
    for origin in origins:
        for node, hops in distances_from(origin, graph).items():
            candidates_by_node[node].append((hops, origin))
    return {node: min(candidates) for node, candidates in candidates_by_node.items()}
