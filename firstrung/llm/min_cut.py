"""Compute a minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence
from itertools import pairwise


def find_source_partition(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the nodes on the source side of a minimum cut, choosing the smallest set if several cuts tie.

    A positive terminal capacity is a node's capacity from the source, and a negative one is its
    capacity to the sink. Each edge holds two nodes and the cost of separating them.

    Flow is pushed along shortest augmenting paths. Nodes visited by a search that fails to reach the
    sink can never reach it later, so they are assigned to the source side and not searched again.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            if path := _find_augmenting_path(start, excess, residual, source_side):
                flow = min(
                    excess[start],
                    -excess[path[-1]],
                    *(residual[u][v] for u, v in pairwise(path)),
                )
                excess[start] -= flow
                excess[path[-1]] += flow
                for u, v in pairwise(path):
                    residual[u][v] -= flow
                    residual[v][u] += flow
    return source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict[int, int]], source_side: set[int]
) -> list[int]:
    """Return a shortest path to a node with residual capacity to the sink.

    If there is none, add all visited nodes to ``source_side`` and return an empty list.
    """
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            path = [node]
            while path[-1] != start:
                path.append(predecessors[path[-1]])
            return path[::-1]
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and neighbour not in source_side
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    source_side.update(predecessors)
    return []
