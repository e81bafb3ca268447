"""Optimal binary labelling of a graph via minimum cut (Greig et al. 1989)."""

from collections.abc import Iterable, Sequence


def minimum_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximise total gain minus the cost of edges between selected and unselected nodes.

    A positive gain is a node's capacity from the source; a negative gain is its capacity to the sink. Flow is pushed
    along shortest augmenting paths until none remain, and the nodes still reachable from the source in the residual
    graph are selected. Ties resolve to the smallest selection.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost
    while True:
        parents, sinks = _find_augmenting_paths(excess, residual)
        if not sinks:
            return [node in parents for node in range(len(excess))]
        for sink in sinks:
            path, source = [], sink
            while (parent := parents[source]) is not None:
                path.append((parent, source))
                source = parent
            flow = min(
                excess[source], -excess[sink], *(residual[u][v] for u, v in path)
            )
            excess[source] -= flow
            excess[sink] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow


def _find_augmenting_paths(
    excess: list[int], residual: list[dict[int, int]]
) -> tuple[dict[int, int | None], list[int]]:
    """Run a BFS from all nodes with positive excess; return the parent map and the leaves with negative excess."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    parents: dict[int, int | None] = dict.fromkeys(queue)
    sinks = []
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents:
                parents[neighbour] = node
                (sinks if excess[neighbour] < 0 else queue).append(neighbour)
    return parents, sinks
