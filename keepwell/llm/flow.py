"""The transportation problem, solved as a minimum-cost flow by successive shortest paths."""

from collections.abc import Sequence

import numpy as np

INFINITE_COST = np.iinfo(np.int64).max // 4


def min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the source-by-sink flow matrix that routes all supply within the sink capacities at minimum cost.

    ``costs[source, sink]`` is a non-negative integer cost per unit.
    """
    if min([*supplies, *capacities], default=0) < 0 or sum(supplies) > sum(capacities):
        raise ValueError(
            f"The capacities hold {sum(capacities)} of {sum(supplies)}, or a size is negative"
        )
    if (
        costs.shape != (len(supplies), len(capacities))
        or costs.dtype.kind != "i"
        or (costs < 0).any()
    ):
        raise ValueError(
            "costs must hold a whole, non-negative number for every source and sink"
        )
    remaining_supply = np.array(supplies, np.int64)
    remaining_capacity = np.array(capacities, np.int64)
    flow = np.zeros(costs.shape, np.int64)

    def augment(
        forward_arcs: list[tuple[int, int]], backward_arcs: list[tuple[int, int]]
    ) -> None:
        (_, sink), (source, _) = forward_arcs[0], forward_arcs[-1]
        bottleneck = min(
            remaining_supply[source],
            remaining_capacity[sink],
            *(flow[arc] for arc in backward_arcs),
        )
        for arcs, delta in ((forward_arcs, bottleneck), (backward_arcs, -bottleneck)):
            for arc in arcs:
                flow[arc] += delta
        remaining_supply[source] -= bottleneck
        remaining_capacity[sink] -= bottleneck

    # A zero-cost arc is already a shortest path, so it needs no search.
    for zero_cost_arc in zip(*np.nonzero(costs == 0)):
        augment([zero_cost_arc], [])
    while remaining_supply.any():
        augment(
            *_shortest_path(costs, flow, remaining_supply > 0, remaining_capacity > 0)
        )
    return flow


def _shortest_path(
    costs: np.ndarray,
    flow: np.ndarray,
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Find the cheapest augmenting path with Bellman-Ford and return its forward and backward arcs, last arc first."""
    n_sources, n_sinks = costs.shape
    source_dist = np.where(has_supply, 0, INFINITE_COST)
    sink_dist = np.full(n_sinks, INFINITE_COST)
    prev_source = np.full(n_sinks, -1)
    prev_sink = np.full(n_sources, -1)
    improved_sources = np.flatnonzero(has_supply)
    while len(improved_sources):
        forward_dist = source_dist[improved_sources, None] + costs[improved_sources]
        shorter = forward_dist.min(axis=0) < sink_dist
        sink_dist[shorter], prev_source[shorter] = (
            forward_dist.min(axis=0)[shorter],
            improved_sources[forward_dist.argmin(axis=0)[shorter]],
        )
        backward_dist = np.where(flow > 0, sink_dist - costs, INFINITE_COST)
        improved_sources = np.flatnonzero(backward_dist.min(axis=1) < source_dist)
        source_dist[improved_sources], prev_sink[improved_sources] = backward_dist[
            improved_sources
        ].min(axis=1), backward_dist[improved_sources].argmin(axis=1)

    forward_arcs = []
    backward_arcs = []
    sink = np.where(has_capacity, sink_dist, INFINITE_COST).argmin()
    while sink >= 0:
        source = prev_source[sink]
        forward_arcs.append((source, sink))
        if (sink := prev_sink[source]) >= 0:
            backward_arcs.append((source, sink))
    return forward_arcs, backward_arcs
