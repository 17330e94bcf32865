"""Shortest paths through a layered lattice by auction (Bertsekas, "An Auction Algorithm for Shortest Paths", 1991).

A node is a state before or after a layer. A node's price never exceeds the cost of an outgoing arc plus the price of
its target, and the arc is *tight* when the two are equal. A single path is extended from the origin along tight arcs.
When none is available, the price of its last node is raised and the path contracts. Once it reaches the destination,
the prices are an optimal dual solution, so every shortest path consists of tight arcs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

# Maps each state to its outgoing arcs as (next state, integer cost), in order of preference.
Layer = Mapping[int, Sequence[tuple[int, int]]]


class AuctionSolver:
    """Maintains a lattice's node prices for paths that end in the state ``destination`` after the last layer."""

    def __init__(self, layers: Sequence[Layer], num_states: int, destination: int):
        self._layers = layers
        self.prices = [
            [0 if state == destination else math.inf for state in range(num_states)]
        ]
        lower_bound = 0
        for layer in reversed(layers):
            lower_bound += min(cost for arcs in layer.values() for _, cost in arcs)
            self.prices.append([lower_bound] * num_states)
        self.prices.reverse()

    def converge(self, origin: int) -> float:
        """Run the auction from ``origin`` and return the shortest path cost, or infinity if there is no path."""
        path = [origin]
        while len(path) <= len(self._layers) and self.prices[0][origin] < math.inf:
            depth, state = len(path) - 1, path[-1]
            next_prices = self.prices[depth + 1]
            bid = math.inf
            best_state = None
            for next_state, cost in self._layers[depth].get(state, ()):
                if cost + next_prices[next_state] < bid:
                    bid = cost + next_prices[next_state]
                    best_state = next_state
            if self.prices[depth][state] == bid:
                path.append(best_state)
                continue
            self.prices[depth][state] = bid
            if depth:
                path.pop()
        return self.prices[0][origin]

    def trace(self, origin: int) -> list[tuple[int, int]]:
        """Follow each node's first tight arc after :meth:`converge`, returning (arc index, next state) per layer.

        This yields the shortest path, with ties broken by arc preference. It cannot hit a dead end, because the
        auction breaks ties the same way and a skipped arc can only become more expensive.
        """
        state, steps = origin, []
        for layer, current_prices, next_prices in zip(
            self._layers, self.prices, self.prices[1:]
        ):
            arcs = enumerate(layer[state])
            steps.append(
                next(
                    (arc_index, next_state)
                    for arc_index, (next_state, cost) in arcs
                    if current_prices[state] == cost + next_prices[next_state]
                )
            )
            state = steps[-1][1]
        return steps


def find_shortest_state_path(
    layers: Sequence[Layer], num_states: int, origin: int, destination: int
) -> list[int]:
    """Return the shortest path's states, including both endpoints. Ties follow arc preference. A path must exist."""
    solver = AuctionSolver(layers, num_states, destination)
    solver.converge(origin)
    return [origin, *(state for _, state in solver.trace(origin))]


def crossings(layers: Sequence[Layer], num_states: int) -> Layer:
    """Collapse ``layers`` into one, with a shortest-path arc per connected state pair, ordered by path preference."""
    paths_by_origin: dict[int, list] = {state: [] for state in range(num_states)}
    for destination in range(num_states):
        solver = AuctionSolver(layers, num_states, destination)
        for origin in range(num_states):
            if (cost := solver.converge(origin)) < math.inf:
                paths_by_origin[origin].append(
                    (solver.trace(origin), destination, cost)
                )
    return {
        origin: [(end_state, cost) for _, end_state, cost in sorted(paths)]
        for origin, paths in paths_by_origin.items()
    }
