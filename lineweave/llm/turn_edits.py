"""Edit lattice for normalizing a conversation to an optional system turn, then alternating user and assistant turns.

Each row is a layer whose states track the most recent role. A row is encoded as two characters: a role
code (``s``, ``u``, ``a``, or ``?`` for any other) and a defect code (``b``, ``d``, ``t``, or ``-`` for none).
``END`` is the sentinel for the layer after the last row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

from lineweave.llm.auction import Layer, find_shortest_state_path, crossings

NUM_STATES = 4
START, AFTER_SYSTEM, AFTER_USER, COMPLETE = range(NUM_STATES)
END = "$$"

# The next expected role in each state, and the state that each role code transitions to.
_EXPECTED_ROLE = {
    START: "user",
    AFTER_SYSTEM: "user",
    AFTER_USER: "assistant",
    COMPLETE: "user",
}
_STATE_AFTER_ROLE = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": COMPLETE}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free, but each retained truncated row adds the ``truncated`` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and an insert must cost something"
            )


class Edit(NamedTuple):
    """A keep (``K``), role change (``R``), delete (``D``) or insert (``I``), with the ``role`` it sets, if any."""

    edit: str
    role: str | None
    cost: int


class EditLattice:
    """Precomputed layers for every row code. Arcs, in ASCII order, combine a row's edit with any preceding inserts."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._edits: dict[tuple[str, int, int], list[Edit]] = {}
        self._layers: dict[str, Layer] = {}
        for row in (*map("".join, product("sua?", "bdt-")), END):
            self._layers[row] = {
                state: self._arcs(row, state) for state in range(NUM_STATES)
            }

    def _ways(self, row: str, state: int) -> Iterator[tuple[int, list[Edit]]]:
        """Yield each (next state, edits) option for a row. A third insert would only repeat the first one's state."""
        costs, (role_code, defect_code), inserts = self._costs, row, []
        penalty = costs.truncated if defect_code == "t" else 0
        for _ in range(3):
            expected_role = _EXPECTED_ROLE[state]
            if row != END:
                yield state, [*inserts, Edit("D", None, costs.delete)]
            elif state in (START, COMPLETE):
                yield COMPLETE, inserts
            if defect_code in "t-":
                yield _STATE_AFTER_ROLE[expected_role[0]], [
                    *inserts,
                    Edit("R", expected_role, costs.rerole + penalty),
                ]
                if role_code == expected_role[0] or (role_code, state) == ("s", START):
                    yield _STATE_AFTER_ROLE[role_code], [
                        *inserts,
                        Edit("K", None, penalty),
                    ]
            state = _STATE_AFTER_ROLE[expected_role[0]]
            inserts = [*inserts, Edit("I", expected_role, costs.insert)]

    def _arcs(self, row: str, state: int) -> list[tuple[int, int]]:
        best_arcs: dict[int, tuple[str, int, int]] = {}
        candidates = [
            (
                sum(op.cost for op in edits),
                "".join(op.edit for op in edits),
                next_state,
                edits,
            )
            for next_state, edits in self._ways(row, state)
        ]
        for cost, edit_codes, next_state, edits in sorted(candidates):
            best_arcs.setdefault(next_state, (edit_codes, next_state, cost))
            self._edits.setdefault((row, state, next_state), edits)
        return [
            (next_state, cost) for _, next_state, cost in sorted(best_arcs.values())
        ]

    def crossings(self, rows: Sequence[str]) -> Layer:
        """Collapse the minimum-cost paths through ``rows`` into a single layer."""
        return crossings([self._layers[row] for row in rows], NUM_STATES)

    def edits(
        self, rows: Sequence[str], start_state: int = START, end_state: int = COMPLETE
    ) -> list[dict]:
        """Return the minimum-cost edits between two states with their ``row`` indices, breaking ties by ASCII order."""
        states = find_shortest_state_path(
            [self._layers[row] for row in rows], NUM_STATES, start_state, end_state
        )
        return [
            edit._asdict() | {"row": None if edit.edit == "I" else index}
            for index, (row, transition) in enumerate(zip(rows, pairwise(states)))
            for edit in self._edits[row, *transition]
        ]
