"""Minimum-cost edits that repair a conversation to an optional system turn plus complete exchanges.

An audit is an edit script with one letter per operation: Keep, Rerole, Delete or Insert. Ties on
cost are broken lexicographically. Each row is represented only by its role's initial and its fault.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from enum import IntEnum
from functools import cache

from percase.llm.audit_trails import AuditTrail

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATION_COST = 3


class Fault(IntEnum):
    """Data quality issue in a row's text. Blank and duplicate rows must be deleted."""

    NONE, BLANK, DUPLICATE, TRUNCATED = range(4)


class State(IntEnum):
    """Role of the last turn in the repaired conversation, or its start or end state."""

    START, SYSTEM, USER, ASSISTANT, END = range(5)


Row = tuple[str, Fault]
# Maps each reachable state to its minimum cost and the corresponding audit.
Outcomes = dict[State, tuple[int, str]]

# Insertions required to end the conversation from each state.
_CLOSING_EDITS = {
    State.START: "",
    State.SYSTEM: 2 * INSERT,
    State.USER: INSERT,
    State.ASSISTANT: "",
}
OPEN_STATES = tuple(_CLOSING_EDITS)


def cheapest_edits(rows: Iterable[Row], entry: State = State.START) -> Outcomes:
    """Return the best cost and audit from ``entry`` to each reachable state, including ``END``."""
    best = {entry: (0, AuditTrail())}
    for row in rows:
        best = _select_best_per_state(
            (target, cost + step_cost, trail, edits)
            for state, (cost, trail) in best.items()
            for edits, step_cost, target in _get_transitions(state, row)
        )
    best |= _select_best_per_state(
        (
            State.END,
            cost + _edit_cost(_CLOSING_EDITS[state]),
            trail,
            _CLOSING_EDITS[state],
        )
        for state, (cost, trail) in best.items()
    )
    return {state: (cost, str(trail)) for state, (cost, trail) in best.items()}


def find_min_cost_path(segments: Sequence[Sequence[Sequence[int]]]) -> list[State]:
    """Return the segment boundary states on the minimum-cost path from ``START`` to ``END``.

    Each segment lists its (entry state, exit state, cost) options, sorted by audit. Among audits
    with the same entry state none is a prefix of another, so later segments cannot reorder them.
    """
    cost_to_go, choices = {State.END: 0}, []
    for options in reversed(segments):
        best = {}
        for entry, target, cost in options:
            if target in cost_to_go and (
                entry not in best or cost + cost_to_go[target] < best[entry][0]
            ):
                best[entry] = cost + cost_to_go[target], target
        cost_to_go = {entry: cost for entry, (cost, _) in best.items()}
        choices.append(
            bytes(best.get(state, (0, State.END))[1] for state in OPEN_STATES)
        )
    path = [State.START]
    for exit_states in reversed(choices):
        path.append(State(exit_states[path[-1]]))
    return path


def apply_edits(
    role_initials: Iterable[str], audit: str, entry: State
) -> Iterator[tuple]:
    """Yield each repaired turn's edit, row index (None if inserted) and new role (None if kept)."""
    rows, state = enumerate(role_initials), entry
    for edit in audit:
        row_index, initial = (None, None) if edit == INSERT else next(rows)
        if edit != DELETE:
            state = (
                State.SYSTEM if (edit, initial) == (KEEP, "s") else _next_speaker(state)
            )
            yield edit, row_index, None if edit == KEEP else state.name.lower()


def _select_best_per_state(
    candidates: Iterable[tuple[State, int, AuditTrail, str]],
) -> dict:
    """Return the best cost and trail per state. Only minimum-cost candidates allocate nodes."""
    cheapest = {}
    for state, cost, trail, edits in candidates:
        if state not in cheapest or cost < cheapest[state][0]:
            cheapest[state] = cost, [(trail, edits)]
        elif cost == cheapest[state][0]:
            cheapest[state][1].append((trail, edits))
    return {
        state: (cost, min(trail + edits for trail, edits in tied))
        for state, (cost, tied) in cheapest.items()
    }


@cache
def _get_transitions(state: State, row: Row) -> list[tuple[str, int, State]]:
    """Return the transitions that consume a row. Inserts are only optimal before a retained row."""
    initial, fault = row
    transitions = [(DELETE, COSTS[DELETE], state)]
    if fault in (Fault.BLANK, Fault.DUPLICATE):
        return transitions
    retain_options = (
        [(KEEP, State.SYSTEM)] if (state, initial) == (State.START, "s") else []
    )
    for prefix in ("", INSERT):
        state = _next_speaker(state)
        retain_options.append(
            (prefix + (KEEP if initial == state.name[0].lower() else REROLE), state)
        )
    penalty = TRUNCATION_COST if fault == Fault.TRUNCATED else 0
    return transitions + [
        (edits, _edit_cost(edits) + penalty, target) for edits, target in retain_options
    ]


def _next_speaker(state: State) -> State:
    return State.ASSISTANT if state == State.USER else State.USER


def _edit_cost(edits: str) -> int:
    return sum(COSTS[edit] for edit in edits)
