"""Find the minimum-cost edits that make a conversation's roles alternate, as a shortest path in a DAG.

A node is a pair of (rows processed, resulting state), and an edge is the edit applied to the next row.
Each path weight is packed into one integer. The high digits hold the cost, and a fixed number of low octal
digits hold the edit script, one digit per operation, right-padded with zeros. Integer addition and comparison
therefore find the minimum cost and break ties by the ASCII order of the edit script.
"""

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

# A state is the initial of the most recent role. The initials of a repaired conversation match (s?(ua)+)?.
START = ""
STATES = (START, "s", "u", "a")

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Cost of each edit operation, in ASCII order: Delete, Insert, Keep and Reassign role.
_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
_TRUNCATION_COST = 1
_TO_DIGITS = str.maketrans("".join(_COSTS), "1234")
_TO_LETTERS = str.maketrans("1234", "".join(_COSTS), "0")
_DIGIT_BITS = 3

# Insertions required to complete a conversation from each state.
_CLOSING_EDITS = {START: "", "s": "II", "u": "I", "a": ""}

# The only row attributes that affect the repair: its role initial and its fault, if any.
MessageShape = tuple[str, str | None]


def next_role(state: str) -> str:
    """Return the role for a message that is inserted or reassigned after ``state``."""
    return "assistant" if state == "u" else "user"


@lru_cache(maxsize=1024)
def cheapest_edits(
    shapes: tuple[MessageShape, ...], entry: str = START, leaving: str | None = None
) -> tuple[int, str]:
    """Return the minimum cost and its edit script from state ``entry`` to state ``leaving``.

    If ``leaving`` is None, include the edits needed to complete the conversation.
    """
    unit = _cost_unit(shapes)
    weights = _shortest_paths(shapes, entry, unit)
    if leaving is None:
        weight = min(
            _extend_path(
                weights[state],
                _CLOSING_EDITS[state],
                _edit_cost(_CLOSING_EDITS[state]),
                unit,
            )
            for state in weights
        )
    else:
        weight = weights[leaving]
    return weight // unit, f"{weight % unit:o}".translate(_TO_LETTERS)


def crossings(shapes: Sequence[MessageShape]) -> list[list[int]]:
    """Build a conversation segment's transition table: one compact weight per entry and reachable exit state.

    No edit script of a segment is a prefix of another, so replacing scripts with ranks preserves their order.
    The lowest octal digit holds the exit state, the next holds the rank, and the rest hold the cost.
    """
    unit, transitions = _cost_unit(shapes), []
    for entry in STATES:
        ranked = sorted(
            _shortest_paths(shapes, entry, unit).items(),
            key=lambda path: path[1] % unit,
        )
        fields = (
            (weight // unit, rank, STATES.index(state))
            for rank, (state, weight) in enumerate(ranked)
        )
        transitions.append(
            [64 * cost + 8 * rank + state for cost, rank, state in fields]
        )
    return transitions


def resolve_entry_states(transition_tables: Sequence[list[list[int]]]) -> list[str]:
    """Return each segment's entry state on the shortest path, given the tables from ``crossings``."""
    remaining_costs, successors = [
        _edit_cost(_CLOSING_EDITS[state]) for state in STATES
    ], []
    for table in reversed(transition_tables):
        min_weights = [
            min(weight + 64 * remaining_costs[weight % 8] for weight in weights)
            for weights in table
        ]
        remaining_costs = [weight // 64 for weight in min_weights]
        successors.append([weight % 8 for weight in min_weights])
    entry_states = [STATES.index(START)]
    for next_states in successors[:0:-1]:
        entry_states.append(next_states[entry_states[-1]])
    return [STATES[entry] for entry in entry_states]


def _shortest_paths(
    shapes: Sequence[MessageShape], entry: str, unit: int
) -> dict[str, int]:
    weights = {entry: 0}
    for shape in shapes:
        next_weights: dict[str, int] = {}
        for state, weight in weights.items():
            for edits, cost, target in _edit_transitions(state, *shape):
                candidate = _extend_path(weight, edits, cost, unit)
                next_weights[target] = min(
                    candidate, next_weights.get(target, candidate)
                )
        weights = next_weights
    return weights


@cache
def _edit_transitions(
    state: str, initial: str, fault: str | None
) -> list[tuple[str, int, str]]:
    """Return the possible transitions for a row as (edits, cost, next state) tuples."""
    deletion = ("D", _COSTS["D"], state)
    if fault in (BLANK, DUPLICATE):
        return [deletion]
    penalty = _TRUNCATION_COST if fault == TRUNCATED else 0
    return [
        deletion,
        *(
            (edits, _edit_cost(edits) + penalty, target)
            for edits, target in _keep_transitions(state, initial)
        ),
    ]


def _keep_transitions(state: str, initial: str) -> Iterator[tuple[str, str]]:
    """Yield (edits, next state) for each transition that retains the row, with at most one insertion before it.

    Two insertions before a row are never optimal, and inserting before a deletion sorts later than inserting after it.
    """
    for insertion, prev_state in (("", state), ("I", next_role(state)[0])):
        expected = next_role(prev_state)[0]
        yield f"{insertion}R", expected
        if initial == expected or (prev_state, initial) == (START, "s"):
            yield f"{insertion}K", initial


def _extend_path(weight: int, edits: str, cost: int, unit: int) -> int:
    """Add ``cost`` to the high digits of a packed weight and encode ``edits`` at the start of its zero padding."""
    with_sentinel = weight | unit
    padding = ((with_sentinel & -with_sentinel).bit_length() - 1) // _DIGIT_BITS
    digits = int(f"0{edits.translate(_TO_DIGITS)}", 8)
    return weight + cost * unit + (digits << _DIGIT_BITS * (padding - len(edits)))


def _edit_cost(edits: str) -> int:
    return sum(map(_COSTS.get, edits))


def _cost_unit(shapes: Sequence[MessageShape]) -> int:
    """Return the packed weight of a cost of 1, reserving low digits for two edits per row and two closing edits."""
    return 1 << _DIGIT_BITS * (2 * len(shapes) + 2)
