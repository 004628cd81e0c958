"""Find the minimum-cost edits that make a sequence of turn roles match ``(s?(ua)+)?``.

Each turn is represented by a one-character *code*: its role's initial (``s``, ``u`` or ``a``, or
``o`` for any other role), uppercased if its text is truncated, or ``UNUSABLE`` if it must be
deleted. A *cost vector* holds, for each grammar state, the minimum cost of completing the
conversation from a given position. A *script* lists the edits applied at one turn. For example,
``IuK`` inserts a user turn and then keeps the current turn.
"""

from collections.abc import Iterator, Sequence
from math import isqrt

EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATION_COST = 1
UNUSABLE = "-"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: the valid next roles, the role an edit assigns, and the closing script.
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_EXPECTED_ROLES = "uuau"
CLOSING_SCRIPTS = ("", "IuIa", "Ia", "")
END_COSTS = tuple(EDIT_COSTS["I"] * script.count("I") for script in CLOSING_SCRIPTS)

_UNREACHABLE = 1 << 60

Costs = Sequence[int]


def _generate_moves(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Yield (script, cost, next state) for each candidate script of one turn, in ASCII order.

    All other scripts are dominated. Two insertions before a turn are never better than none. An
    insertion before a deletion costs the same when moved after it, and that order sorts first.
    """
    yield "D", EDIT_COSTS["D"], state
    if code == UNUSABLE:
        return
    role = code.lower()
    penalty = TRUNCATION_COST * code.isupper()
    insertion = (
        f"I{_EXPECTED_ROLES[state]}",
        penalty + EDIT_COSTS["I"],
        _TRANSITIONS[state][_EXPECTED_ROLES[state]],
    )
    for prefix, cost, prefix_state in (insertion, ("", penalty, state)):
        transitions = _TRANSITIONS[prefix_state]
        expected_role = _EXPECTED_ROLES[prefix_state]
        if role in transitions:
            yield f"{prefix}K", cost + EDIT_COSTS["K"], transitions[role]
        yield f"{prefix}R{expected_role}", cost + EDIT_COSTS["R"], transitions[
            expected_role
        ]


_MOVES = {
    code: [[*_generate_moves(code, state)] for state in STATES]
    for code in f"suaoSUAO{UNUSABLE}"
}


def propagate_costs_backward(codes: str, after: Costs) -> Costs:
    """Return the cost vector before a sequence of turns, given the vector ``after`` it."""
    for code in reversed(codes):
        after = [
            min(cost + after[state] for _, cost, state in moves)
            for moves in _MOVES[code]
        ]
    return after


def compute_transition_costs(codes: str) -> list[Costs]:
    """Return the minimum costs for a sequence of turns, indexed by exit state, then entry state."""
    end_vectors = (
        [0 if state == exit_state else _UNREACHABLE for state in STATES]
        for exit_state in STATES
    )
    return [propagate_costs_backward(codes, end_costs) for end_costs in end_vectors]


def apply_transition_costs(transition_costs: Sequence[Costs], after: Costs) -> Costs:
    """Compute the result of ``propagate_costs_backward`` from precomputed transition costs."""
    return [
        min(transition_costs[end][start] + after[end] for end in STATES)
        for start in STATES
    ]


def walk(
    codes: str, state: int = START, after: Costs = END_COSTS
) -> tuple[list[str], int]:
    """Return each turn's script on the minimum-cost path, and the path's final state.

    The backward pass checkpoints one cost vector per block of about ``sqrt(len(codes))`` turns. The
    forward pass recomputes the vectors one block at a time and takes the first optimal move, which
    breaks ties in ASCII order.
    """
    block_size = isqrt(len(codes)) + 1
    blocks = [
        codes[start : start + block_size] for start in range(0, len(codes), block_size)
    ]
    scripts = []
    for block, checkpoint in zip(blocks, _costs_after_each(blocks, after)):
        for code, remaining_costs in zip(block, _costs_after_each(block, checkpoint)):
            script, _, state = min(
                _MOVES[code][state], key=lambda move: move[1] + remaining_costs[move[2]]
            )
            scripts.append(script)
    return scripts, state


def _costs_after_each(runs: Sequence[str], after: Costs) -> list[Costs]:
    vectors = [after]
    for run in runs[:0:-1]:
        vectors.append(propagate_costs_backward(run, vectors[-1]))
    return vectors[::-1]
