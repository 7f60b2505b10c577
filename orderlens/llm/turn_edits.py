"""The cheapest edits that give a conversation a proper order of speakers.

A proper conversation has no turns, or perhaps a system turn and then pairs of
a user and an assistant turn.  Reading it goes through four states, so a table
of 4 x 4 costs says all about a run of turns, and such tables can be joined.
The edits are found by Hirschberg's method: costs computed forward over the
first half and backward over the second meet in the middle, where the best
crossing is chosen, and each half is solved by itself.  Memory for costs doesn't
grow with the conversation.

Edits have letters: Keep, Rerole, Delete, Insert.  Of equally cheap edits those
that come first in alphabetical order are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

BEGIN, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn with the given initial.
AFTER = {(BEGIN, "s"): SYSTEM, (BEGIN, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
# The role that can be inserted, or given to a turn, in each state.
NEXT_ROLE = {BEGIN: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
# What it takes to end in each state: cost and edits.
CLOSING = {BEGIN: (0, ""), SYSTEM: (4, "II"), USER: (2, "I"), ASSISTANT: (0, "")}

INITIALS = "sua?"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# From each state, the states that can be reached: cost, and what orders equally cheap ways.
Step = dict[int, dict[int, tuple]]


def kind_of(fault: int, role: str) -> int:
    """A turn as a number: its fault and the initial of its role are all that matters."""
    initial = INITIALS.find(role[:1]) if role else 3
    return 4 * fault + (initial if initial >= 0 else 3)


def _turn_step(kind: int) -> Step:
    fault, initial = kind // 4, INITIALS[kind % 4]
    step: Step = {}
    for start in range(4):
        ways, state, before = [], start, 0
        # Three insertions or more always lead back to a state reached before.
        for before in range(3):
            cost, letters = 2 * before, "I" * before
            ways.append((state, cost + 3, letters + "D"))
            if fault in (SOUND, TRUNCATED):
                cost += fault == TRUNCATED
                if (state, initial) in AFTER:
                    ways.append((AFTER[state, initial], cost, letters + "K"))
                ways.append((AFTER[state, NEXT_ROLE[state][0]], cost + 2, letters + "R"))
            state = AFTER[state, NEXT_ROLE[state][0]]
        step[start] = {end: min((cost, letters) for to, cost, letters in ways if to == end)
                       for end in {way[0] for way in ways}}
    return step


TURN_STEPS = [_turn_step(kind) for kind in range(16)]


def forward(steps: Sequence[Step], start: int) -> dict[int, tuple[int, int]]:
    """For each state that can be reached: the least cost, and its place in the order of edits.

    No way's edits begin with all of another's, since each ends with the last
    turn's own edit; so an earlier difference always decides the order.
    """
    reached = {start: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for state, (spent, place) in reached.items():
            for end, (cost, order) in step[state].items():
                way = (spent + cost, place, order)
                if end not in best or way < best[end]:
                    best[end] = way
        ordered = sorted(best, key=lambda end: best[end][1:])
        reached = {end: (best[end][0], place) for place, end in enumerate(ordered)}
    return reached


def backward(steps: Sequence[Step], end: int) -> dict[int, int]:
    """For each state from which ``end`` can be reached: the least cost."""
    left = {end: 0}
    for step in reversed(steps):
        left = {state: min(cost + left[to] for to, (cost, _) in ways.items() if to in left)
                for state, ways in step.items() if left.keys() & ways.keys()}
    return left


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The states between the steps on the best way from ``start`` to ``end``, both included."""
    if len(steps) < 2:
        return [start, end][:len(steps) + 1]
    middle = len(steps) // 2
    first, second = forward(steps[:middle], start), backward(steps[middle:], end)
    state = min(first.keys() & second.keys(),
                key=lambda s: (first[s][0] + second[s], first[s][1]))
    return crossings(steps[:middle], start, state)[:-1] + crossings(steps[middle:], state, end)


def summary(kinds: bytes) -> Step:
    """All turns of ``kinds`` as one step."""
    steps = [TURN_STEPS[kind] for kind in kinds]
    return {start: forward(steps, start) for start in range(4)}


def best_end(steps: Sequence[Step]) -> tuple[int, int]:
    """The state in which the cheapest edits of a whole conversation end, and their cost."""
    reached = forward(steps, BEGIN)
    cost, _, end = min((spent + CLOSING[state][0], place, state)
                       for state, (spent, place) in reached.items())
    return end, cost


def edits(kinds: bytes, start: int, end: int) -> str:
    """The letters of the best edits of a run of turns between two states."""
    steps = [TURN_STEPS[kind] for kind in kinds]
    states = crossings(steps, start, end)
    return "".join(step[a][b][1] for step, a, b in zip(steps, states, states[1:]))
