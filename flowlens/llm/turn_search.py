"""The cheapest edits that put a conversation's turns in order, by depth-first branch and bound.

Turns are in order when the initials of their roles read ``(s?(ua)+)?``. Each turn is
deleted, kept or given another role, and turns can be inserted anywhere.
"""

from __future__ import annotations

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow, and the state after it.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
INFINITE = 1 << 60


def suffix_bounds(turns: list[tuple[str, bool, bool]]) -> list[tuple[int, int, int, int]]:
    """For each place and state, what the turns from there on cost at least. The bound lets a conversation end with any turn."""
    start = user = assistant = 0  # cheapest from the start, and where a user or an assistant is next
    bounds = [(0, 0, 0, 0)]
    for initial, is_blank_or_copy, is_truncated in reversed(turns):
        extra = TRUNCATED_COST * is_truncated
        use_user, use_assistant, use_system = INFINITE, INFINITE, INFINITE
        if not is_blank_or_copy:
            use_user = (COST[KEEP] if initial == "u" else COST[REROLE]) + extra + assistant
            use_assistant = (COST[KEEP] if initial == "a" else COST[REROLE]) + extra + user
            use_system = extra + user if initial == "s" else INFINITE
        start = min(COST[DELETE] + start, use_system)
        user, assistant = min(COST[DELETE] + user, use_user), min(COST[DELETE] + assistant, use_assistant)
        user, assistant = min(user, COST[INSERT] + assistant), min(assistant, COST[INSERT] + user)
        start = min(start, user)
        bounds.append((start, user, assistant, user))
    return bounds[::-1]


def _choices(turns: list[tuple[str, bool, bool]], place: int, state: int) -> list[tuple[str, int, int, int]]:
    """(edit, its cost, next place, next state), in the order of the edits' initials."""
    role, after = NEXT[state]
    if place == len(turns):
        return [(INSERT, COST[INSERT], place, after)]
    initial, is_blank_or_copy, is_truncated = turns[place]
    found = [(DELETE, COST[DELETE], place + 1, state), (INSERT, COST[INSERT], place, after)]
    if is_blank_or_copy:
        return found
    extra = TRUNCATED_COST * is_truncated
    if initial == role:
        found.append((KEEP, extra, place + 1, after))
    elif state == START and initial == "s":
        found.append((KEEP, extra, place + 1, SYSTEM))
    found.append((REROLE, COST[REROLE] + extra, place + 1, after))
    return found


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; among equally cheap ones the least text of initials.

    Each turn is (initial of its role, blank or a copy and so to be deleted, truncated).

    A first dive follows the lowest bound and gives a cost to beat. The search proper
    tries edits in the order of their initials, from an explicit stack. It leaves a
    prefix when its cost and the bound of the rest exceed the best, or when another one
    came to the same place and state at no higher cost: that one has the lesser initials.
    """
    bounds = suffix_bounds(turns)
    bound = lambda place, state: bounds[place][state]
    place, state, best = 0, START, 0
    while place < len(turns) or state in (SYSTEM, USER):
        _, cost, place, state = min(_choices(turns, place, state), key=lambda c: (c[1] + bound(c[2], c[3]), -c[2]))
        best += cost
    best, found = best + 1, ""
    reached = [[INFINITE] * 4 for _ in range(len(turns) + 1)]
    path: list[str] = []
    stack = [(0, "", 0, 0, START)]
    while stack:
        depth, edit, cost, place, state = stack.pop()
        if cost + bound(place, state) >= best or reached[place][state] <= cost:
            continue
        reached[place][state] = cost
        del path[max(0, depth - 1):]
        path.append(edit)
        if place == len(turns) and state in (START, ASSISTANT):
            best, found = cost, "".join(path)
            continue
        stack.extend((depth + 1, e, cost + c, p, s) for e, c, p, s in reversed(_choices(turns, place, state)))
    return best, found
