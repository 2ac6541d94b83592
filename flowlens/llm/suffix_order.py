"""Suffix arrays by linear grouping.

Suffixes are grouped by their longest Lyndon prefix: groups are taken in descending
order, and each one moves the suffixes right before its members into groups of their
own. Pointers to the previous smaller suffix, found on the way, then give the order
inside all groups in one pass, without renaming or recursion.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of a sequence of numbers, in lexicographic order."""
    group, smaller, groups = _lyndon_groups(text)
    free = [0] * (max(groups, default=0) + 1)
    sizes = [0] * len(free)
    for g in group:
        sizes[g] += 1
    at = 0
    for g in groups:
        free[g] = at
        at += sizes[g]
    order = [-1] * len(text)
    placed = bytearray(len(text) + 1)
    # The empty suffix comes first; each suffix in order places the ones that lead to it.
    k, suffix = -1, len(text) - 1
    while True:
        while suffix >= 0 and not placed[suffix]:
            g = group[suffix]
            order[free[g]] = suffix
            free[g] += 1
            placed[suffix] = 1
            suffix = smaller[suffix]
        k += 1
        if k >= len(text):
            return order
        suffix = order[k] - 1


def _lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Group of each suffix, its previous smaller suffix (-1: none), and the groups in ascending order."""
    symbols = sorted(set(text))
    number = {symbol: k for k, symbol in enumerate(symbols)}
    group = [number[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in symbols]
    for start, g in enumerate(group):
        members[g].append(start)
    sizes = [len(m) for m in members]
    below = list(range(-1, len(symbols) - 1))
    above = list(range(1, len(symbols) + 1))
    smaller = [-1] * len(text)
    finished = bytearray(len(text) + 1)
    descending = []
    g = len(symbols) - 1
    while g >= 0:
        before: dict[int, int] = {}
        for start in members[g]:
            if group[start] == g:
                last = start - 1
                while last >= 0 and finished[last]:
                    last = smaller[last]
                smaller[start] = last
                finished[start] = 1
                if last >= 0:
                    before[last] = before.get(last, 0) + 1
        descending.append(g)
        if len(before) == 1:
            # The commonest case: one suffix moves, unless it is alone in its group already.
            (start,) = before
            moves = {(1, group[start]): [start]} if sizes[group[start]] > 1 else {}
        else:
            moves = {}
            for start, times in before.items():
                moves.setdefault((times, group[start]), []).append(start)
        # Suffixes followed by more members of the group are larger, so they move first, right above their old group.
        for times, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            starts = moves[times, old]
            if len(starts) == sizes[old]:
                continue
            new = len(members)
            members.append(starts)
            sizes.append(len(starts))
            sizes[old] -= len(starts)
            for start in starts:
                group[start] = new
            upper = above[old]
            below.append(old)
            above.append(upper)
            above[old] = new
            below[upper] = new
        g = below[g]
    return group, smaller, descending[::-1]
