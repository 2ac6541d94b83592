"""Signature trees over sets of hashes, and the dual traversal that joins two of them.

A node holds the OR of its sets' bitmaps and the range of their sizes. A pair of
nodes is left out when not even the largest overlap that these allow is enough.
"""

from __future__ import annotations

import numpy as np

BITS = 2048
FAN_OUT = 8


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``percent``."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(small) < percent * len(large):
        return False
    places = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int(np.count_nonzero(large[places] == small))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


class SignatureTree:
    """Levels of nodes over sets in the given order; level 0 has one node for each set."""

    def __init__(self, sets: list[np.ndarray]):
        bitmaps = np.zeros((len(sets), BITS), dtype=bool)
        for row, hashes in zip(bitmaps, sets):
            row[(hashes >> np.uint64(20)) % np.uint64(BITS)] = True
        sizes = np.array([len(s) for s in sets])
        bits = np.packbits(bitmaps, axis=1).view(np.uint64)
        # Sets may hold several hashes for one bit: how many more, at most.
        self.levels = [(bits, sizes, sizes, sizes - bitmaps.sum(1))]
        while len(self.levels[-1][0]) > 1:
            bits, least, most, extra = self.levels[-1]
            cuts = np.arange(0, len(bits), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, cuts), np.minimum.reduceat(least, cuts),
                                np.maximum.reduceat(most, cuts), np.maximum.reduceat(extra, cuts)))

    def may_link(self, level: int, a: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Which of the other nodes of a level can hold a set linked with one under node a."""
        bits, least, most, extra = self.levels[level]
        overlap = np.bitwise_count(bits[others] & bits[a]).sum(1) + np.minimum(extra[others], extra[a])
        overlap = np.minimum(overlap, np.minimum(most[others], most[a]))
        # A similarity of p % needs an overlap of p / (100 + p) of both sizes together.
        return (100 + percent) * overlap >= percent * (least[others] + least[a])


def join_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set it is connected with through links (itself if none).

    Traverses the tree against itself. Sets known to be connected aren't compared again.
    """
    tree, parent = SignatureTree(sets), list(range(len(sets)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def one_group(level: int, node: int) -> int:
        """The group of all sets under a node, or -1 if there are several."""
        span = FAN_OUT ** level
        groups = {find(x) for x in range(node * span, min(len(sets), (node + 1) * span))}
        return groups.pop() if len(groups) == 1 else -1

    top = len(tree.levels) - 1
    # Pairs within one node come first: what they connect saves comparisons between nodes.
    waiting = [(top, 0, 0)] if sets else []
    while waiting:
        level, a, b = waiting.pop()
        if level == 0:
            roots = find(a), find(b)
            if roots[0] != roots[1] and linked(sets[a], sets[b], percent):
                parent[max(roots)] = min(roots)
            continue
        if a != b and (group := one_group(level, a)) >= 0 and group == one_group(level, b):
            continue
        count = len(tree.levels[level - 1][0])
        under = lambda node: np.arange(node * FAN_OUT, min(count, (node + 1) * FAN_OUT))
        inner, outer = [], []
        for child in under(a):
            others = under(b)
            others = others[others > child] if a == b else others
            if len(others):
                outer += [(level - 1, int(child), int(o)) for o in others[tree.may_link(level - 1, child, others, percent)]]
            if a == b and level > 1:
                inner.append((level - 1, int(child), int(child)))
        waiting += outer[::-1] + inner
    return np.array([find(x) for x in range(len(sets))], dtype=np.int64)
