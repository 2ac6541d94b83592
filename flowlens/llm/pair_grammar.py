"""Re-Pair compression of token ids: frequent neighbours become one symbol, again and again.

Each round replaces the most frequent pairs, as far as their places don't overlap, and
the next round may pair the new symbols. A rule's expansion length is stored with it, so
any stretch of the ids can be decoded without the ones before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A pair becomes a rule when it is replaced at so many places at least; each rule is stored in 12 bytes.
LEAST_USES = 8
#: Rounds end when one shortens the text by less than this share.
LEAST_GAIN = 0.01
_COUNTER_BITS = 18
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Grammar:
    """``symbols`` below ``first_rule`` are ids, others number the pairs in ``rules``; ``lengths`` are the ids each rule stands for."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def _places(keys: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Places of pairs that are more frequent than the pairs they overlap; ``breaks`` marks pairs that must stay."""
    buckets = ((keys * _SPREAD) >> np.uint64(64 - _COUNTER_BITS)).astype(np.int32)
    counts = np.bincount(buckets, minlength=1 << _COUNTER_BITS).astype(np.int32)[buckets]
    counts[breaks] = 0
    around = np.concatenate([np.zeros(1, np.int32), counts, np.zeros(1, np.int32)])
    return np.flatnonzero((counts >= LEAST_USES) & (counts > around[:-2]) & (counts >= around[2:]))


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[Grammar, np.ndarray]:
    """The grammar of ids that are all below ``first_rule``, and where texts end in its symbols.

    ``ends`` are the ends of the texts in ``ids``, ascending and each at least 1; no symbol spans two texts.
    """
    symbols, last = ids.astype(np.uint32), np.asarray(ends, np.int64) - 1
    rules, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    while len(symbols) > 1:
        keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        at = _places(keys, last[last < len(keys)])
        different, which, uses = np.unique(keys[at], return_inverse=True, return_counts=True)
        chosen = uses >= LEAST_USES
        at, which = at[chosen[which]], which[chosen[which]]
        if len(at) < LEAST_GAIN * len(symbols):
            break
        number = (np.cumsum(chosen) - 1 + first_rule + len(rules)).astype(np.uint32)
        pairs = np.stack([different[chosen] >> np.uint64(32), different[chosen] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        symbols[at] = number[which]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        last = np.cumsum(stays)[last] - 1
        symbols = symbols[stays]
        lengths = np.append(lengths, _lengths(pairs, lengths, first_rule).sum(1, dtype=np.uint32))
        rules = np.concatenate([rules, pairs])
    return Grammar(first_rule, rules, lengths, symbols), last + 1


def _lengths(symbols: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    return np.append(np.uint32(1), lengths)[np.maximum(symbols.astype(np.int64) - first_rule + 1, 0)]


def expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for; every pass splits all pairs into their halves."""
    while len(at := np.flatnonzero(symbols >= grammar.first_rule)):
        pairs = grammar.rules[symbols[at] - grammar.first_rule]
        symbols = np.repeat(symbols, 1 + (symbols >= grammar.first_rule))
        at = at + np.arange(len(at))
        symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def decode(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``; only the symbols that hold them are expanded."""
    ends = _lengths(grammar.symbols, grammar.lengths, grammar.first_rule).cumsum(dtype=np.int64)
    stop = min(stop if stop is not None else 1 << 62, int(ends[-1]) if len(ends) else 0)
    first, past = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop) + 1
    skipped = start - (int(ends[first - 1]) if first else 0)
    return expand(grammar, grammar.symbols[first:past])[skipped:skipped + max(0, stop - start)]
