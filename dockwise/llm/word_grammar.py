"""A run-length grammar of a word sequence by recompression, for asking how far two places agree.

Two steps alternate until one symbol is left: every block of equal neighbours
becomes one symbol, then pairs of a left and a right symbol do, where a hash
deals the symbols to the two sides.  Equal stretches are therefore cut alike
but for their edges, so two places are compared by climbing the levels while
they agree and stepping down where they part: one step for each level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class _Level:
    """Symbols of one level, and the groups of them that are the next level's symbols."""

    symbols: np.ndarray
    group: np.ndarray  # the next level's symbol that holds each symbol
    first: np.ndarray  # the first symbol of each group, and the end
    blocks: bool


def _sides(symbols: np.ndarray, level: int) -> np.ndarray:
    """True for the symbols that open pairs on this level."""
    mixed = (symbols.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63)).astype(bool)


class WordGrammar:
    """Grammar of ``symbols``, numbers from 0 to their count; the last one must occur once."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[_Level] = []
        while len(symbols) > 1:
            equal = symbols[1:] == symbols[:-1]
            if equal.any():
                symbols = self._raise(symbols, np.flatnonzero(np.append(True, ~equal)), True)
                continue
            opens = _sides(symbols, len(self.levels))
            joined, turned = opens[:-1] & ~opens[1:], ~opens[:-1] & opens[1:]
            if turned.sum() > joined.sum():
                joined = turned
            symbols = self._raise(symbols, np.flatnonzero(~np.append(False, joined)), False)

    def _raise(self, symbols: np.ndarray, starts: np.ndarray, blocks: bool) -> np.ndarray:
        """Add a level whose groups begin at ``starts``; returns the groups' own symbols."""
        first = np.append(starts, len(symbols))
        size = np.diff(first)
        self.levels.append(_Level(symbols, np.repeat(np.arange(len(starts)), size), first, blocks))
        # A block is named by its symbol and length, a pair by both symbols (and 0 for none).
        other = size if blocks else np.where(size == 2, symbols[first[1:] - 1] + 1, 0)
        return np.unique(symbols[starts] * (int(other.max()) + 1) + other, return_inverse=True)[1]

    def common_words(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from each place of ``a`` on equal those from the place of ``b`` on; the two differ."""
        x, y = a.copy(), b.copy()
        parted = np.full(len(a), len(self.levels))  # the level on which two places part
        going = np.arange(len(a))
        for number, level in enumerate(self.levels):
            at, to = x[going], y[going]
            group, other = level.group[at], level.group[to]
            inside = (level.first[group] != at) | (level.first[other] != to)
            left, right = level.first[group + 1] - at, level.first[other + 1] - to
            same = level.symbols[at] == level.symbols[to]
            step = np.where(inside & same, np.minimum(left, right), 0)
            x[going], y[going] = at + step, to + step
            ends = inside & ~(same & (left == right))
            parted[going[ends]] = number
            going = going[~ends]
            x[going], y[going] = level.group[np.minimum(x[going], len(level.group) - 1)], level.group[np.minimum(y[going], len(level.group) - 1)]
        for number in range(len(self.levels) - 1, -1, -1):
            level = self.levels[number]
            down = np.flatnonzero(parted > number)
            group, other = x[down], y[down]
            at, to = level.first[group], level.first[other]
            step = np.minimum(level.first[group + 1] - at, level.first[other + 1] - to) if level.blocks else 1
            step = np.where(level.symbols[at] == level.symbols[to], step, 0)
            x[down], y[down] = at + step, to + step
        return x - a
