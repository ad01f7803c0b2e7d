"""Rising whole numbers in little memory (Elias-Fano coding), with access by place and search for the next larger one.

The low bits of every number are stored as they are.  The high bits are
counted off in a bit string: a one for each number, a zero whenever the high
part grows by one.  All functions take and give arrays.
"""

from __future__ import annotations

import numpy as np

_WORD = 64


def _bit_of_rank(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Position of the set bit of each word that has ``rank`` set bits below it."""
    place, rank = np.zeros(len(words), np.uint8), rank.astype(np.uint8)
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(words & np.uint64((1 << width) - 1))
        up = rank >= below
        rank -= below * up
        place += up * np.uint8(width)
        words = np.where(up, words >> np.uint64(width), words)
    return place.astype(np.int64)


class RisingNumbers:
    """``values`` never fall and are not negative."""

    def __init__(self, values: np.ndarray):
        self.count = len(values)
        most = int(values[-1]) if len(values) else 0
        # Whole bytes for the low part, at least as many as the average gap needs.
        gap = (most // max(1, self.count)).bit_length()
        self.low_bits = next(bits for bits in (8, 16, 32) if bits >= gap or bits == 32)
        self.low = (values & ((1 << self.low_bits) - 1)).astype(f"u{self.low_bits // 8}")
        high = values >> self.low_bits
        ones = np.zeros(-(-(self.count + (most >> self.low_bits) + 2) // _WORD) * _WORD, bool)
        ones[high + np.arange(self.count)] = True
        self.bits = np.packbits(ones, bitorder="little").view(np.uint64)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    def arrays(self) -> dict[str, np.ndarray]:
        return {"low": self.low, "bits": self.bits, "ones": self.ones}

    def __getitem__(self, place: np.ndarray) -> np.ndarray:
        """The numbers at ``place``."""
        word = np.searchsorted(self.ones, place, "right") - 1
        at = word * _WORD + _bit_of_rank(self.bits[word], place - self.ones[word])
        return (at - place) << self.low_bits | self.low[place].astype(np.int64)

    def _ended(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a high part of at most ``high``."""
        zeros = np.arange(len(self.ones)) * _WORD - self.ones
        word = np.searchsorted(zeros, high, "right") - 1
        inside = np.minimum(word, len(self.bits) - 1)
        at = inside * _WORD + _bit_of_rank(~self.bits[inside], high - zeros[inside])
        return np.where(word < len(self.bits), at - high, self.count)

    def _next(self, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first number that is ``least`` or more, and whether it is ``least``."""
        high, low = least >> self.low_bits, (least & ((1 << self.low_bits) - 1)).astype(self.low.dtype)
        first = np.where(high > 0, self._ended(np.maximum(high - 1, 0)), 0)
        last = self._ended(high)
        end, going = last.copy(), np.flatnonzero(first < last)
        while len(going):  # numbers of one high part rise by their low part
            middle = (first[going] + end[going]) >> 1
            below = self.low[middle] < low[going]
            first[going[below]], end[going[~below]] = middle[below] + 1, middle[~below]
            going = going[first[going] < end[going]]
        met = first < last
        met[met] = self.low[first[met]] == low[met]
        return first, met

    def next_from(self, least: np.ndarray) -> np.ndarray:
        """The place of the first number that is ``least`` or more; the count if there is none."""
        return self._next(least)[0]

    def find(self, number: np.ndarray) -> np.ndarray:
        """The first place of each ``number``, or -1."""
        place, met = self._next(number)
        return np.where(met, place, -1)
