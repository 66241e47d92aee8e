"""A wavelet matrix: counts of any class before any place of a long sequence, in a few bits per place."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class WaveletMatrix:
    """Classes 0 to 2^bits - 1 of a sequence, as one row of bits per binary digit.

    Each row holds its digit of all places, ordered by the digits before it,
    zeros first. Running counts per 64 places make a rank one look-up per row.
    """

    def __init__(self, classes: np.ndarray, bits: int):
        self.bits, self.size = bits, len(classes)
        self.rows: list[tuple[np.ndarray, np.ndarray, int]] = []
        order = np.asarray(classes, np.uint8)
        for digit in range(bits - 1, -1, -1):
            ones = (order >> digit & 1).astype(bool)
            packed = np.zeros(self.size // 64 + 1, "<u8")
            flat = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[: len(flat)] = flat
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.rows.append((packed, before, self.size - int(before[-1])))
            if digit:
                order = np.concatenate([order[~ones], order[ones]])

    def _ones(self, row: int, at: np.ndarray) -> np.ndarray:
        packed, before, _ = self.rows[row]
        inside = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(packed[at >> 6] & inside)

    def rank(self, kind: int, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` places have the class ``kind``."""
        low, high = np.zeros_like(at), at
        for row in range(self.bits):
            if kind >> (self.bits - 1 - row) & 1:
                zeros = self.rows[row][2]
                low, high = zeros + self._ones(row, low), zeros + self._ones(row, high)
            else:
                low, high = low - self._ones(row, low), high - self._ones(row, high)
        return high - low

    def count(self, kinds: Sequence[int], at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` places have one of the classes."""
        return sum(self.rank(kind, at) for kind in kinds)

    def locate(self, kinds: Sequence[int], number: np.ndarray) -> np.ndarray:
        """The place of the given occurrence (from 0) of the classes taken together, by bisection on their counts.

        It is the sequence's end for occurrences beyond the last.
        """
        low, high = np.zeros_like(number), np.full_like(number, self.size)
        while np.any(low < high):
            middle = (low + high) >> 1
            enough = self.count(kinds, np.minimum(middle + 1, self.size)) > number
            open_ = low < high
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle + 1, low)
        return low
