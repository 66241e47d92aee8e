"""Word tables: every word of a block of texts as numpy arrays, without a Python loop over words.

Texts are joined into one byte buffer. Runs of word bytes become words, and each
word gets a 64-bit hash taken from a running polynomial sum over the buffer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes of text turned into one table; a longer text forms a table of its own.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 4096), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= BLOCK_BYTES + 4096:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_classes(word: bytes) -> np.ndarray:
    """A table that is True for the bytes that belong to words."""
    table = np.zeros(256, bool)
    table[list(word)] = True
    return table


#: Words are runs of anything but ASCII white space.
NOT_SPACE = byte_classes(bytes(b for b in range(256) if b not in b" \t\n\r\x0b\x0c"))
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_classes(bytes(b for b in range(256) if b > 127 or chr(b).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class WordTable:
    """Words of several texts in order; ``first`` delimits each text's words."""

    buffer: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def word_table(texts: Sequence[bytes], word: np.ndarray = NOT_SPACE) -> WordTable:
    """Words of the texts, hashed with A-Z read as a-z."""
    joined = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    inside = word[joined]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    lower = _LOWER[joined]
    terms = (lower.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(joined))[: len(joined)]
    sums = np.cumsum(terms, dtype=np.uint64)
    hashes = mix((sums[end - 1] - sums[start - 1]) * _power_table(_INVERSE, len(joined))[start])
    offsets = np.cumsum([1] + [len(t) + 1 for t in texts])
    return WordTable(joined, start, end, hashes, np.searchsorted(start, offsets))


def blocks(texts: Sequence[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, up to ``limit`` bytes together, with the first one's index; null is empty."""
    group: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if group and size + len(data) > limit:
            yield first, group
            group, first, size = [], i, 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield first, group


def shingles(table: WordTable, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words, and where each text's runs begin.

    A text of fewer than k words has its whole sequence as one shingle; a text
    without words has none.
    """
    n = table.counts()
    runs = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(table.first[:-1] - first[:-1], runs)
    size = np.repeat(np.minimum(n, k), runs)
    out = size.astype(np.uint64)
    last = len(table.hash) - 1
    for j in range(k):
        step = mix(out + table.hash[np.minimum(at + j, last)]) if last >= 0 else out
        out = np.where(j < size, step, out)
    return out, first


def running_sums(table: WordTable) -> np.ndarray:
    """Sums over the table's words, from which ``run_hashes`` takes runs of any length."""
    powers = _power_table(_BASE, len(table.hash))[: len(table.hash)]
    return np.append(np.uint64(0), np.cumsum(table.hash * powers, dtype=np.uint64))


def run_hashes(sums: np.ndarray, at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Hashes of the runs of ``size`` words that start at the given words."""
    return mix((sums[at + size] - sums[at]) * _power_table(_INVERSE, len(sums))[at])
