"""A compact two-level n-gram trie for language-model probabilities.

Words and, under each word, the contexts seen before it are sorted sequences in Elias-Fano
code; so are the pointers between the levels. All are searched in that code, without decoding
them. Probabilities are 16-bit steps on a log scale.
"""

from __future__ import annotations

import math
import tempfile
from typing import BinaryIO

import numpy as np

_STEPS = (1 << 16) - 1


def write_monotone(out: BinaryIO, values: np.ndarray) -> None:
    """Write a sorted sequence of unsigned 64-bit values in Elias-Fano code."""
    n = len(values)
    top = int(values[-1]) if n else 0
    low_bits = min(56, max(0, math.floor(math.log2(max(top, 1) / max(n, 1))))) if top > n else 0
    length = (top >> low_bits) + n + 1
    np.array([n, low_bits, length], np.uint64).tofile(out)
    high = np.zeros(-(-length // 64) * 64, bool)
    high[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = True
    np.packbits(high, bitorder="little").tofile(out)
    shifts = np.arange(low_bits, dtype=np.uint64)
    for at in range(0, n, 1 << 16):  # a multiple of eight values ends on a whole byte
        np.packbits((values[at:at + (1 << 16), None] >> shifts & np.uint64(1)).astype(bool), bitorder="little").tofile(out)
    size = (n * low_bits + 7) // 8
    np.zeros(_low_size(n, low_bits) - size, np.uint8).tofile(out)


def _low_size(n: int, low_bits: int) -> int:
    """Bytes of the low bits, with room to read eight bytes from where the last value begins."""
    return (n * low_bits + 7) // 64 * 8 + 16


class Monotone:
    """A sequence in Elias-Fano code at ``at`` in the bytes ``data``; it ends at ``end``."""

    def __init__(self, data: np.ndarray, at: int) -> None:
        self.n, self.low_bits, length = (int(x) for x in data[at:at + 24].view(np.uint64))
        self.most = length - self.n - 1
        at += 24
        size = -(-length // 64) * 8
        self.high = data[at:at + size].view(np.uint64)
        self.ones = np.concatenate(([0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)))
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones
        at += size
        size = _low_size(self.n, self.low_bits)
        # Eight bytes from every byte on.
        self.low = np.ndarray(size - 7, np.uint64, data[at:at + size], strides=(1,))
        self.end = at + size

    def _place(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Where the ``k``-th one or zero (from 0) is among the high bits."""
        before = self.ones if ones else self.zeros
        block = np.searchsorted(before, k, side="right") - 1
        bits = self.high[block] if ones else ~self.high[block]
        left, at = k - before[block], block * 64
        for width in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            later = left >= here
            left -= here * later
            at += width * later
            bits >>= later * np.uint64(width)
        return at

    def _low_part(self, i: np.ndarray) -> np.ndarray:
        bit = i * self.low_bits
        return self.low[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return (self._place(i, True) - i).astype(np.uint64) << np.uint64(self.low_bits) | self._low_part(i)

    def successor(self, values: np.ndarray, start: np.ndarray | int = 0, end: np.ndarray | int | None = None) -> np.ndarray:
        """Index of the first element from ``start`` on that isn't below the value, or ``end``."""
        end = self.n if end is None else end
        high = values >> np.uint64(self.low_bits)
        beyond, high = high > self.most, np.minimum(high, np.uint64(self.most)).astype(np.int64)
        last = self._place(high, False) - high
        first = np.where(high > 0, self._place(np.maximum(high - 1, 0), False) - high + 1, 0)
        first = np.clip(np.where(beyond, last, first), start, end)
        last = np.clip(last, start, end)
        low = values & np.uint64((1 << self.low_bits) - 1)
        open_ = np.flatnonzero(first < last)
        while len(open_):
            middle = (first[open_] + last[open_]) >> 1
            less = self._low_part(middle) < low[open_]
            first[open_[less]] = middle[less] + 1
            last[open_[~less]] = middle[~less]
            open_ = open_[first[open_] < last[open_]]
        return first


def read_monotone(data: np.ndarray, at: int) -> tuple[np.ndarray, int]:
    """Decode a sequence from the bytes ``data`` at ``at``; also returns where it ends."""
    values = Monotone(data, at)
    return values[np.arange(values.n)], values.end


def _write_steps(out: BinaryIO, logs: np.ndarray) -> None:
    least, most = (float(logs.min()), float(logs.max())) if len(logs) else (0.0, 0.0)
    width = (most - least) / _STEPS or 1.0
    np.array([least, width]).tofile(out)
    np.round((logs - least) / width).astype(np.uint16).tofile(out)
    np.zeros(-len(logs) % 4, np.uint16).tofile(out)


class _Steps:
    def __init__(self, data: np.ndarray, at: int, n: int) -> None:
        self.least, self.width = data[at:at + 16].view(np.float64)
        self.steps = data[at + 16:at + 16 + 2 * n].view(np.uint16)
        self.end = at + 16 + 2 * (n + -n % 4)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return self.steps[i] * self.width + self.least


class NgramTrie:
    """Log probabilities of words, and of words after contexts, in a memory-mapped file.

    ``words`` are sorted distinct hashes with ``word_logs``, ``contexts`` sorted distinct hashes
    too; ``pairs`` are sorted values of ``word number * len(contexts) + context number`` with
    ``pair_logs``.
    """

    def __init__(self, words: np.ndarray, word_logs: np.ndarray, contexts: np.ndarray, pairs: np.ndarray, pair_logs: np.ndarray) -> None:
        self.file = tempfile.TemporaryFile()  # has no name and goes with the process
        starts = np.searchsorted(pairs, np.arange(len(words) + 1) * len(contexts))
        write_monotone(self.file, words)
        _write_steps(self.file, word_logs)
        write_monotone(self.file, contexts)
        write_monotone(self.file, starts.astype(np.uint64))
        # With the word's number in front, contexts rise from one word's range to the next.
        write_monotone(self.file, pairs.astype(np.uint64))
        _write_steps(self.file, pair_logs)
        self.file.flush()

    def log_probabilities(self, words: np.ndarray, contexts: np.ndarray, backoff: float) -> np.ndarray:
        """Of each word after its context; unseen pairs fall back to the word plus ``backoff``.

        All words and contexts must be in the trie. A context is found by its successor in the
        word's range.
        """
        data = np.memmap(self.file, np.uint8, "r")
        known = Monotone(data, 0)
        word_logs = _Steps(data, known.end, known.n)
        before = Monotone(data, word_logs.end)
        starts = Monotone(data, before.end)
        pairs = Monotone(data, starts.end)
        pair_logs = _Steps(data, pairs.end, pairs.n)
        number = known.successor(words)
        start, end = (starts[number + i].astype(np.int64) for i in (0, 1))
        wanted = (number * before.n + before.successor(contexts)).astype(np.uint64)
        place = pairs.successor(wanted, start, end)
        found = place < end
        found[found] = pairs[place[found]] == wanted[found]
        result = word_logs[number] + backoff
        result[found] = pair_logs[place[found]]
        return result
