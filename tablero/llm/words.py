"""Words of whole texts as NumPy arrays, for the tasks that work on word sequences.

A word is a maximal run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Texts are hashed in parts of this many bytes, since each byte takes about 60 more meanwhile.
_PART_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts in order: the text each belongs to and a 64-bit hash."""

    text_no: np.ndarray
    hashes: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20, max_rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if (total and total + size > max_bytes) or i - start == max_rows:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)


def hashed_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of ``texts``; null texts have none. ``lower`` folds A-Z only."""
    half = len(texts) // 2
    if half and (pc.sum(pc.binary_length(texts)).as_py() or 0) > _PART_BYTES:
        first, second = hashed_words(texts[:half], lower), hashed_words(texts[half:], lower)
        return Words(np.concatenate((first.text_no, second.text_no + half)), np.concatenate((first.hashes, second.hashes)))
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    none = Words(np.zeros(0, np.int64), np.zeros(0, np.uint64))
    if not len(texts) or texts.buffers()[2] is None:
        return none
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(data):
        return none
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ~_SPACE[data]
    before = np.concatenate(([False], inside[:-1]))
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return none
    first = starts[0]
    place = np.arange(first, len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE, np.uint64))
    values = np.where(inside[first:], (data[first:].astype(np.uint64) + np.uint64(1)) * powers[place],
                      np.uint64(0))
    hashes = mix(np.add.reduceat(values, starts - first))
    return Words(np.searchsorted(bounds, starts, side="right") - 1, hashes)
