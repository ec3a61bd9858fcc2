"""Words of Arrow text columns, split and hashed as whole byte arrays.

Texts are handled in slices of whole rows of about ``SLICE_BYTES``, so memory in a
Python worker depends on the longest text, not on the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# One random odd 64-bit value per byte value and per place in an n-gram.
_BYTES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(2).integers(1 << 63, size=512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of some rows: ``hashes[first[i]:first[i + 1]]`` are those of row ``i``."""

    row: int
    first: np.ndarray
    hashes: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` up to ``n``."""
    if len(_powers.get(base, ())) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, offsets, bytes)`` for slices of whole rows; a null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(n, max(end, row + 1))
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def hashed_words(column: pa.Array, separators: bytes = WHITE_SPACE) -> Iterator[Words]:
    """Hash every word of every row; words end at ``separators`` and row ends."""
    is_gap = np.zeros(256, bool)
    is_gap[np.frombuffer(separators, np.uint8)] = True
    for row, offsets, data in byte_slices(column):
        gap = is_gap[data]
        begins, ends = ~gap, ~gap
        begins[1:] &= gap[:-1]
        ends[:-1] &= gap[1:]
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        begins[filled] = ~gap[filled]
        last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
        ends[last] = ~gap[last]
        start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers(_BASE, len(data))[:len(data)], out=total[1:])
        hashes = mix((total[stop] - total[start]) * powers(_INVERSE, len(data))[start])
        yield Words(row, np.searchsorted(start, offsets), hashes)


def ngrams(hashes: np.ndarray, places: list[int] | range) -> np.ndarray:
    """Hash the words at ``places`` after every position; only whole spans are returned."""
    n = len(hashes) - max(places)
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in places:
        total += hashes[j:j + n] * _PLACES[j]
    return mix(total)
