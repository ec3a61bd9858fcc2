"""Suffix arrays of byte strings, and the common prefixes of neighbours in them."""

from __future__ import annotations

import numpy as np


def first_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number; zeros follow the end."""
    padded = np.zeros(len(text) + 8, np.uint8)
    padded[:len(text)] = text
    return np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in their order.

    Larsson and Sadakane's refinement: suffixes with equal beginnings form a group. Each pass
    doubles the length that counts, by the groups of the suffixes that start where it ends,
    and leaves alone the suffixes that already have a group of their own.
    """
    n = len(text)
    key = first_bytes(text)
    order = np.argsort(key)
    group = np.full(n + 1, -1, np.int64)
    unsorted, known = np.arange(n), 8
    key = key[order]
    while True:
        starts = np.append(0, np.flatnonzero(key[1:] != key[:-1]) + 1)
        sizes = np.diff(np.append(starts, len(key)))
        group[order[unsorted]] = np.repeat(unsorted[starts], sizes)
        unsorted = unsorted[np.repeat(sizes > 1, sizes)]
        if not len(unsorted):
            return order
        suffix = order[unsorted]
        key = group[suffix] * (n + 1) + group[np.minimum(suffix + known, n)] + 1
        by_key = np.argsort(key)
        order[unsorted], key = suffix[by_key], key[by_key]
        known *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, at most ``most``.

    Kasai's method: a suffix shares at most one byte less than the suffix one position before
    it. All pieces of the text, which begin at ``starts``, are walked through side by side.
    """
    n = len(text)
    padded = np.zeros(n + most + 1, np.uint8)
    padded[:n] = text
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    shared = np.zeros(n, np.int64)
    at, ends = starts.copy(), np.append(starts[1:], n)
    length = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        length = np.where(other < 0, 0, np.maximum(length - 1, 0))
        growing = np.flatnonzero((other >= 0) & (length < most))
        while len(growing):
            reach = length[growing]
            growing = growing[padded[at[growing] + reach] == padded[other[growing] + reach]]
            length[growing] += 1
            growing = growing[length[growing] < most]
        shared[at] = length
        at = at + 1
        inside = at < ends
        if not inside.all():
            at, ends, length = at[inside], ends[inside], length[inside]
    return shared[order]
