"""An FM-index over word sequences, searched for many patterns at once.

The Burrows-Wheeler transform is held as a wavelet tree in levels (a wavelet matrix):
one packed bit vector per bit of the word codes, with a running count per 64 bits. One
step of a backward search costs two rank queries per level. All patterns of a call take
their steps together, as array operations.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits with constant-time rank."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Set bits before each position of ``i``."""
        block = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in the order of their first ``depth`` codes."""
    rank, step = text.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while step < depth:
        follower = np.zeros_like(rank)
        follower[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + follower
        order = np.argsort(key)
        changes = np.diff(key[order], prepend=key[order[0]]) != 0
        rank[order] = np.cumsum(changes)
        if rank[order[-1]] == len(text) - 1:
            break
        step *= 2
    return order


class FMIndex:
    """Index of ``text``, codes from 1 up with a 0 after every passage.

    ``depth`` bounds the length of the patterns that can be searched.
    """

    def __init__(self, text: np.ndarray, depth: int):
        transform = text[sorted_suffixes(text, depth) - 1]
        self.size = len(text)
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (transform >> bit) & 1
            self.levels.append((bit, BitVector(ones), len(ones) - int(ones.sum())))
            transform = np.concatenate([transform[ones == 0], transform[ones == 1]])
        codes = np.arange(int(text.max()) + 1)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(text))[:-1]])
        self.shift = smaller - self._descend(codes, np.zeros_like(codes))

    def _descend(self, codes: np.ndarray, i: np.ndarray) -> np.ndarray:
        for bit, vector, zeros in self.levels:
            ones = vector.rank(i)
            i = np.where((codes >> bit) & 1, zeros + ones, i - ones)
        return i

    def extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Put one code before each pattern whose suffixes are ``[low, high)``."""
        both = self._descend(np.concatenate([codes, codes]), np.concatenate([low, high]))
        shift = self.shift[codes]
        return both[:len(codes)] + shift, both[len(codes):] + shift


def repeated_windows(index: FMIndex, text: np.ndarray, start: np.ndarray, length: np.ndarray,
                     needed: np.ndarray, window: int) -> np.ndarray:
    """Which windows of ``window`` codes of some passages of ``text`` occur often enough.

    Passage ``i`` is ``text[start[i]:start[i] + length[i]]`` and holds at most 63 windows.
    Bit ``j`` of the result is set when its window at ``j`` occurs ``needed[i]`` times or
    more in the index. A passage is matched from its right end leftwards until the match
    gets too rare; the longest match settles every window inside it, and the next match
    starts at the end of the first window that is still open.
    """
    found = np.zeros(len(start), np.uint64)
    alive = np.flatnonzero(length >= window)
    end = length[alive].astype(np.int64)
    at = end.copy()
    low, high = np.zeros(len(alive), np.int64), np.full(len(alive), index.size)
    while len(alive):
        stuck = at == 0
        step = np.flatnonzero(~stuck)
        new_low, new_high = index.extend(text[start[alive[step]] + at[step] - 1], low[step], high[step])
        fits = new_high - new_low >= needed[alive[step]]
        go = step[fits]
        low[go], high[go] = new_low[fits], new_high[fits]
        at[go] -= 1
        stuck[step[~fits]] = True

        done = np.flatnonzero(stuck)
        count = np.maximum(end[done] - window - at[done] + 1, 0).astype(np.uint64)
        found[alive[done]] |= ((np.uint64(1) << count) - np.uint64(1)) << at[done].astype(np.uint64) \
            % np.uint64(64)
        end[done] = np.minimum(end[done] - 1, at[done] - 1 + window)
        at[done], low[done], high[done] = end[done], 0, index.size
        keep = end >= window
        if not keep.all():
            alive, end, at, low, high = (x[keep] for x in (alive, end, at, low, high))
    return found
