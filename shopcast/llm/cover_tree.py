"""A cover tree for inner products of whole-number vectors.

Every vector gets one more component that lifts all of them to the same length. Distances
between lifted vectors then bound inner products: in a node with centre ``c`` and covering
radius ``r``, no vector's product with ``q`` differs from ``q . c`` by more than ``|q| * r``.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

# Different whole-number vectors are at least 1 apart; rounding of distances stays far below this.
SLACK = 1e-3


class Node(NamedTuple):
    """Centres, the covering radius below each, and its node; -1 for a single vector."""

    centres: np.ndarray
    radii: np.ndarray
    below: np.ndarray


class CoverTree:
    """Tree over the rows of ``vectors``; the covering radius at least halves at each level."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        squares = (self.vectors ** 2).sum(axis=1)
        self.lifted = np.column_stack([self.vectors, np.sqrt(squares.max() - squares)])
        self.length = squares.max()
        self.nodes: list[Node] = []
        everything = np.arange(len(vectors))
        self._grow(everything, float(self._distances(0, everything).max()))

    def _distances(self, centre: int, members: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (self.length - self.lifted[members] @ self.lifted[centre]), 0))

    def _grow(self, members: np.ndarray, radius: float) -> None:
        """Add the node of ``members`` and, level by level, all nodes below it."""
        self.nodes.append(None)
        waiting = [(0, members, radius)]
        while waiting:
            at, members, radius = waiting.pop()
            if radius < 1:
                self.nodes[at] = Node(members, np.zeros(len(members)), np.full(len(members), -1))
                continue
            centres, radii, below = [], [], []
            while len(members):
                away = self._distances(members[0], members)
                near = away <= radius / 2
                near[0] = True
                own, reach = members[near], float(away[near].max())
                centres.append(own[0])
                if len(own) == 1:
                    radii.append(0.0), below.append(-1)
                else:
                    radii.append(reach + SLACK), below.append(len(self.nodes))
                    waiting.append((len(self.nodes), own, reach))
                    self.nodes.append(None)
                members = members[~near]
            self.nodes[at] = Node(np.array(centres), np.array(radii), np.array(below))

    def best(self, query: np.ndarray, allowed: np.ndarray, ids: np.ndarray, low: np.ndarray,
             high: np.ndarray, k: int) -> list[np.ndarray]:
        """For each window ``[low, high]``, the ``k`` allowed rows with the largest product in it.

        Equal products go to the smaller id. Nodes are opened in the order of the largest
        product they may hold, and only if a window still has use for it.
        """
        query = query.astype(np.float64)
        length = float(np.sqrt(query @ query))
        found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in low]
        least = low.astype(np.float64)
        heap = [(-np.inf, 0, -np.inf)]
        while heap:
            most, at, fewest = heapq.heappop(heap)
            if not ((-most >= least) & (fewest <= high)).any():
                continue
            node = self.nodes[at]
            products = self.vectors[node.centres] @ query
            single = node.below < 0
            rows = node.centres[single]
            scores, rows = products[single][allowed[rows]], rows[allowed[rows]]
            for w in range(len(low)):
                fits = np.flatnonzero((scores >= least[w]) & (scores <= high[w]))
                if len(fits):
                    score, row = (np.concatenate(x) for x in zip(found[w], (scores[fits], rows[fits])))
                    order = np.lexsort((ids[row], -score))[:k]
                    found[w] = score[order], row[order]
                    if len(order) == k:
                        least[w] = max(least[w], score[order[-1]])
            for i in np.flatnonzero(~single):
                reach = length * node.radii[i]
                heapq.heappush(heap, (-(products[i] + reach), int(node.below[i]), products[i] - reach))
        return [row for _, row in found]
