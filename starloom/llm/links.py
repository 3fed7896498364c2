"""Grouping of linked items inside one task."""

from __future__ import annotations

import numpy as np


class Forest:
    """Union-find over the numbers below ``size``, for whole arrays of links at once."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def find(self, items: np.ndarray) -> np.ndarray:
        root = self.parent[items]
        while True:
            above = self.parent[root]
            if np.array_equal(above, root):
                self.parent[items] = root
                return root
            root = above

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Links each pair; of two groups, the one with the smaller root takes the other."""
        while len(left):
            a, b = self.find(left), self.find(right)
            apart = a != b
            left, right = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            self.parent[right] = left  # of several links to one root one holds; the next pass sees to the others

    def roots(self) -> np.ndarray:
        return self.find(np.arange(len(self.parent)))
