"""BK-trees of 64-bit codes, held as arrays and searched for many codes at once.

A tree's children are keyed by their Hamming distance to the parent. By the triangle
inequality, a search with radius r around a code at distance d from a node only needs
the children keyed d - r to d + r.
"""

from __future__ import annotations

import numpy as np

FRONTIER = 1 << 20


class HammingForest:
    """One tree for each group of codes. Groups come sorted, codes differ within a group."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray, radius: int):
        self.codes, self.radius, n = codes, radius, len(codes)
        first = np.r_[True, groups[1:] != groups[:-1]] if n else np.zeros(0, bool)
        self.root = np.maximum.accumulate(np.where(first, np.arange(n), 0))
        self.label = np.arange(n)
        edge = np.full(n, -1, np.int64)
        down, node = np.flatnonzero(~first), self.root[~first]
        while len(down):
            away = self.distance(down, node)
            self._link(down[away <= radius], node[away <= radius])
            key = node * 128 + away
            _, new, of = np.unique(key, return_index=True, return_inverse=True)
            edge[down[new]] = key[new]
            node = down[new][of]
            rest = node != down
            down, node = down[rest], node[rest]
        self.children = np.argsort(edge, kind="stable")
        self.keys = edge[self.children]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.codes[a] ^ self.codes[b]).astype(np.int64)

    def _link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give linked codes the smallest position among all that they are linked to."""
        while True:
            a, b = self.label[a], self.label[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.label, np.maximum(a, b), np.minimum(a, b))
            while ((up := self.label[self.label]) != self.label).any():
                self.label = up

    def components(self) -> np.ndarray:
        """The label of each code: equal for codes that links within the radius connect.

        Building has already linked codes to their ancestors. The largest component so far
        of each tree needs no search of its own: what links to it finds it from the other side.
        """
        n = len(self.codes)
        if n == 0:
            return self.label
        size = np.bincount(self.label, minlength=n)[self.label]
        order = np.lexsort((self.label, -size, self.root))
        main = order[np.r_[True, self.root[order][1:] != self.root[order][:-1]]]
        of_tree = np.zeros(n, np.int64)
        of_tree[self.root[main]] = self.label[main]
        query = np.flatnonzero(self.label != of_tree[self.root])
        frontiers = [(query, self.root[query])]
        while frontiers:
            query, node = frontiers.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                frontiers += [(query[half:], node[half:]), (query[:half], node[:half])]
                continue
            away = self.distance(query, node)
            near = away <= self.radius
            self._link(query[near], node[near])
            low = np.searchsorted(self.keys, node * 128 + np.maximum(away - self.radius, 0))
            high = np.searchsorted(self.keys, node * 128 + away + self.radius, "right")
            count = high - low
            if count.sum():
                start = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count)
                frontiers.append((np.repeat(query, count), self.children[start + np.arange(count.sum())]))
        return self.label
