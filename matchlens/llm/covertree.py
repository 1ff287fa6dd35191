"""A cover tree that finds the largest inner products within a window.

Each vector gets one more component that brings all of them to one length, so
that the distance of two vectors bounds how far their inner products with any
query can be apart.  Level by level the tree covers the vectors: a node stands
for all vectors within its radius, and its children cover them with half that
radius.  A search opens the node with the highest bound first, skips nodes
whose bounds miss every window, and works out what it reaches exactly.
"""

from __future__ import annotations

import heapq

import numpy as np

LEAF = 32  # vectors that no further level divides
CENTRES = 64  # centres that are tried at a time


class Node:
    """Vectors within ``radius`` of a centre: ``points`` of its own, and ``children`` with their centres and radii."""

    def __init__(self):
        self.points = np.array([], dtype=np.int64)
        self.children: list[Node] = []
        self.centres = self.radii = None


class CoverTree:
    """A tree over integer ``vectors``, one in each row."""

    def __init__(self, vectors: np.ndarray):
        largest = int(np.abs(vectors).max(initial=0))
        # Inner products of larger numbers would lose digits as floats.
        exact = np.float64 if largest ** 2 * vectors.shape[1] < 2 ** 53 else np.int64
        self.vectors = vectors.astype(exact)
        plain = vectors.astype(np.float64)
        square = np.einsum("ij,ij->i", plain, plain)
        self.length = float(np.sqrt(square.max(initial=0)))
        self.lifted = np.concatenate([plain, np.sqrt(np.maximum(self.length ** 2 - square, 0))[:, None]], axis=1)
        self.root = Node()
        if len(vectors):
            waiting = [(self.root, np.arange(len(vectors)), float(self._distances(np.arange(len(vectors)), np.array([0])).max()))]
            while waiting:
                waiting.extend(self._cover(*waiting.pop()))

    def _distances(self, members: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Distances of vectors from centres; all have the same length."""
        products = self.lifted[members] @ self.lifted[centres].T
        return np.sqrt(np.maximum(2 * self.length ** 2 - 2 * products, 0))

    def _cover(self, node: Node, members: np.ndarray, radius: float) -> list:
        """Cover a node's vectors by centres half as wide and more than that apart; returns what is left to divide."""
        if len(members) <= LEAF or radius <= 1e-6 * self.length:
            node.points = members
            return []
        reach, single, groups = radius / 2, [], []
        while len(members):
            tried = members[:CENTRES]
            between = self._distances(tried, tried)
            apart: list[int] = []
            for number in range(len(tried)):
                if not apart or between[number, apart].min() > reach:
                    apart.append(number)
            away = self._distances(members, tried[apart])
            nearest = away.argmin(axis=1)
            distance = away[np.arange(len(members)), nearest]
            covered = distance <= reach
            covered[apart] = True
            nearest[apart], distance[apart] = np.arange(len(apart)), 0
            order = np.flatnonzero(covered)[np.argsort(nearest[covered], kind="stable")]
            cuts = np.flatnonzero(np.diff(nearest[order])) + 1
            for part in np.split(order, cuts):
                if len(part) == 1:
                    single.append(members[part[0]])
                else:
                    groups.append((tried[apart[nearest[part[0]]]], members[part], float(distance[part].max())))
            members = members[~covered]
        node.points = np.array(single, dtype=np.int64)
        node.children = [Node() for _ in groups]
        node.centres = self.lifted[[centre for centre, _, _ in groups], :-1]
        node.radii = np.array([widest for _, _, widest in groups])
        return [(child, inside, widest) for child, (_, inside, widest) in zip(node.children, groups)]

    def search(self, query: np.ndarray, windows: list[tuple[float, float]], allowed: np.ndarray, ids: np.ndarray,
               count: int) -> list[list[tuple[int, int]]]:
        """For each window the ``count`` highest inner products inside it, as ``(score, id)``, ties by smaller id.

        ``allowed`` marks the vectors that may be found, and ``ids`` names them.
        """
        query = query.astype(self.vectors.dtype)
        plain = query.astype(np.float64)
        size = float(np.sqrt(plain @ plain))
        slack = 1e-6 * size * self.length + 1e-6  # for rounding in distances
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        floor = np.array([low for low, _ in windows], dtype=np.float64)
        ceiling = np.array([high for _, high in windows], dtype=np.float64)
        opened, order = [(-np.inf, 0, -np.inf, self.root)], 1
        while opened:
            bound, _, low, node = heapq.heappop(opened)
            if not np.any((-bound >= floor) & (low <= ceiling)):
                continue
            points = node.points[allowed[node.points]]
            if len(points):
                scores = self.vectors[points] @ query
                for number, (_, high) in enumerate(windows):
                    inside = np.flatnonzero((scores >= floor[number]) & (scores <= high))
                    if len(inside) > count:
                        least = np.partition(scores[inside], len(inside) - count)[len(inside) - count]
                        inside = inside[scores[inside] >= least]
                        inside = inside[np.lexsort((ids[points[inside]], -scores[inside]))[:count]]
                    if len(inside):
                        new = [(int(scores[at]), int(ids[points[at]])) for at in inside]
                        found[number] = sorted(found[number] + new, key=lambda pair: (-pair[0], pair[1]))[:count]
                        if len(found[number]) == count:
                            floor[number] = max(floor[number], found[number][-1][0])
            if node.children:
                middle = node.centres @ plain
                highs, lows = middle + size * node.radii + slack, middle - size * node.radii - slack
                useful = np.any((highs[:, None] >= floor) & (lows[:, None] <= ceiling), axis=1)
                for at in np.flatnonzero(useful):
                    heapq.heappush(opened, (-highs[at], order, lows[at], node.children[at]))
                    order += 1
        return found
