"""Exact nearest-neighbour search among whole-number points, for many vectors at a time."""

from __future__ import annotations

import numpy as np

_FAR = np.iinfo(np.int64).max
#: Differences below this have sums of up to 64 squares that fit 64 bits.
_SAFE = 1 << 28
#: Distances are computed for at most this many (vector, tree node) pairs at a time.
_PART_CELLS = 1 << 21


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances; those beyond 64 bits count as the largest 64-bit number."""
    apart = vectors - point
    if len(apart) and np.abs(apart).max(initial=0) >= _SAFE // max(1, apart.shape[1] // 64):
        exact = (apart.astype(object) ** 2).sum(axis=1)
        return np.array([min(int(d), _FAR) for d in exact], np.int64)
    return np.einsum("ij,ij->i", apart, apart)


class VantageTree:
    """Points split by their distance to a vantage point, again and again.

    Every inner node holds one point and two groups of points, each with its least and largest
    distance to that point; a leaf holds up to ``leaf_size`` points.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 2) -> None:
        self.points = np.asarray(points, np.int64)
        self.nodes: list[tuple[list[int], list[tuple[int, float, float]]]] = []
        self._add(np.arange(len(self.points)), leaf_size)

    def _add(self, members: np.ndarray, leaf_size: int) -> int:
        number = len(self.nodes)
        if len(members) <= leaf_size:
            self.nodes.append((members.tolist(), []))
            return number
        self.nodes.append(([int(members[0])], []))
        rest = members[1:]
        away = np.sqrt(squared_distances(self.points[rest], self.points[members[0]]))
        order = np.argsort(away, kind="stable")
        for group in np.array_split(order, 2):
            child = self._add(np.sort(rest[group]), leaf_size) if len(group) else None
            if child is not None:
                self.nodes[number][1].append((child, float(away[group].min()), float(away[group].max())))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the number of its nearest point (of equally near ones the smallest) and the squared distance.

        Each vector visits the node with the least possible distance first, and stops when no
        open node can hold a point as near as the best one found.
        """
        rows = max(1, _PART_CELLS // len(self.nodes))
        parts = [self._nearest(vectors[i:i + rows]) for i in range(0, len(vectors), rows)]
        return np.concatenate([p[0] for p in parts] or [np.zeros(0, np.int64)]), np.concatenate([p[1] for p in parts] or [np.zeros(0, np.int64)])

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, distance = np.full(len(vectors), len(self.points)), np.full(len(vectors), _FAR)
        at_least = np.full((len(vectors), len(self.nodes)), np.inf)
        at_least[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            node = at_least[searching].argmin(axis=1)
            # A node as far as the best point may still hold an equally near one with a smaller number.
            open_ = at_least[searching, node] <= np.sqrt(distance[searching])
            searching, node = searching[open_], node[open_]
            for number in np.unique(node):
                rows = searching[node == number]
                low = at_least[rows, number]
                at_least[rows, number] = np.inf
                members, children = self.nodes[number]
                for point in members:
                    d = squared_distances(vectors[rows], self.points[point])
                    nearer = (d < distance[rows]) | ((d == distance[rows]) & (point < best[rows]))
                    best[rows[nearer]], distance[rows[nearer]] = point, d[nearer]
                for child, least, largest in children:
                    away = np.sqrt(d)
                    bound = np.maximum(away - largest, least - away) - 1e-9 * (away + largest)
                    at_least[rows, child] = np.maximum(low, bound)
        return best, distance
