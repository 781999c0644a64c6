"""A kd-tree for incremental nearest neighbour search, yielding points lazily by distance."""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 64


class _SplitNode(NamedTuple):
    """An internal node whose cell spans `low` to `high` along `axis` and is split at `cut`."""

    axis: int
    cut: float
    low: float
    high: float
    below: int
    above: int


class KdTree:
    """A kd-tree that splits cells at the median of their widest axis. Leaves hold row indices."""

    def __init__(self, points: np.ndarray):
        self._points = points
        self._nodes: list[_SplitNode | np.ndarray] = []
        self._root = self._grow(np.arange(len(points)), {})

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and squared distances, in non-decreasing distance order.

        Uses best-first search (Hjaltason and Samet, 1999). A point is yielded once no unvisited
        cell could contain a nearer one.
        """
        heap = [(0.0, self._root)]
        coordinates = query.tolist()
        indices, distances = np.empty(0, int), np.empty(0)
        leaves_per_batch = 1
        while heap:
            leaves = []
            while heap and len(leaves) < leaves_per_batch:
                leaves.append(self._open_nearest(heap, coordinates))
            leaves_per_batch *= 4
            new_indices = np.concatenate(leaves)
            indices = np.append(indices, new_indices)
            distances = np.append(
                distances, squared_distances(self._points.take(new_indices, 0), query)
            )
            is_ready = distances <= (heap[0][0] if heap else math.inf)
            order = np.argsort(distances[is_ready])
            yield indices[is_ready][order], distances[is_ready][order]
            indices = indices[~is_ready]
            distances = distances[~is_ready]

    def _open_nearest(
        self, heap: list[tuple[float, int]], query: list[float]
    ) -> np.ndarray:
        """Pop the nearest cell and descend to a leaf, pushing each far child onto the heap."""
        lower_bound, node_id = heapq.heappop(heap)
        while isinstance(node := self._nodes[node_id], _SplitNode):
            coord = query[node.axis]
            node_id, far_id = (
                (node.below, node.above)
                if coord < node.cut
                else (node.above, node.below)
            )
            axis_distance = max(node.low - coord, coord - node.high, 0.0)
            heapq.heappush(
                heap, (lower_bound - axis_distance**2 + (coord - node.cut) ** 2, far_id)
            )
        return node

    def _grow(self, indices: np.ndarray, bounds: dict[int, tuple[float, float]]) -> int:
        node = indices
        if len(indices) > _LEAF_SIZE:
            axis = int(np.ptp(self._points[indices], axis=0).argmax())
            mid = len(indices) // 2
            indices = indices[np.argpartition(self._points[indices, axis], mid)]
            split_value = float(self._points[indices[mid], axis])
            low, high = bounds.get(axis, (-math.inf, math.inf))
            left = self._grow(indices[:mid], bounds | {axis: (low, split_value)})
            right = self._grow(indices[mid:], bounds | {axis: (split_value, high)})
            node = _SplitNode(axis, split_value, low, high, left, right)
        self._nodes.append(node)
        return len(self._nodes) - 1


def squared_distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point to the query."""
    diffs = points - query
    return np.einsum("ij,ij->i", diffs, diffs)
