"""A k-d tree over vectors of small counts, with batched range queries (Bentley, 1975)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_COUNT = 255


class _Split(NamedTuple):
    """A node spanning [`low`, `high`] on `axis`. Values <= `cut` go to child `lower`, the rest to `lower + 1`."""

    axis: int
    low: int
    cut: int
    high: int
    lower: int


class KdTree:
    """Partitions the whole space into axis-aligned boxes. An empty tree consists of the single leaf 0.

    Attributes:
        leaves: Row indices of the points in each leaf: at most `leaf_size`, unless the points are all identical.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.leaves: dict[int, np.ndarray] = {}
        self._splits: dict[int, _Split] = {}
        stack = [(0, np.arange(len(points)), {})]
        while stack:
            node, rows, bounds = stack.pop()
            node_points = points[rows]
            if len(rows) <= leaf_size or (node_points == node_points[0]).all():
                self.leaves[node] = rows
                continue
            axis = int(node_points.var(axis=0).argmax())
            (low, high), pivot = bounds.get(axis, (0, MAX_COUNT)), int(
                node_points[:, axis].mean()
            )
            self._splits[node] = split = _Split(
                axis, low, pivot, high, 2 * len(self._splits) + 1
            )
            stack.append(
                (
                    split.lower,
                    rows[node_points[:, axis] <= pivot],
                    bounds | {axis: (low, pivot)},
                )
            )
            stack.append(
                (
                    split.lower + 1,
                    rows[node_points[:, axis] > pivot],
                    bounds | {axis: (pivot + 1, high)},
                )
            )

    def reach(
        self, queries: np.ndarray, max_over: int, max_under: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each leaf in range of any query, with those queries' row indices and L1 distances to its box.

        A query is in range if, summed over all axes, it lies at most `max_over` above the box and at most
        `max_under` below it. A split changes only one bound of the box, so only one term needs updating.
        """
        queries_by_axis = queries.T.astype(np.int16, order="C")
        zero_distances = np.zeros(len(queries), np.int16)
        stack = [(0, np.arange(len(queries)), zero_distances, zero_distances)]
        while stack:
            node, rows, dist_over, dist_under = stack.pop()
            if not len(rows):
                continue
            if node not in self._splits:
                yield node, rows, dist_over + dist_under
                continue
            axis, low, pivot, high, left_child = self._splits[node]
            values = queries_by_axis[axis, rows]
            left_dist_over = dist_over + values.clip(pivot, high) - pivot
            right_dist_under = dist_under + pivot + 1 - values.clip(low, pivot + 1)
            left_mask = left_dist_over <= max_over
            right_mask = right_dist_under <= max_under
            stack.append(
                (
                    left_child,
                    rows[left_mask],
                    left_dist_over[left_mask],
                    dist_under[left_mask],
                )
            )
            stack.append(
                (
                    left_child + 1,
                    rows[right_mask],
                    dist_over[right_mask],
                    right_dist_under[right_mask],
                )
            )
