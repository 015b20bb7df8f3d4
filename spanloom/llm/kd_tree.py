"""A balanced kd-tree with vectorized queries."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """An array-backed kd-tree with split ``axes`` and values (``cuts``) in 1-based heap order.

    The leaves' bounding boxes span ``lows`` to ``highs`` and together cover the whole space.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> "KdTree":
        """Build at least ``min_leaves`` leaves by median splits on the highest-variance axis."""
        n_leaves = 1 << (min_leaves - 1).bit_length()
        axes = np.zeros(n_leaves, np.int64)
        splits = np.zeros(n_leaves)
        highs = np.full((2 * n_leaves, points.shape[1]), np.inf)
        lows, pending = -highs, {1: points}
        for node in range(1, n_leaves):
            node_points = pending.pop(node)
            left = 2 * node
            right = 2 * node + 1
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                splits[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > splits[node]
            pending[left], pending[right] = (
                node_points[~is_right],
                node_points[is_right],
            )
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axes[node]] = lows[right, axes[node]] = splits[node]
        return cls(axes, splits, lows[n_leaves:], highs[n_leaves:])

    def __len__(self) -> int:
        return len(self.lows)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self)

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return squared distances from each point (rows) to each leaf's bounding box (columns)."""
        sq_dists = np.zeros((len(points), len(self)))
        for values, lows, highs in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            sq_dists += (values - np.clip(values, lows, highs)) ** 2
        return sq_dists
