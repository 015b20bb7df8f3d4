"""An R-tree over count vectors, for candidate generation in set similarity search.

Tokens are hashed into buckets, and a set is represented by its per-bucket counts (Zhang et al., "A
transformation-based framework for KNN set similarity search", 2020). The overlap of two sets is at
most the sum of their element-wise minima. The same sum with a node's upper corner bounds the
overlap with every set in its subtree.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from spanloom.llm.arrays import concat_ranges

FAN_OUT = 8

_PAIRS_PER_BATCH = 4_096


class Boxes(NamedTuple):
    """Bounding boxes over groups of sets, one per row. A single set is a box around one point.

    ``counts`` is the upper corner, ``size`` the minimum set size, and ``rest`` an additional upper
    bound on the overlap. ``least_class`` and ``most_class`` are the minimum and maximum known class
    ids of the sets, used to skip comparisons within a class.
    """

    counts: np.ndarray
    size: np.ndarray
    rest: np.ndarray
    least_class: np.ndarray
    most_class: np.ndarray

    def take(self, indices: np.ndarray) -> "Boxes":
        return Boxes(*(values[indices] for values in self))

    def enclosing(self, starts: np.ndarray) -> "Boxes":
        """Return the bounding box of each contiguous group of rows, given its start index."""
        reducers = Boxes(np.maximum, np.minimum, np.maximum, np.minimum, np.maximum)
        return Boxes(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class CountTree:
    """A packed R-tree, bulk-loaded top-down by splitting on the dimension with the widest range."""

    def __init__(self, points: Boxes):
        self._order = _packing_order(points.counts, np.arange(len(points.size)))
        self._levels = [points.take(self._order)]
        while (n_nodes := len(self._levels[-1].size)) > 1:
            self._levels.append(
                self._levels[-1].enclosing(np.arange(0, n_nodes, FAN_OUT))
            )

    def search(
        self, probes: Boxes, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of probe-point pairs from different classes that may meet ``threshold``."""
        n_probes = len(probes.size)
        stack = [
            (len(self._levels) - 1, np.arange(n_probes), np.zeros(n_probes, np.int64))
        ]
        while stack:
            height, probe_idx, node_idx = stack.pop()
            if len(probe_idx) > _PAIRS_PER_BATCH:
                stack.append(
                    (height, probe_idx[_PAIRS_PER_BATCH:], node_idx[_PAIRS_PER_BATCH:])
                )
                probe_idx = probe_idx[:_PAIRS_PER_BATCH]
                node_idx = node_idx[:_PAIRS_PER_BATCH]
            is_candidate = _may_meet_threshold(
                probes.take(probe_idx), self._levels[height].take(node_idx), threshold
            )
            probe_idx = probe_idx[is_candidate]
            node_idx = node_idx[is_candidate]
            if not height:
                yield probe_idx, self._order[node_idx]
            elif len(probe_idx):
                n_children = np.minimum(
                    len(self._levels[height - 1].size) - node_idx * FAN_OUT, FAN_OUT
                )
                children = concat_ranges(node_idx * FAN_OUT, n_children)
                stack.append((height - 1, np.repeat(probe_idx, n_children), children))


def _may_meet_threshold(probes: Boxes, nodes: Boxes, threshold: Fraction) -> np.ndarray:
    max_overlap = np.minimum(probes.counts, nodes.counts).sum(axis=1, dtype=np.int64)
    max_overlap = np.minimum(max_overlap, np.minimum(probes.rest, nodes.rest))
    min_union = probes.size + np.maximum(nodes.size - max_overlap, 0)
    same_class = (nodes.least_class == probes.least_class) & (
        nodes.most_class == probes.least_class
    )
    return ~same_class & (
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    )


def _packing_order(counts: np.ndarray, indices: np.ndarray) -> np.ndarray:
    if len(indices) <= FAN_OUT:
        return indices
    subtree_size = FAN_OUT
    while subtree_size * FAN_OUT < len(indices):
        subtree_size *= FAN_OUT
    indices = indices[
        np.argsort(
            counts[indices, np.ptp(counts[indices], axis=0).argmax()], kind="stable"
        )
    ]
    children = np.split(indices, range(subtree_size, len(indices), subtree_size))
    return np.concatenate([_packing_order(counts, child) for child in children])
