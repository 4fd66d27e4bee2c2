"""An R-tree over count vectors, used to generate candidates for set similarity search.

Tokens are hashed into buckets, and each set becomes a vector of per-bucket token counts. Two sets
share at most the smaller count in each bucket, so the sum of the minima is an upper bound on their
overlap. The same sum against a bounding box's upper corner bounds the overlap with every set in
the box (Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8
MIN_GROUPS = 32


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether this overlap meets the Jaccard threshold, using exact integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (
        size + other_size - overlap
    )


class Level(NamedTuple):
    """One tree level: each bounding box's upper corner, minimum set size and remaining set count."""

    corners: np.ndarray
    smallest: np.ndarray
    remaining: np.ndarray


class CountVectorTree:
    """A packed R-tree. The children of box i start at index ``i * FANOUT`` in the level below."""

    def __init__(self, sets: Sequence[np.ndarray]):
        # With about one token per bucket, few differences between two sets cancel out.
        n_buckets = max(MIN_GROUPS, sum(map(len, sets)) // len(sets))
        self.points = np.stack(
            [np.bincount(s % n_buckets, minlength=n_buckets) for s in sets]
        )
        self.order = _packing_order(self.points, np.arange(len(sets)))
        self.places = np.argsort(self.order)

        leaves = self.points[self.order]
        self.levels = [Level(leaves, leaves.sum(axis=1), np.ones(len(sets), np.int64))]
        while len((child_level := self.levels[-1]).corners) > FANOUT:
            starts = np.arange(0, len(child_level.corners), FANOUT)
            reductions = zip((np.maximum, np.minimum, np.add), child_level)
            self.levels.append(
                Level(*(ufunc.reduceat(values, starts) for ufunc, values in reductions))
            )

    def remove(self, index: int) -> None:
        for height, level in enumerate(self.levels):
            level.remaining[self.places[index] // FANOUT**height] -= 1

    def candidates(self, index: int, threshold: Fraction) -> np.ndarray:
        """Return indices of the remaining sets that pass the overlap bound against set ``index``."""
        point = self.points[index]
        boxes = np.zeros(1, np.int64)
        for level in reversed(self.levels):
            boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            boxes = boxes[boxes < len(level.corners)]
            boxes = boxes[level.remaining[boxes] > 0]
            max_overlap = np.minimum(point, level.corners[boxes]).sum(axis=1)
            other_size = np.maximum(level.smallest[boxes], max_overlap)
            boxes = boxes[
                meets_jaccard_threshold(max_overlap, point.sum(), other_size, threshold)
            ]
        return self.order[boxes]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sort by the highest-variance key (a coordinate or set size), then recurse into child boxes."""
    if len(indices) <= FANOUT:
        return indices
    sort_keys = np.column_stack([points[indices], points[indices].sum(axis=1)])
    indices = indices[
        np.argsort(sort_keys[:, sort_keys.var(axis=0).argmax()], kind="stable")
    ]
    child_size = FANOUT
    while child_size * FANOUT < len(indices):
        child_size *= FANOUT
    children = np.split(indices, np.arange(child_size, len(indices), child_size))
    return np.concatenate(
        [_packing_order(points, child_indices) for child_indices in children]
    )
