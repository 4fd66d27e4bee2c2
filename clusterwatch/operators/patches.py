"""Nearest-centre search and aggregation for nearby points, such as those in a cached block.

Their bounding box prunes most centres up front (Kanungo et al., "An Efficient k-Means Clustering
Algorithm", 2002), and most of their dimensions are constant. The varying dimensions are
materialised once and reused by every model in a pass. Results match :meth:`Centres.nearest`.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from clusterwatch.operators.geometry import PAIRS_PER_CHUNK, Centres, Layout

# Fewer points do not justify the setup cost, and wider vectors are better kept as compact points.
MIN_POINTS, MAX_WIDTH = 128, 512
# Well above the relative rounding error of a squared distance in double precision.
ROUNDING_TOLERANCE = 1e-9
# Up to this many groups, summing by matrix product is faster than sorting the points.
FEW_GROUPS = 16


class Patch:
    """Weighted points and the bounding box of their vectors, from ``low`` to ``high``."""

    def __init__(self, layout: Layout, points: np.ndarray, weights: np.ndarray):
        self.layout = layout
        self.points = points
        self.weights = weights
        self._numerics = points[:, : layout.n_numerics].T
        self._codes = layout.codes(points)
        mins = [self._numerics.min(axis=1)]
        maxes = [self._numerics.max(axis=1)]
        for scales, codes in zip(layout.heights, self._codes):
            counts = np.bincount(codes + 1, minlength=len(scales) + 2)[1:-1]
            mins.append(scales * (counts == len(points)))
            maxes.append(scales * (counts > 0))
        self.low = np.concatenate(mins)
        self.high = np.concatenate(maxes)
        self._varying = np.flatnonzero(self.low < self.high)

    @staticmethod
    def suits(layout: Layout, n_points: int) -> bool:
        return n_points >= MIN_POINTS and layout.width <= MAX_WIDTH

    def candidates(self, centres: Centres) -> np.ndarray:
        """Return centre indices, pruning those dominated by another across the bounding box."""
        mid = (self.low + self.high) / 2
        extents = self.high - self.low
        sq_dists = np.abs(centres.sq_lengths - centres.vectors @ (2 * mid) + mid @ mid)
        best = sq_dists.argmin()
        margin = ROUNDING_TOLERANCE * (
            sq_dists + self.high @ self.high + self.low @ self.low
        )
        excess = sq_dists - sq_dists[best] - margin
        # Prune distant centres with the bounding sphere first, avoiding per-coordinate checks.
        near = np.flatnonzero(
            ~(excess > 2 * np.sqrt(sq_dists) * np.linalg.norm(extents))
        )
        abs_diffs = np.abs(centres.vectors[near] - centres.vectors[best])
        return near[~(excess[near] > abs_diffs @ extents)]

    def nearest(self, centres: Centres) -> np.ndarray:
        """Rank the candidates in single precision, then resolve near ties with exact distances."""
        with np.errstate(over="ignore", invalid="ignore"):
            candidates = self.candidates(centres)
            if len(candidates) == 1:
                return np.full(len(self.points), candidates[0])
            origin, columns, sq_norms = self._centred
            offsets = centres.vectors[candidates] - origin
            terms = [
                -2 * offsets[:, self._varying],
                np.einsum("ij,ij->i", offsets, offsets),
            ]
            coefficients = np.column_stack(terms).astype(np.float32)
            rtol = 5 * (len(columns) + 4) * np.finfo(np.float32).eps
            positions = np.arange(
                len(candidates), dtype=np.min_scalar_type(len(candidates))
            )

            index = np.empty(len(self.points), np.intp)
            step = max(MIN_POINTS, PAIRS_PER_CHUNK // len(candidates))
            for start in range(0, len(index), step):
                chunk = slice(start, start + step)
                scores = coefficients @ columns[:, chunk]
                min_score = scores.min(axis=0)
                bound = min_score + rtol * (2 * sq_norms[chunk] + np.abs(min_score))
                # Negate the comparison so that NaN from an overflow counts as a near tie.
                is_near = (~(scores > bound + np.finfo(np.float32).tiny)).view(np.uint8)
                best = (is_near * positions[:, None]).max(axis=0)
                near_ties = np.flatnonzero(
                    is_near.sum(axis=0, dtype=positions.dtype) > 1
                )
                if len(near_ties):
                    position, row = np.nonzero(is_near[:, near_ties])
                    exact_sq_dists = np.full((len(near_ties), len(candidates)), np.inf)
                    points = self.points[start + near_ties[row]]
                    exact_sq_dists[row, position] = centres.sq_dist(
                        points, candidates[position]
                    )
                    best[near_ties] = exact_sq_dists.argmin(axis=1)
                index[chunk] = candidates.take(best)
        return index

    def totals(self, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
        """Return one row per group: its points' total weight, then their weighted vector sum."""
        present, sums = self._sums(group_ids)
        rows = sums[:, :1] * np.append(1.0, self.low)
        rows[:, 1 + self._varying] = sums[:, 1:]
        totals = np.zeros((n_groups, rows.shape[1]))
        totals[present] = rows
        return totals

    def _sums(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the non-empty groups and one row of ``_weighted`` sums for each."""
        if (group_ids == group_ids[0]).all():
            return group_ids[:1], self._total
        counts = np.bincount(group_ids)
        present = np.flatnonzero(counts)
        group_ids = group_ids.astype(np.min_scalar_type(len(counts)))
        if len(present) <= FEW_GROUPS and np.isfinite(self._total).all():
            is_member = group_ids == present.astype(group_ids.dtype)[:, None]
            return present, is_member.astype(float) @ self._weighted.T
        ordered = self._weighted.take(
            np.argsort(group_ids, kind="stable"), axis=1, mode="clip"
        )
        return (
            present,
            np.add.reduceat(ordered, (counts.cumsum() - counts)[present], axis=1).T,
        )

    @cached_property
    def _columns(self) -> np.ndarray:
        """The vectors' non-constant dimensions, one row per dimension."""
        is_varying = self.low < self.high
        parts = [self._numerics[is_varying[: self.layout.n_numerics]]]
        for scales, span, codes in zip(
            self.layout.heights, self.layout.spans, self._codes
        ):
            varying_codes = np.flatnonzero(is_varying[span])[:, None]
            parts.append((codes == varying_codes) * scales[varying_codes])
        return np.vstack(parts)

    @cached_property
    def _weighted(self) -> np.ndarray:
        """``_columns`` multiplied by the weights, with the weights prepended as the first row."""
        weighted = np.empty((1 + len(self._columns), len(self.points)))
        weighted[0] = self.weights
        np.multiply(self._columns, self.weights, out=weighted[1:])
        return weighted

    @cached_property
    def _total(self) -> np.ndarray:
        return self._weighted.sum(axis=1)[None]

    @cached_property
    def _centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mean, mean-centred ``_columns`` with a row of ones appended, and squared norms."""
        origin = self.low.copy()
        origin[self._varying] = mean = self._columns.mean(axis=1)
        columns = np.ones((len(mean) + 1, len(self.points)), np.float32)
        np.subtract(self._columns, mean[:, None], out=columns[:-1])
        return origin, columns, np.einsum("ij,ij->j", columns[:-1], columns[:-1])
