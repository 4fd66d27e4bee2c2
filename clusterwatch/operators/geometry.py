"""NumPy distance and aggregation routines that a task runs on one batch of points.

A *point* is a row's compact form: its numeric features, then one code per categorical feature. A
*vector* is the same row with the codes one-hot encoded. Rows are shuffled and cached as points,
so their size does not depend on category cardinality. Only centres are stored as vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Point-to-centre pairs per matrix product: small enough to fit in the CPU cache.
PAIRS_PER_CHUNK = 1 << 17
MIN_POINTS_PER_CHUNK = 64


def to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert flat values to an Arrow column of arrays with the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated rows and the inverse indices that map input rows to them."""
    as_bytes = np.ascontiguousarray(matrix).view(f"V{matrix[0].nbytes}").ravel()
    _, first_index, inverse = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    return matrix[first_index], inverse


@dataclass(frozen=True, eq=False)
class Layout:
    """The mapping from compact points to one-hot encoded vectors.

    ``heights`` holds, per categorical feature, the scale of each one-hot indicator: its value
    when set. A code of -1, or of one past the last indicator, encodes as all zeros.
    """

    n_numerics: int
    heights: tuple[np.ndarray, ...] = ()

    @property
    def width(self) -> int:
        return self.n_numerics + sum(map(len, self.heights))

    @property
    def spans(self) -> list[slice]:
        """The slice of a vector occupied by each categorical feature's indicators."""
        offsets = np.cumsum([self.n_numerics, *map(len, self.heights)]).tolist()
        return [slice(start, stop) for start, stop in zip(offsets, offsets[1:])]

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Return the points' category codes, one row per categorical feature."""
        return points[:, self.n_numerics :].T.astype(np.intp)

    def sum_vectors(
        self,
        points: np.ndarray,
        weights: np.ndarray,
        group_ids: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Return the weighted sum of the points' vectors in each group."""

        def sum_by_group(
            col_index: np.ndarray, values: np.ndarray, width: int
        ) -> np.ndarray:
            bins = (group_ids[:, None] * width + col_index).ravel()
            return np.bincount(bins, values.ravel(), n_groups * width).reshape(
                n_groups, width
            )

        d = self.n_numerics
        parts = [sum_by_group(np.arange(d), points[:, :d] * weights[:, None], d)]
        for scales, codes in zip(self.heights, self.codes(points)):
            n_codes = len(scales) + 1
            parts.append(
                sum_by_group(codes[:, None] % n_codes, weights, n_codes)[:, :-1]
                * scales
            )
        return np.hstack(parts, dtype=float)

    def vectors(self, points: np.ndarray) -> np.ndarray:
        """Expand the points into one-hot encoded vectors."""
        n = len(points)
        return self.sum_vectors(points, np.ones(n), np.arange(n), n)


@dataclass(frozen=True, eq=False)
class Centres:
    """Cluster centres, one vector per row, with distance and nearest-centre queries."""

    layout: Layout
    vectors: np.ndarray

    @classmethod
    def at(cls, layout: Layout, points: np.ndarray) -> Centres:
        """Create one centre at each of the given points."""
        return cls(layout, layout.vectors(points))

    def __len__(self) -> int:
        return len(self.vectors)

    @cached_property
    def sq_lengths(self) -> np.ndarray:
        return np.einsum("ij,ij->i", self.vectors, self.vectors)

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centre and the squared distance to it."""
        index = self.nearest(points)
        return index, self.sq_dist(points, index)

    def assign_incomplete(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`assign`, but exclude each point's NaN features from the distance."""
        d = self.layout.n_numerics
        index = np.empty(len(points), np.intp)
        sq_dist = np.empty(len(points))
        for chunk in self.chunks(len(points)):
            totals = np.zeros((len(points[chunk]), len(self)))
            for col, values in enumerate(points[chunk].T):
                valid = ~np.isnan(values)
                if col < d:
                    totals[valid] += np.square(
                        values[valid, None] - self.vectors[:, col]
                    )
                else:
                    totals[valid] += self._category_terms[col - d][
                        values[valid].astype(np.intp)
                    ]
            index[chunk], sq_dist[chunk] = totals.argmin(axis=1), totals.min(axis=1)
        return index, sq_dist

    def sq_dist(self, points: np.ndarray, index: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the centre selected by ``index``.

        The distance is a sum of squared differences, so it is never negative, stays accurate for
        very large values and does not depend on the other points in the batch.
        """
        d = self.layout.n_numerics
        total = np.square(points[:, :d] - self.vectors[index, :d], order="C").sum(
            axis=1
        )
        for table, codes in zip(self._category_terms, self.layout.codes(points)):
            total += table[codes, index]
        return total

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Find each point's nearest centre by :meth:`sq_dist`. Ties go to the lowest index."""
        index = np.empty(len(points), np.intp)
        with np.errstate(over="ignore", invalid="ignore"):
            for chunk in self.chunks(len(points)):
                index[chunk] = self._nearest_in_chunk(points[chunk])
        return index

    def closest(self, points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and squared distances of each point's ``n`` nearest centres."""
        index = np.empty((len(points), min(n, len(self))), np.intp)
        for chunk in self.chunks(len(points)):
            _, scores = self._product(points[chunk], self._double_precision)
            for nearest in index[chunk].T:
                nearest[:] = scores.argmin(axis=1)
                scores[np.arange(len(scores)), nearest] = np.inf
        return index, np.column_stack(
            [self.sq_dist(points, nearest) for nearest in index.T]
        )

    def all_sq_dists(self, points: np.ndarray) -> np.ndarray:
        """Return squared distances to every centre, subject to matrix product rounding error."""
        sq_norms, scores = self._product(points, self._double_precision)
        return np.maximum(scores + sq_norms[:, None], 0.0)

    def chunks(self, n_points: int) -> list[slice]:
        """Return slices of points small enough to compare with all centres at once."""
        step = max(MIN_POINTS_PER_CHUNK, PAIRS_PER_CHUNK // len(self))
        return [slice(start, start + step) for start in range(0, n_points, step)]

    def _nearest_in_chunk(self, points: np.ndarray) -> np.ndarray:
        """Rank the centres in single precision, then resolve near ties with exact distances."""
        sq_norms, scores = self._product(points, self._single_precision)
        rows = np.arange(len(points))
        best = scores.argmin(axis=1)
        min_score = scores[rows, best]
        rtol = 5 * (points.shape[1] + 4) * np.finfo(np.float32).eps
        bound = (
            min_score
            + rtol * (2 * sq_norms + np.abs(min_score))
            + np.finfo(np.float32).tiny
        )

        # Negate the comparisons so that NaN from an overflow also counts as a near tie.
        scores[rows, best] = np.inf
        near_ties = np.flatnonzero(~(scores.min(axis=1) > bound))
        if len(near_ties):
            scores[rows, best] = min_score
            row, centre = np.nonzero(~(scores[near_ties] > bound[near_ties, None]))
            exact_sq_dists = np.full((len(near_ties), len(self)), np.inf)
            exact_sq_dists[row, centre] = self.sq_dist(points[near_ties[row]], centre)
            best[near_ties] = exact_sq_dists.argmin(axis=1)
        return best

    def _product(
        self, points: np.ndarray, coefficients: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances as two terms: one per point and one per point-centre pair."""
        slopes, intercepts, *tables = coefficients
        numerics = (points[:, : self.layout.n_numerics] - self._origin).astype(
            slopes.dtype
        )
        scores = numerics @ slopes
        scores += intercepts
        for table, codes in zip(tables, self.layout.codes(points)):
            scores += table[codes]
        return np.einsum("ij,ij->i", numerics, numerics), scores

    def _coefficients(self, dtype: type) -> tuple:
        numerics = self.vectors[:, : self.layout.n_numerics] - self._origin
        terms = (
            -2 * numerics.T,
            np.square(numerics).sum(axis=1),
            *self._category_terms,
        )
        return tuple(np.ascontiguousarray(term, dtype) for term in terms)

    @cached_property
    def _single_precision(self) -> tuple:
        return self._coefficients(np.float32)

    @cached_property
    def _double_precision(self) -> tuple:
        return self._coefficients(np.float64)

    @cached_property
    def _origin(self) -> np.ndarray:
        """The median of the centres' numeric features, subtracted to keep the products small."""
        return np.median(self.vectors[:, : self.layout.n_numerics], axis=0)

    @cached_property
    def _category_terms(self) -> list[np.ndarray]:
        """Lookup tables of squared distance by code and centre, one per categorical feature."""
        tables = []
        for scales, span in zip(self.layout.heights, self.layout.spans):
            indicators = self.vectors[:, span].T
            sq_norms = np.square(indicators).sum(axis=0)
            others = np.maximum(sq_norms - np.square(indicators), 0.0)
            tables.append(
                np.vstack([others + np.square(scales[:, None] - indicators), sq_norms])
            )
        return tables
