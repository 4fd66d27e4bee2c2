"""Correlations and principal components, computed by summing outer products in a single scan."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from clusterwatch.functions.columns import typed_array, quoted
from clusterwatch.operators.points import Block, PointSet, build_row_entries
from clusterwatch.operators.scoring import Scorer

ORIGIN_SAMPLE_SIZE = 101


@dataclass(frozen=True, eq=False)
class Covariance:
    """Means and sample covariances of numeric columns. Constants have covariance exactly 0."""

    columns: Sequence[str]
    means: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Covariance:
        """Compute the means and covariances of ``columns``, which must be non-null and finite."""
        point = typed_array(map(quoted, columns))
        sample = [values for [values] in df.select(point).head(ORIGIN_SAMPLE_SIZE)]
        if not sample:
            return cls(columns, np.zeros(len(columns)), np.zeros((len(columns),) * 2))
        # Covariance is shift-invariant, and shifting by the median avoids catastrophic cancellation.
        origin = np.median(sample, axis=0)

        def sum_outer_products(block: Block) -> Iterator[tuple[int, np.ndarray]]:
            shifted = np.column_stack([np.ones(len(block)), block.points - origin])
            yield 0, shifted.T @ shifted

        [totals] = (
            PointSet.once(build_row_entries(df, point)).sum(sum_outer_products).values()
        )
        n = totals[0, 0]
        sums = totals[0, 1:]
        products = totals[1:, 1:]
        scatter = products - np.outer(sums, sums) / n
        return cls(columns, origin + sums / n, scatter / max(n - 1, 1))

    @property
    def scales(self) -> np.ndarray:
        """The inverse standard deviation of each column, or 0 for a constant column."""
        variances = self.matrix.diagonal()
        return np.sqrt(
            np.divide(1, variances, out=np.zeros(len(variances)), where=variances > 0)
        )

    @property
    def correlations(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 for constant columns."""
        return np.clip(self.matrix * np.outer(self.scales, self.scales), -1.0, 1.0)

    def project(self, df: DataFrame, n_components: int) -> DataFrame:
        """Apply PCA to the standardised rows, adding ``pc1``, ``pc2``, ... and ``residual``.

        The residual is the squared reconstruction error.
        """
        components = np.linalg.eigh(self.correlations).eigenvectors.T[::-1][
            :n_components
        ]
        # Eigenvector signs are arbitrary. Make the largest loading positive for determinism.
        components = [
            loadings * np.sign(max(loadings, key=abs)) for loadings in components
        ]
        means, scales = self.means, self.scales

        def project_batch(points: np.ndarray) -> list[np.ndarray]:
            standardised = (points - means) * scales
            # Unlike a matrix product, row-wise sums are bit-identical for equal rows in any batch.
            scores = [(standardised * loadings).sum(axis=1) for loadings in components]
            residual = np.square(standardised).sum(axis=1) - sum(map(np.square, scores))
            return [*scores, np.maximum(residual, 0.0)]

        output_cols = [f"pc{i + 1}" for i in range(len(components))] + ["residual"]
        schema = ", ".join(f"{name} DOUBLE" for name in output_cols)
        return Scorer(
            typed_array(map(quoted, self.columns)), schema, project_batch
        ).apply(df)
