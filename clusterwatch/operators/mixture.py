"""A Gaussian mixture model with diagonal covariance, fitted by expectation-maximisation (EM).

``pyspark.ml.clustering.GaussianMixture`` does not expose per-row densities or guard against
variance collapse, which heavily duplicated rows and constant columns trigger immediately.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from clusterwatch.operators import kmeans
from clusterwatch.operators.features import FeatureSpec
from clusterwatch.operators.geometry import Centres
from clusterwatch.operators.kmeans import DEFAULT_SEED, QUICK_STOPPING_RULE
from clusterwatch.operators.model import feature_points
from clusterwatch.operators.points import Block, PointSet
from clusterwatch.operators.sampling import build_coreset
from clusterwatch.operators.scoring import Flagged, Scorer
from clusterwatch.sources.small import create_small_df

INIT_SAMPLE_SIZE = 2048
INIT_CLUSTERS_PER_COMPONENT = 6
MAX_ITERATIONS = 40

# Stop when an iteration improves the mean log-likelihood per row by less than this.
MIN_GAIN = 0.01

# Regularise each component with this many pseudo-observations of variance 1, that of the scaled
# data. This stops a few outliers from forming their own narrow, high-density component.
PRIOR_ROWS = 1.0
MIN_VARIANCE = 1e-3


@dataclass(frozen=True, eq=False)
class Mixture:
    """Mixing weights (``shares``), with one row of means and of variances per component."""

    shares: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> Mixture:
        """Estimate a mixture from the sufficient statistics of :func:`_moments` (the M-step)."""
        moments = moments[moments[:, 0] > 0]
        sizes, (sums, sq_sums) = moments[:, :1], np.hsplit(moments[:, 1:], 2)
        means = sums / sizes
        variances = (sq_sums - sums * means + PRIOR_ROWS) / (sizes + PRIOR_ROWS)
        return cls(
            sizes[:, 0] / sizes.sum(), means, np.maximum(variances, MIN_VARIANCE)
        )

    def explain(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's log density and its posterior probability for each component."""
        log_prob = np.empty((len(points), len(self.shares)))
        for i, (mean, variance) in enumerate(zip(self.means, self.variances)):
            sq_diffs = np.square(points - mean, order="C")
            sq_diffs *= 1 / variance
            log_prob[:, i] = -0.5 * (
                sq_diffs.sum(axis=1) + np.log(2 * np.pi * variance).sum()
            )
        log_prob += np.log(self.shares)
        max_log_prob = log_prob.max(axis=1, keepdims=True)
        scaled_prob = np.exp(log_prob - max_log_prob)
        total = scaled_prob.sum(axis=1, keepdims=True)
        return (max_log_prob + np.log(total))[:, 0], scaled_prob / total


def flag_least_likely(
    df: DataFrame,
    numeric_cols: tuple[str, ...],
    n_components: int,
    n: int,
    seed: int = DEFAULT_SEED,
    output_path: str | None = None,
) -> Flagged:
    """Fit a mixture to the scaled numeric columns of valid rows and flag the ``n`` least likely.

    Includes ties. Adds the most probable ``component`` and ``surprise``, the negative log density.
    ``output_path`` is a new directory for each component's ``share``, ``mean`` and ``variance``.
    """
    with feature_points(df, FeatureSpec(numeric_cols)) as (space, points):
        sample = build_coreset(points, space, INIT_SAMPLE_SIZE, seed)
        k = n_components * INIT_CLUSTERS_PER_COMPONENT
        centres = kmeans.fit_block(sample, space.layout, k, QUICK_STOPPING_RULE, seed)
        mixture = fit_mixture(
            points, fit_mixture(sample, _init_mixture(sample, centres, n_components))
        )
    if output_path:
        components = zip(count(), mixture.shares, mixture.means, mixture.variances)
        schema = (
            "component INT, share DOUBLE, mean ARRAY<DOUBLE>, variance ARRAY<DOUBLE>"
        )
        create_small_df(df.sparkSession, components, schema).write.parquet(output_path)

    def score_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        log_density, posteriors = mixture.explain(points)
        return posteriors.argmax(axis=1).astype(np.int32), -log_density

    return Scorer(
        space.point(), "component INT, surprise DOUBLE", score_points
    ).highest(df, n)


def fit_mixture(points: PointSet | Block, initial: Mixture) -> Mixture:
    """Run expectation-maximisation from the initial mixture, with one pass per iteration."""
    moments_key, log_lik_key = range(2)
    mixture, log_lik = initial, -np.inf

    def e_step(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        log_density, posteriors = mixture.explain(block.points)
        yield moments_key, _moments(block, posteriors)
        yield log_lik_key, np.array([[block.weights @ log_density]])

    for _ in range(MAX_ITERATIONS):
        if not (totals := points.sum(e_step)):
            break
        mixture = Mixture.from_moments(totals[moments_key])
        n_rows = totals[moments_key][:, 0].sum()
        prev_log_lik = log_lik
        log_lik = totals[log_lik_key].item() / n_rows
        if log_lik - prev_log_lik < MIN_GAIN:
            break
    return mixture


def _init_mixture(sample: Block, centres: Centres, n_components: int) -> Mixture:
    """Initialise components from the largest clusters; small ones are the anomalies to detect."""
    sizes = kmeans.evaluate_models(sample, {0: centres})[0].sizes
    means = centres.vectors[np.argsort(-sizes, kind="stable")[:n_components]]
    return Mixture(np.ones(len(means)) / len(means), means, np.ones_like(means))


def _moments(block: Block, posteriors: np.ndarray) -> np.ndarray:
    """Return each component's posterior-weighted row count, sums and sums of squares."""
    powers = np.column_stack(
        [np.ones(len(block)), block.points, np.square(block.points)]
    )
    return (posteriors * block.weights[:, None]).T @ powers
