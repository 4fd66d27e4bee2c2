"""K-means implemented as passes over a cached set of weighted points.

``pyspark.ml.clustering.KMeans`` is unsuitable for these jobs. It does not accept initial centres,
it returns far fewer than k centres when a few outliers dominate the cost, and it scans the data
once per model and iteration. Here all the models in a parameter sweep share every scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from clusterwatch.operators.geometry import Centres, Layout
from clusterwatch.operators.points import Block, PointSet, Split, whole
from clusterwatch.operators.sampling import build_candidate_pools, init_kmeans_plus_plus

DEFAULT_SEED = 42


@dataclass(frozen=True)
class StoppingRule:
    """Stop after ``max_iterations``, or once no centre moves by more than ``tolerance``."""

    max_iterations: int
    tolerance: float


QUICK_STOPPING_RULE = StoppingRule(max_iterations=20, tolerance=1e-4)
THOROUGH_STOPPING_RULE = StoppingRule(max_iterations=40, tolerance=1e-5)


@dataclass(frozen=True, eq=False)
class Clustering:
    """Centres with each cluster's size (row count) and cost (sum of squared distances)."""

    centres: Centres
    sizes: np.ndarray
    costs: np.ndarray

    @property
    def n_rows(self) -> int:
        return int(self.sizes.sum())

    @property
    def total_cost(self) -> float:
        return float(self.costs.sum())

    @property
    def mean_cost(self) -> float | None:
        return self.total_cost / self.n_rows if self.n_rows else None


def fit(
    points: PointSet,
    layout: Layout,
    ks: Sequence[int],
    rule: StoppingRule = THOROUGH_STOPPING_RULE,
    seed: int = DEFAULT_SEED,
) -> list[Centres]:
    """Fit one model per entry of ``ks``, each with its own random initialisation.

    A model has k distinct centres, or as many as there are distinct points if that is fewer.
    """
    if min(ks) < 1:
        raise ValueError("k must be at least 1")
    pool = build_candidate_pools(points, layout, max(ks), seed, whole).get(
        0, Block.empty(layout)
    )
    initial = {
        run: fit_block(pool, layout, k, rule, (seed, run)) for run, k in enumerate(ks)
    }
    return list(refine_centres(points, initial, rule).values())


def fit_groups(
    points: PointSet,
    layout: Layout,
    k: int,
    rule: StoppingRule,
    seed: int,
    split: Split,
) -> dict[int, Centres]:
    """Fit one model for each group of points produced by ``split``."""
    pools = build_candidate_pools(points, layout, k, seed, split)
    initial = {
        group: fit_block(pool, layout, k, rule, seed) for group, pool in pools.items()
    }
    return refine_centres(points, initial, rule, split)


def fit_block(
    block: Block, layout: Layout, k: int, rule: StoppingRule, seed: int | Sequence[int]
) -> Centres:
    """Fit a model on a bounded, in-memory block of points."""
    return refine_centres(
        block, {0: init_kmeans_plus_plus(block, layout, k, seed)}, rule
    )[0]


def refine_centres(
    points: PointSet | Block,
    initial: Mapping[int, Centres],
    rule: StoppingRule = THOROUGH_STOPPING_RULE,
    split: Split | None = None,
) -> dict[int, Centres]:
    """Run Lloyd's algorithm from the initial centres, for several models at once.

    Each model trains on all points or, with ``split``, only on the group matching its key. Centre
    order is preserved, and the centre of an empty cluster is left unchanged.
    """
    models, active = dict(initial), dict(initial)
    for _ in range(rule.max_iterations):
        totals = cluster_totals(points, active, split)
        models.update({key: update_centres(active[key], totals[key]) for key in totals})
        active = {
            key: models[key]
            for key in totals
            if max_centre_shift(active[key], models[key]) > rule.tolerance
        }
        if not active:
            break
    return models


def cluster_totals(
    points: PointSet | Block, models: Mapping[int, Centres], split: Split | None = None
) -> dict[int, np.ndarray]:
    """Compute the row count and vector sum of every model's clusters in a single pass."""

    def aggregate_block(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for key, centres, part in _iter_model_blocks(block, models, split):
            yield key, block_totals(part, centres, part.nearest(centres))

    return points.sum(aggregate_block)


def evaluate_models(
    points: PointSet | Block, models: Mapping[int, Centres], split: Split | None = None
) -> dict[int, Clustering]:
    """Compute the sizes and exact costs of every model's clusters in a single pass."""

    def aggregate_block(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for key, centres, part in _iter_model_blocks(block, models, split):
            index, sq_dist = part.assign(centres)
            sizes = np.bincount(index, part.weights, len(centres))
            yield key, np.stack(
                [sizes, np.bincount(index, part.weights * sq_dist, len(centres))]
            )

    totals = points.sum(aggregate_block)
    clusterings = {}
    for key, centres in models.items():
        sizes, costs = totals.get(key, np.zeros((2, len(centres))))
        clusterings[key] = Clustering(centres, sizes.astype(np.int64), costs)
    return clusterings


def block_totals(block: Block, centres: Centres, assignments: np.ndarray) -> np.ndarray:
    """Return one row per centre: its points' total weight, then their weighted vector sum."""
    if patch := block.patch(centres.layout):
        return patch.totals(assignments, len(centres))
    sums = centres.layout.sum_vectors(
        block.points, block.weights, assignments, len(centres)
    )
    return np.column_stack(
        [np.bincount(assignments, block.weights, len(centres)), sums]
    )


def update_centres(centres: Centres, totals: np.ndarray) -> Centres:
    """Move the centre of each non-empty cluster to the mean of its rows."""
    sizes, sums = totals[:, :1], totals[:, 1:]
    means = np.divide(sums, sizes, out=centres.vectors.copy(), where=sizes > 0)
    # Rounding error must not shift the centre of a cluster whose rows are all identical.
    unchanged = np.isclose(means, centres.vectors, rtol=1e-15, atol=0.0)
    return Centres(centres.layout, np.where(unchanged, centres.vectors, means))


def max_centre_shift(before: Centres, after: Centres) -> float:
    return float(np.linalg.norm(after.vectors - before.vectors, axis=1).max())


def _iter_model_blocks(
    block: Block, models: Mapping[int, Centres], split: Split | None
) -> Iterator[tuple[int, Centres, Block]]:
    """Yield each non-empty model's key, its centres and its subset of the block."""
    for key, part in split(block) if split else dict.fromkeys(models, block).items():
        if models.get(key):
            yield key, models[key], part
