"""Bounded samples of a point set, used to initialise cluster centres.

Each round ranks points by importance divided by a uniform random number and keeps the top N
(priority sampling: Duffield, Lund and Thorup, 2007). The sample size is therefore fixed, even
when a few outliers account for nearly all of the importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from clusterwatch.operators.features import FeatureSpace
from clusterwatch.operators.geometry import Centres, Layout
from clusterwatch.operators.points import Block, PointSet, Split, whole

SAMPLING_ROUNDS = 3
CANDIDATES_PER_CENTRE = 6
MIN_CANDIDATES = 96

PIVOTS, PIVOT_CANDIDATES = 32, 2048
MIN_NEIGHBOURHOOD, STRAY_SHARE = 512, 0.03


def sample_kmeans_parallel(
    points: PointSet | Block, layout: Layout, size: int, seed: int, split: Split
) -> dict[int, Block]:
    """Sample about ``size`` distinct points per group, covering dense regions and outliers.

    Each round favours points far from those already sampled (k-means||: Bahmani et al., 2012).
    """
    samples: dict[int, Block] = {}
    for step in range(SAMPLING_ROUNDS):
        centres = _as_centres(samples, layout)
        new_samples = _sample_round(
            points, centres, max(size // SAMPLING_ROUNDS, 1), (seed, step), split
        )
        for group, block in new_samples.items():
            samples[group] = samples[group].joined(block) if group in samples else block
    return samples


def build_candidate_pools(
    points: PointSet | Block, layout: Layout, k: int, seed: int, split: Split
) -> dict[int, Block]:
    """Sample candidates for k centres per group, weighted by the number of rows nearest to each."""
    size = max(CANDIDATES_PER_CENTRE * k, MIN_CANDIDATES)
    pools = sample_kmeans_parallel(points, layout, size, seed, split)
    candidates = _as_centres(pools, layout)

    def count_rows(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for group, part in split(block):
            centres = candidates[group]
            yield group, np.bincount(part.nearest(centres), part.weights, len(centres))[
                None
            ]

    return {
        group: pools[group].with_weights(counts[0])
        for group, counts in points.sum(count_rows).items()
    }


def build_coresets(
    points: PointSet,
    group_stats: Mapping[int, tuple[Centres, float]],
    size: int,
    seed: int,
    split: Split,
) -> dict[int, Block]:
    """Sample up to ``size`` points per group whose weighted cost estimates the group's full cost.

    ``group_stats`` holds each group's mean and the mean squared distance to it. Importance is half
    uniform and half distance-based, so outliers are retained with small weights (lightweight
    coresets: Bachem, Lucic and Krause, 2018).
    """

    def compute_importance(group: int, part: Block) -> np.ndarray:
        mean, mean_cost = group_stats[group]
        sq_dist = mean.sq_dist(part.points, np.zeros(len(part), np.intp))
        return part.weights * (1 + sq_dist / (mean_cost or 1.0))

    def rank(block: Block) -> Iterator[tuple[int, Block, np.ndarray]]:
        for group, part in split(block):
            yield group, part, compute_importance(group, part) / part.uniform(
                seed, group
            )

    samples = {}
    for group, (candidates, priorities) in points.top(rank, size + 1).items():
        sample = candidates[:size]
        cutoff = priorities[size:].sum()
        weight_scale = np.maximum(1.0, cutoff / compute_importance(group, sample))
        samples[group] = sample.with_weights(sample.weights * weight_scale)
    return samples


def build_coreset(points: PointSet, space: FeatureSpace, size: int, seed: int) -> Block:
    """Build a single coreset for all the rows that ``space`` was fitted on."""
    if not space.n_rows:
        return Block.empty(space.layout)
    mean = Centres(space.layout, space.mean_vector[None])
    return build_coresets(
        points, {0: (mean, space.total_scatter / space.n_rows)}, size, seed, whole
    )[0]


def init_kmeans_plus_plus(
    block: Block, layout: Layout, k: int, seed: int | Sequence[int]
) -> Centres:
    """Select up to k distinct points as initial centres using greedy k-means++.

    Each centre is the lowest-cost of a few candidates sampled in proportion to their squared
    distance to the centres already chosen (Arthur and Vassilvitskii, 2007).
    """
    if not len(block):
        return Centres.at(layout, block.points)
    rng = np.random.default_rng(seed)
    points, inverse = np.unique(block.points, axis=0, return_inverse=True)
    weights = np.bincount(inverse, block.weights)
    vectors = layout.vectors(points)
    centred = vectors - np.median(vectors, axis=0)
    sq_norms = np.square(centred).sum(axis=1)

    chosen = []
    min_sq_dists = np.full(len(points), np.inf)
    for _ in range(min(k, len(points))):
        importance = np.maximum(
            weights * min_sq_dists if chosen else weights, np.finfo(float).tiny
        )
        importance[chosen] = 0.0
        candidates = rng.choice(
            len(points), 2 + int(math.log(k)), p=importance / importance.sum()
        )
        sq_dists = (
            sq_norms + sq_norms[candidates, None] - 2 * centred[candidates] @ centred.T
        )
        new_min_sq_dists = np.clip(sq_dists, 0.0, min_sq_dists)
        best = (new_min_sq_dists @ weights).argmin()
        chosen.append(candidates[best])
        min_sq_dists = new_min_sq_dists[best]
    return Centres(layout, vectors[chosen])


def neighbourhoods(layout: Layout, block: Block) -> Iterator[Block]:
    """Partition a block into groups of nearby points. This only affects performance.

    Points are sorted by distance to their nearest pivot. Outliers, which would widen any group's
    bounding box, go into a final group together with the points of undersized groups.
    """
    sample = Block(block.matrix[:: math.ceil(len(block) / PIVOT_CANDIDATES)])
    n_pivots = min(PIVOTS, math.ceil(len(block) / (2 * MIN_NEIGHBOURHOOD)))
    pivots = init_kmeans_plus_plus(
        sample.with_weights(np.ones(len(sample))), layout, n_pivots, 0
    )
    pivot_ids, sq_dists = pivots.assign(block.points)
    is_outlier = sq_dists > np.quantile(sq_dists, 1 - STRAY_SHARE)
    groups = np.where(
        np.bincount(pivot_ids)[pivot_ids] < MIN_NEIGHBOURHOOD, PIVOTS, pivot_ids
    )
    groups[is_outlier] = PIVOTS
    order = np.lexsort([sq_dists, pivot_ids, is_outlier, groups])
    return (
        block[index]
        for index in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)
    )


def _as_centres(pools: Mapping[int, Block], layout: Layout) -> dict[int, Centres]:
    return {group: Centres.at(layout, pool.points) for group, pool in pools.items()}


def _sample_round(
    points: PointSet,
    centres: Mapping[int, Centres],
    n: int,
    seed: Sequence[int],
    split: Split,
) -> dict[int, Block]:
    def rank(block: Block) -> Iterator[tuple[int, Block, np.ndarray]]:
        for group, part in split(block):
            importance = part.weights
            if group in centres:
                importance = importance * part.assign(centres[group])[1]
            is_eligible = importance > 0
            yield group, part[is_eligible], (importance / part.uniform(*seed))[
                is_eligible
            ]

    return {group: block for group, (block, _) in points.top(rank, n).items()}
