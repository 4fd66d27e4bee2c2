"""Bisecting k-means that retains the cluster tree, so one fit gives coarse and fine clusters.

``pyspark.ml.clustering.BisectingKMeans`` exposes only the leaves and may return fewer than k.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clusterwatch.operators import kmeans
from clusterwatch.operators.features import FeatureSpace, FeatureSpec
from clusterwatch.operators.geometry import Centres
from clusterwatch.operators.kmeans import DEFAULT_SEED, THOROUGH_STOPPING_RULE
from clusterwatch.operators.model import feature_points
from clusterwatch.operators.patches import Patch
from clusterwatch.operators.points import Block, PointSet
from clusterwatch.operators.sampling import build_coresets
from clusterwatch.operators.scoring import Scorer

INIT_SAMPLE_SIZE = 512

# A split has converged once its centres shift by at most this fraction of the rows' RMS distance
# to them. Reassigning rows can then reduce the cost by about 4% at most.
CONVERGENCE_TOLERANCE = 0.01

# At or above this fraction of a block, assigning all its points is faster than copying the subset.
MIN_PATCH_FRACTION = 0.1


@dataclass
class Node:
    """A cluster. Once split, it routes each point to the child with the nearest centre in ``sides``."""

    path: str
    mean: Centres
    n_rows: float
    n_points: float
    cost: float
    sides: Centres | None = None
    children: list[int] = field(default_factory=list)


@dataclass
class Tree:
    """A cluster tree with nodes indexed by ID. The root is node 0."""

    nodes: list[Node]

    def leaves(self) -> list[int]:
        return [node_id for node_id, node in enumerate(self.nodes) if not node.children]

    def descend(
        self, points: np.ndarray, leaves: Iterable[int], patch: Patch | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the leaf ID and point indices for each of ``leaves`` that receives any points.

        Passing the points' ``patch`` resolves most splits without checking individual points.
        """
        paths = [self.nodes[leaf].path for leaf in leaves]
        path_prefixes = {
            path[:length] for path in paths for length in range(len(path) + 1)
        }
        stack = [(0, np.arange(len(points)))]
        while stack:
            node_id, indices = stack.pop()
            node = self.nodes[node_id]
            if not len(indices) or node.path not in path_prefixes:
                continue
            if node.children:
                assignments = _assign_nearest_child(node.sides, points, indices, patch)
                stack += [
                    (child, indices[assignments == bit])
                    for bit, child in enumerate(node.children)
                ]
            else:
                yield node_id, indices

    def split(self, leaves: Iterable[int], block: Block) -> Iterator[tuple[int, Block]]:
        patch = block.patch(self.nodes[0].mean.layout)
        for leaf, indices in self.descend(block.points, leaves, patch):
            yield leaf, block if len(indices) == len(block) else block[indices]


def bisect(
    df: DataFrame, spec: FeatureSpec, n_leaves: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster valid rows, adding the leaf's ``path`` of 0s and 1s and ``sq_dist`` to its mean.

    Produces fewer than ``n_leaves`` leaves only if no leaf contains two distinct points.
    """
    with feature_points(df, spec) as (space, points):
        tree = _grow_tree(points, space, n_leaves, seed)
    paths = [node.path for node in tree.nodes]
    layout = space.layout

    def assign_leaves(points: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        leaves = np.empty(len(points), int)
        sq_dist = np.empty(len(points))
        use_patch = Patch.suits(layout, len(points))
        patch = (
            Patch(layout, np.asfortranarray(points), np.ones(len(points)))
            if use_patch
            else None
        )
        for leaf, indices in tree.descend(points, tree.leaves(), patch):
            leaves[indices] = leaf
            sq_dist[indices] = tree.nodes[leaf].mean.sq_dist(
                points[indices], np.zeros_like(indices)
            )
        return pa.array(paths).take(leaves), sq_dist

    return Scorer(space.point(), "path STRING, sq_dist DOUBLE", assign_leaves).apply(df)


def _assign_nearest_child(
    centres: Centres, points: np.ndarray, indices: np.ndarray, patch: Patch | None
) -> np.ndarray:
    """Return the index of the nearest child centre for each point at ``indices``."""
    if patch and len(indices) >= MIN_PATCH_FRACTION * len(points):
        return patch.nearest(centres)[indices]
    return centres.nearest(points[indices])


def _grow_tree(points: PointSet, space: FeatureSpace, n_leaves: int, seed: int) -> Tree:
    """Repeatedly split the highest-cost half of the leaves, up to ``n_leaves`` leaves.

    All splits in a round share the same passes over the data.
    """
    mean = Centres(space.layout, space.mean_vector[None])
    cost = space.total_scatter
    tree = Tree(
        [Node("", mean, space.n_rows, n_points=math.inf if cost else 1, cost=cost)]
    )
    while True:
        leaves = tree.leaves()
        divisible = [leaf for leaf in leaves if tree.nodes[leaf].n_points > 1]
        divisible.sort(key=lambda leaf: -tree.nodes[leaf].cost)
        to_split = divisible[: min(len(leaves) // 2 + 1, n_leaves - len(leaves))]
        if not to_split:
            return tree
        nodes = {leaf: tree.nodes[leaf] for leaf in to_split}
        moments = {
            leaf: (node.mean, node.cost / node.n_rows) for leaf, node in nodes.items()
        }
        samples = build_coresets(
            points, moments, INIT_SAMPLE_SIZE, seed, partial(tree.split, to_split)
        )
        initial_centres = {
            leaf: kmeans.fit_block(
                sample, space.layout, 2, THOROUGH_STOPPING_RULE, (seed, leaf)
            )
            for leaf, sample in samples.items()
        }
        _split_leaves(points, tree, initial_centres)


def _split_leaves(
    points: PointSet, tree: Tree, active_splits: dict[int, Centres]
) -> None:
    """Run 2-means on each leaf in ``active_splits`` and add the resulting children to the tree."""

    def aggregate_block(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        # Aggregate all of the block's child clusters at once. Other points go to dummy centre 0.
        layout = tree.nodes[0].mean.layout
        patch = block.patch(layout)
        vectors = np.zeros((1, layout.width))
        leaf_slices = {}
        assignments = np.zeros(len(block), np.intp)
        for leaf, indices in tree.descend(block.points, active_splits, patch):
            centres = active_splits[leaf]
            assignments[indices] = len(vectors) + _assign_nearest_child(
                centres, block.points, indices, patch
            )
            leaf_slices[leaf] = slice(len(vectors), len(vectors) + len(centres))
            vectors = np.vstack([vectors, centres.vectors])
        if leaf_slices:
            centres = Centres(layout, vectors)
            n_points = np.bincount(assignments, minlength=len(centres))
            costs = np.bincount(
                assignments,
                block.weights * centres.sq_dist(block.points, assignments),
                len(centres),
            )
            totals = np.column_stack(
                [n_points, costs, kmeans.block_totals(block, centres, assignments)]
            )
            yield from (
                (leaf, totals[leaf_slice]) for leaf, leaf_slice in leaf_slices.items()
            )

    for iterations_left in reversed(range(THOROUGH_STOPPING_RULE.max_iterations)):
        for leaf, totals in points.sum(aggregate_block).items():
            centres = active_splits.pop(leaf)
            means = kmeans.update_centres(centres, totals[:, 2:])
            n_points, costs, n_rows = totals[:, :3].T
            sq_shifts = np.square(means.vectors - centres.vectors).sum(axis=1)
            if (
                iterations_left
                and sq_shifts.max()
                > CONVERGENCE_TOLERANCE**2 * costs.sum() / n_rows.sum()
            ):
                active_splits[leaf] = means
            elif np.count_nonzero(n_rows) < 2:
                tree.nodes[leaf].n_points = 1
            else:
                parent = tree.nodes[leaf]
                scatter = np.maximum(costs - n_rows * sq_shifts, 0.0)
                parent.sides = centres
                for bit, child_stats in enumerate(zip(n_rows, n_points, scatter)):
                    mean = Centres(means.layout, means.vectors[[bit]])
                    parent.children.append(len(tree.nodes))
                    tree.nodes.append(Node(f"{parent.path}{bit}", mean, *child_stats))
        if not active_splits:
            return
