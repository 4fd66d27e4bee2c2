"""Tests that patches of nearby points prune distant centroids and match exhaustive search."""

import numpy as np
import pytest
from hypothesis import given, settings

from clusterwatch.operators import kmeans
from clusterwatch.operators import points as points_module
from clusterwatch.operators.features import FeatureSpec
from clusterwatch.operators.geometry import Centres, Layout
from clusterwatch.operators.model import feature_points
from clusterwatch.operators.patches import Patch
from clusterwatch.sources.small import create_small_df
from tests.test_geometry import LAYOUT, points


@settings(deadline=None, max_examples=300)
@given(points, points)
def test_patch_matches_exhaustive_search(rows, centroid_points):
    centroids = Centres.at(LAYOUT, centroid_points)
    weights = np.arange(1.0, len(rows) + 1)
    patch = Patch(LAYOUT, rows, weights)
    assignments = centroids.nearest(rows)
    assert patch.nearest(centroids).tolist() == assignments.tolist()

    totals = patch.totals(assignments, len(centroids))
    expected_sums = LAYOUT.sum_vectors(rows, weights, assignments, len(centroids))
    tolerance = 1e-14 * weights @ np.abs(LAYOUT.vectors(rows))
    assert (
        totals[:, 0].tolist()
        == np.bincount(assignments, weights, len(centroids)).tolist()
    )
    assert (np.abs(totals[:, 1:] - expected_sums) <= tolerance).all()


def test_cached_blocks_prune_most_centroids(spark):
    rng = np.random.default_rng(0)
    cluster_means = rng.uniform(0, 10_000, (10, 2))
    rows = cluster_means[rng.integers(0, 10, 12_000)] + rng.normal(0, 1, (12_000, 2))
    df = create_small_df(spark, rows.tolist(), "x DOUBLE, y DOUBLE")
    with feature_points(df, FeatureSpec(("x", "y"), scaled=False)) as (space, cached):
        centroids = Centres(space.layout, rows[:300])

        def count_pairs(block):
            n_candidates = len(block.patch(centroids.layout).candidates(centroids))
            yield 0, np.array([[len(block) * n_candidates]], float)

        [[n_pairs]], totals = (
            cached.sum(count_pairs)[0],
            kmeans.cluster_totals(cached, {0: centroids})[0],
        )
    assignments = centroids.nearest(rows)
    expected_sums = space.layout.sum_vectors(
        rows, np.ones(len(rows)), assignments, len(centroids)
    )
    assert totals[:, 0].tolist() == np.bincount(assignments).tolist()
    np.testing.assert_allclose(totals[:, 1:], expected_sums, rtol=1e-12)
    assert n_pairs < 0.2 * len(rows) * len(centroids)


@pytest.mark.parametrize("n_groups", [1, 2, 16, 17, 300])
def test_aggregation_skips_sort_for_small_group_counts(n_groups):
    sorted_sizes = []

    class ArgsortSpy(np.ndarray):
        def argsort(self, *args, **kwargs):
            sorted_sizes.append(len(self))
            return np.asarray(self).argsort(*args, **kwargs)

    rng, layout = np.random.default_rng(1), Layout(3)
    rows = rng.uniform(0, 1, (900, 3)) * [1, 0, 5] + 2
    weights = rng.uniform(1, 9, 900)
    group_ids = 299 - np.arange(900) % n_groups
    totals = Patch(layout, rows, weights).totals(group_ids.view(ArgsortSpy), 310)
    np.testing.assert_allclose(
        totals[:, 0], np.bincount(group_ids, weights, 310), rtol=1e-12
    )
    expected_sums = layout.sum_vectors(rows, weights, group_ids, 310)
    np.testing.assert_allclose(totals[:, 1:], expected_sums, rtol=1e-12)
    assert sorted_sizes == ([900] if n_groups > 16 else [])


def test_large_cache_sorts_points_by_category_and_sparsity_pattern(spark, monkeypatch):
    n_rows = 1000
    monkeypatch.setattr(points_module, "MIN_ORDERED_ROWS", 10)
    df = spark.range(n_rows).selectExpr(
        "id + 1 AS x", "id % 2 AS y", "string(id % 3) AS kind"
    )

    def summarise_block(block):
        sort_keys = 2 * block.points[:, 2] + (block.points[:, 1] != 0)
        yield 0, np.array(
            [[block.weights.sum(), np.count_nonzero(np.diff(sort_keys) < 0)]]
        )

    with feature_points(df, FeatureSpec(("x", "y"), ("kind",))) as (_, cached):
        assert cached.sum(summarise_block)[0].tolist() == [[n_rows, 0]]
