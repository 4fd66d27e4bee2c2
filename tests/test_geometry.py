"""Tests that the optimised nearest-centroid search matches brute force on dense vectors."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clusterwatch.operators.geometry import Centres, Layout
from tests import brute_force

LAYOUT = Layout(2, (np.array([2.0, 300.0]), np.array([]), np.array([0.5])))

numbers = st.one_of(
    st.sampled_from([0.0, 1.0, -1.0, 0.1, 2e9, 2e9 + 1, 1e25, 1e-25]),
    st.floats(-1e4, 1e4),
)
point = st.tuples(
    numbers, numbers, st.integers(-1, 2), st.integers(-1, 0), st.integers(-1, 1)
)
points = st.lists(point, min_size=1, max_size=30).map(np.array)


def test_expands_category_codes_to_scaled_one_hot_vectors():
    vectors = LAYOUT.vectors(
        np.array([[7, 8, 1, 0, 0], [7, 8, 2, 0, 1], [7, 8, -1, -1, -1.0]])
    )
    assert vectors.tolist() == [[7, 8, 0, 300, 0.5], [7, 8, 0, 0, 0], [7, 8, 0, 0, 0]]


@settings(deadline=None, max_examples=300)
@given(points, points)
def test_nearest_is_exact_and_breaks_ties_by_lowest_index(rows, centroid_points):
    centroids = Centres(LAYOUT, LAYOUT.vectors(centroid_points))
    exact_dists = np.column_stack(
        [
            centroids.sq_dist(rows, np.full(len(rows), index))
            for index in range(len(centroids))
        ]
    )
    dense_dists = brute_force.sq_dists(LAYOUT.vectors(rows), centroids.vectors)
    np.testing.assert_allclose(exact_dists, dense_dists, rtol=1e-12)
    assert centroids.nearest(rows).tolist() == exact_dists.argmin(axis=1).tolist()


def test_assignment_is_independent_of_batch_size_and_memory_layout():
    rng = np.random.default_rng(0)
    rows = rng.lognormal(0, 3, (3000, 38))
    centroids = Centres(Layout(38), rng.lognormal(0, 3, (200, 38)))
    indices, sq_dist = centroids.assign(rows)
    for i in (0, 1, 655, 2999):
        assert centroids.assign(rows[[i]]) == (indices[i], sq_dist[i])
    assert (centroids.assign(np.asfortranarray(rows))[1] == sq_dist).all()


def test_closest_returns_distinct_indices_sorted_by_distance():
    centroids = Centres(Layout(1), np.array([[5.0], [1.0], [1.0], [2.5]]))
    indices, sq_dist = centroids.closest(np.array([[0.0]]), 9)
    assert indices.tolist() == [[1, 2, 3, 0]]
    assert sq_dist.tolist() == [[1, 1, 6.25, 25]]
