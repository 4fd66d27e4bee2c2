"""Assertion helpers shared across test modules."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests import brute_force


def close_to(expected):
    return pytest.approx(expected, rel=1e-8, abs=1e-9)


def assert_close(actual, expected):
    np.testing.assert_allclose(actual, expected, rtol=1e-8, atol=1e-9)


def to_sorted_pandas(df, *columns):
    """Convert a Spark DataFrame to pandas, sorted by ``columns``."""
    return df.toArrow().to_pandas().sort_values(list(columns)).reset_index(drop=True)


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(conn.sql(query))


def assert_same_rows(df, expected):
    """Assert that ``df`` matches the Arrow table's columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_list_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        non_list_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            assert_close(actual_col.to_numpy(), expected_col.to_numpy())
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_valid_centres(vectors, centroids, k):
    """Assert that there are ``k`` distinct centroids and that they are near their cluster means.

    ``k`` is capped at the number of distinct vectors. Return the cluster assignments and squared
    distances.
    """
    centroid_matrix = brute_force.matrix(centroids)
    assert len(centroid_matrix) == min(k, len(np.unique(vectors, axis=0)))
    assert len(centroid_matrix) == len(np.unique(centroid_matrix, axis=0))
    assignments, distances = brute_force.nearest(vectors, centroid_matrix)
    assert (
        brute_force.within_cluster_sum_of_squares(vectors, assignments)
        >= 0.95 * distances.sum() - 1e-9
    )
    return assignments, distances


def assert_equal_vectors_agree(vectors, results):
    """Assert that rows with identical vectors have identical results."""
    _, first_indices, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    results = np.asarray(results)
    assert (results == results[first_indices][inverse]).all()


def assert_flagged_consistently(flagged, vectors, n_rows):
    """Check centroid-independent invariants for rows at or above the 100th largest distance."""
    [threshold] = flagged.threshold.unique()
    assert len(flagged) >= min(100, n_rows)
    assert flagged.sq_dist.min() == threshold
    assert (flagged.sq_dist > threshold).sum() < 100
    centroids = brute_force.matrix(flagged.centroid)
    assert_close(flagged.sq_dist, np.square(vectors - centroids).sum(axis=1))
    assert_close(
        flagged.sq_dist, brute_force.nearest(vectors, np.unique(centroids, axis=0))[1]
    )
