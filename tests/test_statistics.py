"""Tests that sketches stay within their error bounds and PCA matches a direct SVD."""

import numpy as np
import pytest

from clusterwatch.operators.distributions import quantiles
from clusterwatch.plans import statistics
from clusterwatch.plans.calibration import approx_distance_quantiles
from clusterwatch.sources.schema import FEATURES, NUMERICS
from clusterwatch.workspace import setting
from tests import brute_force
from tests.comparing import to_sorted_pandas


def assert_rank_within(values, estimate, quantile, relative_error):
    """Assert that the estimate is one of the values and within the quantile's rank error bound."""
    ranks = 1 + np.flatnonzero(np.isclose(np.sort(values), estimate, rtol=1e-9, atol=0))
    assert (
        np.abs(ranks - quantile * len(values)).min() <= relative_error * len(values) + 1
    )


@pytest.fixture(scope="module")
def by_label(traffic):
    labels = traffic.archive.label.to_numpy()
    return {label: traffic.archive[labels == label] for label in set(labels)}


def test_feature_quantiles(spark, data_dir, traffic, by_label):
    report = statistics.approx_feature_quantiles(spark, data_dir).collect()
    assert len(report) == len(NUMERICS) * traffic.archive.label.nunique(dropna=False)
    for row in report:
        values = by_label[row.label][row.feature]
        assert row.n == len(values)
        for quantile, estimate in [(0.01, row.p01), (0.5, row.p50), (0.99, row.p99)]:
            assert_rank_within(values, estimate, quantile, 0.001)


def test_distance_quantiles(spark, data_dir, traffic):
    _, distances = brute_force.nearest(traffic.mixed, traffic.profile_vectors)
    report = sorted(approx_distance_quantiles(spark, data_dir).collect())
    assert [row.quantile for row in report] == ["p50", "p90", "p99", "p999"]
    for row, quantile in zip(report, [0.5, 0.9, 0.99, 0.999]):
        assert row.n_rows == len(distances)
        assert_rank_within(distances, row.threshold, quantile, 0.0001)


def test_quantiles_are_exact_when_group_spans_many_partitions(spark):
    df = spark.range(1, 3001, 1, 20).selectExpr(
        "if(id > 2990, 'few', NULL) AS label", "id"
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", "23"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        actual = quantiles(
            df, "id", {"low": 0, "middle": 0.5, "high": 1}, ["label"]
        ).collect()
    assert set(actual) == {(None, 2990, 1, 1495, 2990), ("few", 10, 2991, 2995, 3000)}


def test_distinct_points(spark, data_dir, traffic, by_label):
    report = statistics.approx_distinct_points(spark, data_dir).collect()
    assert len(report) == 1 + traffic.archive.label.nunique(dropna=False)
    for row in report:
        group_rows = traffic.archive if row.level == "all" else by_label[row.label]
        exact_count = len(group_rows.drop_duplicates(list(FEATURES)))
        assert row.n == len(group_rows)
        assert 1 <= row.n_points <= row.n
        assert abs(row.n_points - exact_count) <= max(2, 0.05 * exact_count)


def test_principal_components(spark, data_dir, traffic):
    projected = to_sorted_pandas(
        statistics.principal_component_projection(spark, data_dir), "conn_id"
    )
    centred = traffic.scaled - traffic.scaled.mean(axis=0)
    expected = centred @ np.linalg.svd(centred, full_matrices=False).Vh[:3].T
    actual = projected[["pc1", "pc2", "pc3"]].to_numpy()
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-7)
    residual = np.square(centred).sum(axis=1) - np.square(expected).sum(axis=1)
    np.testing.assert_allclose(projected.residual, residual, atol=1e-7)
    assert (projected.residual >= 0).all()
