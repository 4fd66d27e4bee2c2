"""Tests for k-means and its underlying data passes."""

from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from clusterwatch.operators import kmeans
from clusterwatch.operators import points as points_module
from clusterwatch.operators.detector import Detector
from clusterwatch.operators.features import FeatureSpec
from clusterwatch.operators.mixture import flag_least_likely
from clusterwatch.operators.model import ClusterModel, feature_points
from clusterwatch.operators.points import whole
from clusterwatch.operators.sampling import build_coreset
from clusterwatch.plans.traffic import MIXED_SPEC, archive
from clusterwatch.sources.small import create_small_df
from tests.comparing import assert_close

XY_SPEC = FeatureSpec(("x", "y"), scaled=False)
SCHEMA = "planted INT, x DOUBLE, y DOUBLE"


@pytest.fixture(scope="module")
def blobs(spark):
    """Generate synthetic clusters nested at three scales, one made entirely of duplicate rows."""
    rng = np.random.default_rng(1)
    rows = [(0, 0.0, 0.0)] * 600
    for true_cluster, mean in enumerate([300, 1e5, 1e5 + 300, 2e9], start=1):
        rows += [(true_cluster, *xy) for xy in rng.normal(mean, 1, (300, 2))]
    return create_small_df(spark, rows, SCHEMA)


def test_recovers_ground_truth_clusters(blobs):
    assignments = ClusterModel.fit(blobs, XY_SPEC, 5).assign(blobs).collect()
    assert len({row.cluster for row in assignments}) == 5
    assert len({(row.planted, row.cluster) for row in assignments}) == 5


def test_seeded_fit_is_independent_of_partitioning(blobs, monkeypatch):
    expected = ClusterModel.fit(blobs.coalesce(1), XY_SPEC, 6)
    monkeypatch.setattr(points_module, "MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(points_module, "POINTS_PER_BLOCK", 50)
    monkeypatch.setattr(points_module, "MAX_UNMERGED_TASKS", 2)
    assert_close(
        ClusterModel.fit(blobs.repartition(5), XY_SPEC, 6).centroids, expected.centroids
    )


def test_large_fit_shuffles_once_and_sizes_partitions_by_row_count(
    blobs, monkeypatch, capsys
):
    monkeypatch.setattr(points_module, "MAX_ROWS_PER_TASK", 200)
    with feature_points(blobs.union(blobs.filter("x < -1")), XY_SPEC) as (_, points):
        points.frame.select("data").explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        assert points.frame.select(spark_partition_id()).distinct().count() == 9


def test_fit_is_unaffected_by_task_retries_and_cache_loss(blobs):
    def fail_first_attempt(block):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return whole(block)

    with feature_points(blobs, XY_SPEC) as (space, points):
        expected = kmeans.fit_groups(
            points, space.layout, 5, kmeans.QUICK_STOPPING_RULE, 1, whole
        )
        points.frame.unpersist(blocking=True)
        actual = kmeans.fit_groups(
            points, space.layout, 5, kmeans.QUICK_STOPPING_RULE, 1, fail_first_attempt
        )
    assert_close(actual[0].vectors, expected[0].vectors)


def test_centroids_are_exact_when_k_exceeds_distinct_points(spark):
    df = create_small_df(
        spark, [(0, 0.1, 0.7)] * 3 + [(1, 0.3, 1e9)] * 7 + [(2, 0.3, 0.7)], SCHEMA
    )
    model = ClusterModel.fit(df, FeatureSpec(("x", "y")), 10)
    flagged = model.farthest(df, 100)
    assert len(model.centroids) == 3
    assert (flagged.threshold, flagged.rows.count()) == (0.0, 11)


def test_k_must_be_positive(blobs):
    with pytest.raises(ValueError, match="at least 1"):
        ClusterModel.fit(blobs, XY_SPEC, 0)


def test_training_cost_does_not_exceed_mllib(spark, stored_tables):
    df = archive(spark, str(stored_tables / "sf0.001"))
    model = ClusterModel.fit(df, MIXED_SPEC, 60)
    [cost] = model.assign(df).agg(F.sum("sq_dist")).first()
    features_df = df.select(array_to_vector(model.space.vector()).alias("features"))
    assert (
        cost
        <= KMeans(k=60, maxIter=40, tol=1e-5, seed=1)
        .fit(features_df)
        .summary.trainingCost
    )


def test_coreset_weights_approximate_row_count_and_cache_is_released(blobs):
    with feature_points(blobs, XY_SPEC) as (space, points):
        coreset = build_coreset(points, space, 300, seed=3)
        assert points.frame.storageLevel.useMemory
    assert not points.frame.is_cached
    assert len(coreset) == 300
    assert coreset.weights.sum() == pytest.approx(1800, rel=0.15)
    assert coreset.weights.max() == 600


def test_flags_all_rows_tied_at_threshold(spark):
    df = create_small_df(
        spark, [(0, x, 0.0) for x in (3.0, 2.0, -2.0, 2.0, 1.0)], SCHEMA
    )
    origin_model = ClusterModel.fit(df, XY_SPEC, 1).moved_to(np.zeros((1, 2)))
    flagged = origin_model.farthest(df, 2)
    assert flagged.threshold == Detector.calibrate(origin_model, df, 2).threshold == 4
    assert sorted(row.sq_dist for row in flagged.rows.collect()) == [4, 4, 4, 9]
    assert Detector.calibrate(origin_model, df, 100).threshold == 1


def test_detector_save_load_preserves_scores(spark, blobs, tmp_path):
    detector = Detector.fit(blobs, FeatureSpec(("x", "y")), k=5, top_n=10)
    detector.save(spark, str(tmp_path))
    scores = detector.score(blobs).collect()
    assert Counter(
        Detector.load(spark, str(tmp_path)).score(blobs).collect()
    ) == Counter(scores)
    assert sum(row.is_anomaly for row in scores) == 10
    with pytest.raises(FileExistsError):
        detector.save(spark, str(tmp_path))


def test_mixture_model_flags_local_outlier_near_low_variance_cluster(spark):
    rng = np.random.default_rng(2)
    low_variance_rows = [(0, *xy) for xy in rng.normal(0, 1, (2000, 2))]
    high_variance_rows = [(1, *xy) for xy in rng.normal(100, 10, (2000, 2))]
    df = create_small_df(
        spark, [*low_variance_rows, *high_variance_rows, (2, 9.0, 9.0)], SCHEMA
    )
    farthest_df = ClusterModel.fit(df, XY_SPEC, 2).farthest(df, 1).rows
    assert [row.planted for row in farthest_df.collect()] == [1]
    assert [
        row.planted for row in flag_least_likely(df, ("x", "y"), 3, 1).rows.collect()
    ] == [2]
