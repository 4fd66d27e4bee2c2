"""Anomaly detection using a clustering model and a distance threshold."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from clusterwatch.operators import kmeans
from clusterwatch.operators.features import FeatureSpace, FeatureSpec
from clusterwatch.operators.kmeans import DEFAULT_SEED
from clusterwatch.operators.model import ClusterModel, feature_points
from clusterwatch.operators.outliers import farthest_points, weighted_nth_largest
from clusterwatch.operators.points import PointSet, build_row_entries
from clusterwatch.operators.quality import unusable_rows, usable_rows
from clusterwatch.sources.outputs import has_committed_files, write_if_absent
from clusterwatch.sources.small import create_small_df

DEFAULT_K = 180
DEFAULT_TOP_N = 100

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Detector:
    """Flags rows whose squared distance to the nearest centre is at least ``threshold``.

    The threshold is None if it was computed from empty input, in which case nothing is flagged.
    """

    model: ClusterModel
    threshold: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        spec: FeatureSpec,
        k: int = DEFAULT_K,
        top_n: int = DEFAULT_TOP_N,
        seed: int = DEFAULT_SEED,
    ) -> Detector:
        """Cluster valid rows and set the threshold to the ``top_n``-th largest squared distance."""
        with feature_points(df, spec) as (space, points):
            [centres] = kmeans.fit(points, space.layout, [k], seed=seed)
            outliers, sq_dists = farthest_points(points, centres, top_n)
        threshold = weighted_nth_largest(sq_dists, outliers.weights, top_n)
        return cls(ClusterModel.numbered(space, centres), threshold)

    @classmethod
    def calibrate(
        cls, model: ClusterModel, df: DataFrame, top_n: int = DEFAULT_TOP_N
    ) -> Detector:
        """Compute the threshold from valid rows without refitting the model's centres."""
        points = PointSet.once(build_row_entries(df, model.space.point()))
        outliers, sq_dists = farthest_points(points, model.centres, top_n)
        return cls(model, weighted_nth_largest(sq_dists, outliers.weights, top_n))

    def score(self, df: DataFrame) -> DataFrame:
        """Return valid rows with their cluster, ``sq_dist``, ``threshold`` and ``is_anomaly``."""
        assigned_df = self.model.assign(usable_rows(df, self.model.space.spec.columns))
        threshold = lit(self.threshold).cast("double")
        is_anomaly = coalesce(col("sq_dist") >= threshold, lit(False))
        return assigned_df.withColumns(
            {"threshold": threshold, "is_anomaly": is_anomaly}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all scoring state as a single Parquet row, so the write is atomic."""
        if has_committed_files(spark, path):
            raise FileExistsError(path)
        model = self.model
        row = (self.threshold, model.id_column, model.ids, list(model.centroids))
        schema = (
            f"threshold DOUBLE, id_column STRING, ids ARRAY<{model.id_type}>, "
            "centroids ARRAY<ARRAY<DOUBLE>>, feature_space STRING"
        )
        create_small_df(spark, [(*row, model.space.to_json())], schema).write.parquet(
            path, "append"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Detector:
        table = spark.read.parquet(path).toArrow()
        [row] = table.to_pylist()
        space = FeatureSpace.from_json(row["feature_space"])
        ids = table["ids"][0].values.to_numpy()
        centroids = np.array(row["centroids"]).reshape(len(ids), space.layout.width)
        return cls(
            ClusterModel(space, centroids, ids, row["id_column"]), row["threshold"]
        )

    @classmethod
    def load_or_build(
        cls, spark: SparkSession, path: str, build: Callable[[], Detector]
    ) -> Detector:
        """Load the detector from ``path``, building and saving it first if it does not exist."""
        if not has_committed_files(spark, path):
            build().save(spark, path)
        return cls.load(spark, path)


def find_anomalies(
    df: DataFrame,
    spec: FeatureSpec,
    output_dir: str,
    k: int = DEFAULT_K,
    top_n: int = DEFAULT_TOP_N,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a detector on ``df`` and flag the most anomalous rows in the same data.

    Writes three directories under ``output_dir``: ``unusable`` (rows with a null or non-finite
    feature), ``detector`` (encoding, centroids and threshold) and ``anomalies`` (the flagged rows,
    with exactly the input columns). Completed outputs are reused, so a rerun with the same
    ``output_dir`` resumes the previous run. Returns the flagged rows with ``sq_dist``,
    ``threshold`` and ``centroid``.
    """
    write_if_absent(unusable_rows(df, spec.columns), f"{output_dir}/unusable")
    valid_df = usable_rows(df, spec.columns)
    detector = Detector.load_or_build(
        df.sparkSession,
        f"{output_dir}/detector",
        lambda: Detector.fit(valid_df, spec, k, top_n, seed),
    )
    model = detector.model
    threshold = lit(detector.threshold).cast("double")
    anomalies_df = (
        model.assign(valid_df)
        .filter(col("sq_dist") >= threshold)
        .drop("cluster", "sq_dist")
    )
    scored_df = model.assign(write_if_absent(anomalies_df, f"{output_dir}/anomalies"))
    top_anomaly = scored_df.orderBy(desc("sq_dist")).first()
    log.info("threshold %s; most unusual row: %s", detector.threshold, top_anomaly)
    return model.with_centroid(scored_df.withColumn("threshold", threshold)).drop(
        "cluster"
    )
