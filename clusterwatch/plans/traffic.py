"""Shared inputs for the traffic jobs.

*The archive* is the labelled ``connections`` table that models are fitted on. *Live* traffic is
``live_connections``, in which a connection may be delivered more than once. *Profiles* are the
manually maintained centroids in ``traffic_profiles``. A record is *valid* (usable) if its 41
features are all non-null and finite.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clusterwatch.operators.detector import Detector
from clusterwatch.operators.features import FeatureSpace, FeatureSpec
from clusterwatch.operators.model import ClusterModel
from clusterwatch.operators.quality import usable_rows
from clusterwatch.sources.schema import CATEGORIES, FEATURES, NUMERICS
from clusterwatch.sources.tables import read_table

RAW_SPEC = FeatureSpec(NUMERICS, scaled=False)
SCALED_SPEC = FeatureSpec(NUMERICS)
MIXED_SPEC = FeatureSpec(NUMERICS, CATEGORIES)


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid archive connections."""
    return usable_rows(read_table(spark, data_dir, "connections"), FEATURES)


def read_valid_live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid live records, including duplicate deliveries."""
    return usable_rows(read_table(spark, data_dir, "live_connections"), FEATURES)


def read_live_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec
) -> DataFrame:
    """Read ``conn_id`` and the feature columns of valid live connections, dropping duplicates."""
    return (
        read_valid_live_records(spark, data_dir)
        .select("conn_id", *spec.columns)
        .distinct()
    )


def deduplicate_connections(df: DataFrame) -> DataFrame:
    """Deduplicate by ``conn_id``. Calling this after scoring shuffles fewer columns."""
    return df.dropDuplicates(["conn_id"])


def read_valid_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid traffic profiles."""
    return usable_rows(read_table(spark, data_dir, "traffic_profiles"), FEATURES)


def build_profile_model(spark: SparkSession, data_dir: str) -> ClusterModel:
    """Build a model with the profiles as centroids in the archive's mixed feature space."""
    space = FeatureSpace.fit(archive(spark, data_dir), MIXED_SPEC)
    return ClusterModel.from_table(
        space, read_valid_profiles(spark, data_dir), "profile_id"
    )


def profile_detector(spark: SparkSession, data_dir: str) -> Detector:
    """Build a profile detector whose threshold is the archive's 100th largest squared distance."""
    return Detector.calibrate(
        build_profile_model(spark, data_dir), archive(spark, data_dir)
    )


def load_or_create_profile_detector(
    spark: SparkSession, data_dir: str, output: str
) -> Detector:
    """Load the profile detector from ``output``, building and saving it on the first run.

    This keeps a resumed job's scores consistent with earlier runs and avoids rereading the archive.
    """
    build_detector = partial(profile_detector, spark, data_dir)
    return Detector.load_or_build(spark, f"{output}/detector", build_detector)


def load_or_create_profile_model(
    spark: SparkSession, data_dir: str, output: str
) -> ClusterModel:
    """Load or create a model like :func:`load_or_create_profile_detector`, without a threshold."""

    def build_detector() -> Detector:
        return Detector(build_profile_model(spark, data_dir), threshold=None)

    return Detector.load_or_build(spark, f"{output}/profiles", build_detector).model


def assign_archive_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid archive connections with their nearest ``profile_id`` and ``sq_dist``."""
    return build_profile_model(spark, data_dir).assign(archive(spark, data_dir))
