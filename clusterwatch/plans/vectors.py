"""Feature engineering jobs that turn valid connections into vectors, one table per step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from clusterwatch.functions.columns import typed_array, double_literal, quoted
from clusterwatch.operators.features import FeatureSpace, FeatureSpec
from clusterwatch.operators.ranking import numbered
from clusterwatch.operators.tasks import compiled_separately
from clusterwatch.plans.traffic import (
    MIXED_SPEC,
    SCALED_SPEC,
    archive,
    read_live_features,
)
from clusterwatch.sources.schema import CATEGORIES
from clusterwatch.workspace import new_scratch_path


def assemble_numeric_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each connection's numeric features into an unscaled vector, keeping its label."""
    archive_df = archive(spark, data_dir)
    spec = FeatureSpec.excluding(
        archive_df, ["conn_id", "host_id", "started_at", *CATEGORIES, "label"]
    )
    return archive_df.select(
        "conn_id", "label", typed_array(map(quoted, spec.numerics)).alias("features")
    )


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric features to unit standard deviation, without centring."""
    archive_df = archive(spark, data_dir)
    space = FeatureSpace.fit(archive_df, SCALED_SPEC)
    scaled_exprs = [
        f"{quoted(name)} * {double_literal(scale)} AS {quoted(name)}"
        for name, scale in zip(SCALED_SPEC.numerics, space.scales)
    ]
    return archive_df.selectExpr("conn_id", *scaled_exprs)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each category's values from 0 by descending frequency, breaking ties bytewise."""
    values_df = archive(spark, data_dir).unpivot(
        [], list(CATEGORIES), "feature", "value"
    )
    counts_df = values_df.groupBy("feature", "value").agg(count("*").alias("n"))
    ranked_df = numbered(counts_df, [desc("n"), "value"], groups=["feature"])
    return ranked_df.select(
        *counts_df.columns, (col("position") - 1).alias("value_index")
    )


def one_hot_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each connection's categorical features as indexes and one-hot vectors."""
    archive_df = archive(spark, data_dir)
    space = FeatureSpace.fit(archive_df, FeatureSpec((), CATEGORIES, scaled=False))
    encoded_cols = []
    for name in CATEGORIES:
        encoded_cols.append(space.code(name).alias(f"{name}_indexed"))
        encoded_cols.append(space.indicators(name).alias(f"{name}_vec"))
    return archive_df.select("conn_id", *encoded_cols)


def mixed_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final model's unscaled and scaled vectors: numeric, then one-hot features."""
    archive_df = archive(spark, data_dir)
    space = FeatureSpace.fit(archive_df, MIXED_SPEC)
    return compiled_separately(archive_df).select(
        "conn_id",
        space.unscaled().vector().alias("features"),
        space.vector().alias("scaled_features"),
    )


def encode_live_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a feature space on the archive, save it to ``output`` and encode live traffic with it.

    ``n_unseen`` counts a connection's categorical values that do not occur in the archive.
    """
    output = output or new_scratch_path(spark, "feature-space")
    FeatureSpace.fit(archive(spark, data_dir), MIXED_SPEC).save(spark, output)
    space = FeatureSpace.load(spark, output)
    n_unseen = sum((space.code(name) < 0).cast("int") for name in CATEGORIES)
    return read_live_features(spark, data_dir, MIXED_SPEC).select(
        "conn_id", space.vector().alias("scaled_features"), n_unseen.alias("n_unseen")
    )
