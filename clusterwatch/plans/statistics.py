"""Feature statistics for valid archive records: variance, quantiles, correlation and cardinality."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from clusterwatch.functions.columns import typed_array, name_at, quoted
from clusterwatch.operators.covariance import Covariance
from clusterwatch.operators.distributions import quantiles
from clusterwatch.operators.features import FeatureSpace
from clusterwatch.operators.tasks import max_partial_results
from clusterwatch.plans.traffic import RAW_SPEC, archive
from clusterwatch.sources.schema import FEATURES, NUMERICS
from clusterwatch.sources.small import create_small_df

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14
# Number of salt buckets used to merge each label's sketches in parallel before the final merge.
MERGE_SALTS = 128


def numeric_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each numeric feature's scaling statistics and share of the total unscaled variance."""
    space = FeatureSpace.fit(archive(spark, data_dir), RAW_SPEC)
    total_variance = sum(summary.std**2 for summary in space.summaries.values())
    report_rows = []
    for name, summary in space.summaries.items():
        stats = (summary.minimum, summary.maximum, summary.mean, summary.std)
        if not space.n_rows:
            stats = (None,) * len(stats)
        variance_share = summary.std**2 / total_variance if total_variance else None
        report_rows.append(
            (name, space.n_rows, summary.n_nonzero, *stats, variance_share)
        )
    return create_small_df(
        spark,
        report_rows,
        "feature STRING, n BIGINT, n_nonzero BIGINT, min_value DOUBLE, max_value DOUBLE, "
        "mean_value DOUBLE, std DOUBLE, variance_share DOUBLE",
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each numeric feature pair, or null if either is constant.

    Correlated features are effectively counted multiple times in distance calculations.
    """
    covariance = Covariance.of(archive(spark, data_dir), NUMERICS)
    correlations = covariance.correlations
    has_variance = covariance.scales > 0
    pairs = [
        (
            NUMERICS[i],
            NUMERICS[j],
            correlations[i, j] if has_variance[i] and has_variance[j] else None,
        )
        for i, j in combinations(range(len(NUMERICS)), 2)
    ]
    return create_small_df(
        spark, pairs, "feature_a STRING, feature_b STRING, correlation DOUBLE"
    )


def principal_component_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each connection onto three principal components for plotting.

    The reconstruction error, ``residual``, can also be used as an anomaly score.
    """
    archive_df = archive(spark, data_dir)
    projected_df = Covariance.of(archive_df, NUMERICS).project(archive_df, 3)
    return projected_df.select("conn_id", "label", "pc1", "pc2", "pc3", "residual")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's p01, median and p99 per label as an outlier-robust summary."""
    exploded = posexplode(typed_array(map(quoted, NUMERICS))).alias("place", "value")
    values_df = archive(spark, data_dir).select("label", exploded)
    quantiles_df = quantiles(values_df, "value", QUANTILES, groups=["label", "place"])
    return quantiles_df.select(
        "label", name_at(NUMERICS, "place").alias("feature"), "n", *QUANTILES
    )


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct feature combinations, an upper bound when choosing k."""
    point_hash = xxhash64(*map(quoted, FEATURES))
    per_label_df = (
        archive(spark, data_dir)
        .coalesce(max_partial_results(spark))
        .withColumn("salt", spark_partition_id() % MERGE_SALTS)
        .groupBy("label", "salt")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(point_hash, SKETCH_BITS).alias("sketch"),
        )
        .groupBy("label")
        .agg(F.sum("n").alias("n"), hll_union_agg("sketch").alias("sketch"))
    )
    overall_df = per_label_df.agg(
        lit("all").alias("level"),
        coalesce(F.sum("n"), lit(0)).alias("n"),
        hll_union_agg("sketch").alias("sketch"),
    )
    n_points = least(hll_sketch_estimate("sketch"), "n").alias("n_points")
    return (
        per_label_df.withColumn("level", lit("label"))
        .unionByName(overall_df, allowMissingColumns=True)
        .select("level", "label", "n", n_points)
    )
