"""Drift reports that compare live traffic with the archive to show when to refit a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, try_divide

from clusterwatch.operators.distributions import compare_distributions
from clusterwatch.operators.lookup import join_lookup
from clusterwatch.plans.traffic import (
    RAW_SPEC,
    archive,
    read_valid_live_records,
    read_live_features,
    deduplicate_connections,
    build_profile_model,
)
from clusterwatch.sources.schema import CATEGORIES, NUMERICS


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live protocols, services and flags absent from the archive, with first-seen times."""
    id_cols = ["conn_id", "host_id", "started_at"]
    join_keys = ["feature", "value"]
    known_values_df = (
        archive(spark, data_dir).unpivot([], list(CATEGORIES), *join_keys).distinct()
    )
    live_df = read_valid_live_records(spark, data_dir).unpivot(
        id_cols, list(CATEGORIES), *join_keys
    )
    return (
        join_lookup(live_df, known_values_df, join_keys, "left_anti")
        .distinct()
        .groupBy(*join_keys)
        .agg(
            count("*").alias("n"),
            count_distinct("host_id").alias("n_hosts"),
            F.min("started_at").alias("first_seen"),
        )
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean shift and exact Kolmogorov-Smirnov distance for each numeric feature."""
    live_df = read_live_features(spark, data_dir, RAW_SPEC)
    drift_df = compare_distributions(archive(spark, data_dir), live_df, NUMERICS)
    return drift_df.withColumnsRenamed(
        {"old_mean": "archive_mean", "new_mean": "live_mean"}
    )


def cluster_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each profile's size, share and mean squared distance in archive and live traffic."""
    model = build_profile_model(spark, data_dir)

    def aggregate_by_profile(assigned_df: DataFrame, prefix: str) -> DataFrame:
        return assigned_df.groupBy("profile_id").agg(
            count("*").alias(f"{prefix}_n"), avg("sq_dist").alias(f"{prefix}_cost")
        )

    def compute_share(prefix: str) -> Column:
        total_count = F.sum(f"{prefix}_n").over(Window.partitionBy())
        return try_divide(f"{prefix}_n", total_count).alias(f"{prefix}_share")

    live_df = deduplicate_connections(
        model.assign(read_valid_live_records(spark, data_dir))
    )
    return (
        model.centroid_table(spark)
        .join(
            aggregate_by_profile(model.assign(archive(spark, data_dir)), "archive"),
            "profile_id",
            "left",
        )
        .join(aggregate_by_profile(live_df, "live"), "profile_id", "left")
        .fillna(0, ["archive_n", "live_n"])
        .select(
            "profile_id",
            "archive_n",
            "live_n",
            compute_share("archive"),
            compute_share("live"),
            "archive_cost",
            "live_cost",
        )
    )
