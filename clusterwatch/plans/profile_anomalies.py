"""Detect anomalous archive connections by their distance to the nearest stored profile.

Unless a job states otherwise, the threshold is the 100th largest squared distance, and connections
at or above it are anomalies. Duplicate distances are ranked separately, and all ties at the
threshold are flagged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    stddev_samp,
    struct,
    when,
)

from clusterwatch.operators.detector import DEFAULT_TOP_N
from clusterwatch.operators.lookup import join_lookup
from clusterwatch.operators.quality import diagnose_unusable
from clusterwatch.operators.ranking import top_n_rows, nth_largest
from clusterwatch.plans.traffic import (
    archive,
    assign_archive_to_profiles,
    profile_detector,
    build_profile_model,
)
from clusterwatch.sources.schema import FEATURES
from clusterwatch.sources.tables import read_table
from clusterwatch.workspace import checkpoint_df

# Relative tolerance for ties with the threshold, since floating-point sums depend on term order.
ROUNDING_TOLERANCE = 1e-9

log = logging.getLogger(__name__)


def top_distances(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank the ``top_n`` connections farthest from their profiles, breaking ties by ``conn_id``."""
    scored_df = assign_archive_to_profiles(spark, data_dir).select(
        "conn_id", "profile_id", "sq_dist"
    )
    return top_n_rows(scored_df, [desc("sq_dist"), "conn_id"], top_n)


def anomaly_threshold(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the anomaly threshold and the number of flagged connections, including ties."""
    anomalies = build_profile_model(spark, data_dir).farthest(
        archive(spark, data_dir), top_n
    )
    return anomalies.rows.agg(
        F.min("sq_dist").alias("threshold"), count("*").alias("n_flagged")
    )


def flag_profile_anomalies(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return anomalous connections with the archive's schema, and log the threshold."""
    archive_df = archive(spark, data_dir)
    anomalies = build_profile_model(spark, data_dir).farthest(archive_df, top_n)
    log.info("anomaly threshold: %s", anomalies.threshold)
    return anomalies.rows.select(*archive_df.columns)


def first_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest anomaly by start time, as a starting point for investigation."""
    anomalies_df = flag_profile_anomalies(spark, data_dir)
    return top_n_rows(anomalies_df, ["started_at", "conn_id"], 1).drop("position")


def explain_anomalies(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Break down each anomaly's squared distance into per-feature contributions."""
    model = build_profile_model(spark, data_dir)
    contributions_df = model.explain(
        model.farthest(archive(spark, data_dir), top_n).rows
    )
    share = (col("contribution") / col("sq_dist")).alias("share")
    return contributions_df.select(
        "conn_id", "feature", "profile_id", "contribution", share
    )


def score_incomplete_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the incomplete connections that other jobs filter out, using their valid features.

    Missing features contribute zero, so the distance is a lower bound: a connection flagged here
    would be flagged regardless of its missing values.
    """
    detector = profile_detector(spark, data_dir)
    threshold = lit(detector.threshold).cast("double")
    incomplete_df = diagnose_unusable(
        read_table(spark, data_dir, "connections"), FEATURES
    )
    return detector.model.assign_incomplete(
        incomplete_df.filter(threshold.isNotNull())
    ).select(
        "conn_id",
        col("n_bad").alias("n_missing"),
        "profile_id",
        "sq_dist",
        threshold.alias("threshold"),
        (col("sq_dist") >= threshold * (1 - ROUNDING_TOLERANCE)).alias("is_anomaly"),
    )


def per_profile_anomalies(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Return connections whose squared distance exceeds a per-profile threshold.

    Each threshold is the profile's mean squared distance plus ``deviations`` standard deviations.
    A global threshold would miss outliers in tight clusters.
    """
    scored_df = checkpoint_df(
        assign_archive_to_profiles(spark, data_dir).select(
            "conn_id", "profile_id", "sq_dist"
        )
    )
    threshold = avg("sq_dist") + deviations * stddev_samp("sq_dist")
    thresholds_df = scored_df.groupBy("profile_id").agg(
        count("*").alias("cluster_size"),
        when(F.min("sq_dist") < F.max("sq_dist"), threshold).alias("threshold"),
    )
    return (
        join_lookup(scored_df, thresholds_df, ["profile_id"], "inner")
        .filter(col("sq_dist") > col("threshold"))
        .select("conn_id", "profile_id", "cluster_size", "sq_dist", "threshold")
    )


def host_anomaly_summary(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Report each host's connection and anomaly counts, distance statistics and top outlier."""
    scored_df = checkpoint_df(
        assign_archive_to_profiles(spark, data_dir).select(
            "conn_id", "host_id", "profile_id", "sq_dist"
        )
    )
    [threshold] = nth_largest(scored_df, "sq_dist", [top_n])
    return scored_df.groupBy("host_id").agg(
        count("*").alias("n"),
        count_if(col("sq_dist") >= lit(threshold)).alias("n_anomalies"),
        count_distinct("profile_id").alias("n_profiles"),
        avg("sq_dist").alias("mean_sq_dist"),
        F.max("sq_dist").alias("max_sq_dist"),
        min_by("conn_id", struct(-col("sq_dist"), "conn_id")).alias("worst_conn_id"),
    )
