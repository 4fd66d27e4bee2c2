"""Streaming aggregations on the live feed: attack counts, cluster activity and feature statistics.

Connections are deduplicated before aggregation. See :mod:`clusterwatch.streaming.feed` for
``interval``. The output tables can be read while the queries are running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, posexplode, stddev_samp, when, window
from pyspark.sql.streaming import StreamingQuery

from clusterwatch.functions.columns import typed_array, quoted
from clusterwatch.operators.labels import with_attack_family
from clusterwatch.operators.model import ClusterModel
from clusterwatch.operators.quality import usable_rows
from clusterwatch.plans.traffic import load_or_create_profile_model
from clusterwatch.sources.outputs import KeyedTable
from clusterwatch.sources.schema import FEATURES, NUMERICS
from clusterwatch.sources.small import create_small_df
from clusterwatch.sources.tables import read_table
from clusterwatch.streaming.feed import (
    deduplicate_stream,
    start_foreach_batch_sink,
    read_live_stream,
)
from clusterwatch.workspace import new_scratch_path


def stream_hourly_family_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the available feed data and return connection counts by hour and attack family."""
    output = output or new_scratch_path(spark, "hourly-counts")
    attack_types_df = read_table(spark, data_dir, "attack_types")
    start_hourly_counts(
        read_live_stream(spark, data_dir), attack_types_df, output
    ).awaitTermination()
    return hourly_counts_table(output).read(spark)


def start_hourly_counts(
    stream_df: DataFrame,
    attack_types_df: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count all connections, including unusable ones, by start hour and attack family."""
    deduplicated_df = deduplicate_stream(
        stream_df.select("conn_id", "started_at", "label")
    )
    counts_df = (
        with_attack_family(deduplicated_df, attack_types_df)
        .groupBy(window("started_at", "1 hour"), "family")
        .agg(count("*").alias("n"))
        .select(col("window.start").alias("hour_start"), "family", "n")
    )
    table = hourly_counts_table(output)
    return start_foreach_batch_sink(
        counts_df, table.append, f"{output}/checkpoint", interval
    )


def hourly_counts_table(output: str) -> KeyedTable:
    schema = "hour_start TIMESTAMP_NTZ, family STRING, n BIGINT"
    return KeyedTable(f"{output}/counts", schema, ("hour_start", "family"))


def stream_cluster_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the available feed data and return per-profile metrics in two-hour sliding windows."""
    output = output or new_scratch_path(spark, "cluster-windows")
    model = load_or_create_profile_model(spark, data_dir, output)
    start_cluster_windows(
        read_live_stream(spark, data_dir), model, output
    ).awaitTermination()
    return cluster_windows_table(output).read(spark)


def start_cluster_windows(
    stream_df: DataFrame, model: ClusterModel, output: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate connection count and distance per profile in two-hour windows that slide hourly."""
    assigned_df = model.assign(usable_rows(stream_df, FEATURES))
    window_stats_df = (
        deduplicate_stream(
            assigned_df.select("conn_id", "started_at", "profile_id", "sq_dist")
        )
        .groupBy(window("started_at", "2 hours", "1 hour"), "profile_id")
        .agg(
            count("*").alias("n"),
            avg("sq_dist").alias("mean_sq_dist"),
            F.max("sq_dist").alias("max_sq_dist"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )
    table = cluster_windows_table(output)
    return start_foreach_batch_sink(
        window_stats_df, table.append, f"{output}/checkpoint", interval
    )


def cluster_windows_table(output: str) -> KeyedTable:
    schema = (
        "window_start TIMESTAMP_NTZ, profile_id BIGINT, "
        "n BIGINT, mean_sq_dist DOUBLE, max_sq_dist DOUBLE"
    )
    return KeyedTable(f"{output}/windows", schema, ("window_start", "profile_id"))


def stream_scaling_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the available feed data and return feature means and stddevs for the next refit."""
    output = output or new_scratch_path(spark, "scaling-statistics")
    start_scaling_statistics(
        read_live_stream(spark, data_dir), output
    ).awaitTermination()
    return scaling_statistics(spark, output)


def start_scaling_statistics(
    stream_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the count, mean and stddev of each numeric feature over usable connections."""
    feature_values = typed_array(map(quoted, NUMERICS)).alias("values")
    usable_df = usable_rows(stream_df, FEATURES).select("conn_id", feature_values)
    has_variance = F.min("value") < F.max("value")
    moments_df = (
        deduplicate_stream(usable_df)
        .select(posexplode("values").alias("place", "value"))
        .groupBy("place")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean_value"),
            when(has_variance, stddev_samp("value")).otherwise(0.0).alias("std"),
        )
    )
    return start_foreach_batch_sink(
        moments_df, _moments_table(output).append, f"{output}/checkpoint", interval
    )


def scaling_statistics(spark: SparkSession, output: str) -> DataFrame:
    """Read the current scaling statistics, one row per numeric feature."""
    features_df = create_small_df(
        spark, enumerate(NUMERICS), "place INT, feature STRING"
    )
    moments_df = _moments_table(output).read(spark)
    return features_df.join(moments_df, "place", "left").fillna(0, ["n"]).drop("place")


def _moments_table(output: str) -> KeyedTable:
    schema = "place INT, n BIGINT, mean_value DOUBLE, std DOUBLE"
    return KeyedTable(f"{output}/moments", schema, ("place",))
