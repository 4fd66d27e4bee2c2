"""Label reports on the archive, before model fitting. Records with invalid features are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id, lit, try_divide, when

from clusterwatch.operators.labels import (
    most_frequent_labels,
    count_labels,
    summarise_labels,
    find_unknown_label_rows,
    with_attack_family,
)
from clusterwatch.sources.schema import CATEGORIES
from clusterwatch.sources.small import create_small_df
from clusterwatch.sources.tables import read_table


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections per label."""
    return count_labels(read_table(spark, data_dir, "connections"))


def top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent labels."""
    return most_frequent_labels(read_table(spark, data_dir, "connections"))


def attach_attack_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the attack type and attack family for each connection."""
    labels_df = read_table(spark, data_dir, "connections").select("conn_id", "label")
    attack_types_df = read_table(spark, data_dir, "attack_types")
    return with_attack_family(labels_df, attack_types_df).drop("is_listed")


def unknown_label_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connections whose label is missing or not listed in ``known_labels``."""
    labels_df = read_table(spark, data_dir, "connections").select("conn_id", "label")
    return find_unknown_label_rows(
        labels_df, read_table(spark, data_dir, "known_labels")
    )


def family_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up connection counts and archive shares by attack, by attack family and overall."""
    connections_df = read_table(spark, data_dir, "connections")
    total_count = connections_df.count()
    level = when(grouping_id() == 0, "attack").when(grouping_id() == 1, "family")
    subtotals_df = (
        with_attack_family(
            count_labels(connections_df), read_table(spark, data_dir, "attack_types")
        )
        .groupingSets([["family", "attack"], ["family"]], "family", "attack")
        .agg(level.alias("level"), F.sum("n").alias("n"))
    )
    overall_df = create_small_df(
        spark, [("all", total_count)], "level STRING, n BIGINT"
    )
    share = try_divide("n", lit(total_count)).alias("share")
    rollup_df = subtotals_df.unionByName(overall_df, allowMissingColumns=True)
    return rollup_df.select("level", "family", "attack", "n", share)


def label_entropy_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label entropy overall and per protocol, service and flag as a clustering baseline."""
    counts_df = count_labels(read_table(spark, data_dir, "connections"), *CATEGORIES)
    total_count = F.sum("n").alias("n")
    unpivoted_df = counts_df.unpivot(
        ["label", "n"], list(CATEGORIES), "feature", "value"
    )
    per_value_df = summarise_labels(
        unpivoted_df.groupBy("feature", "value", "label").agg(total_count),
        "feature",
        "value",
    )
    overall_df = summarise_labels(
        counts_df.groupBy("label").agg(total_count)
    ).withColumn("feature", lit("all"))
    entropy_df = per_value_df.unionByName(overall_df, allowMissingColumns=True)
    return entropy_df.select("feature", "value", "n", "n_labels", "entropy")
