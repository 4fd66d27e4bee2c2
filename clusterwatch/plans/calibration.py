"""Evaluate nearest-profile distance as an attack score and calibrate its alert threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from clusterwatch.functions.labels import NORMAL
from clusterwatch.operators.distributions import auc_by_class, quantiles
from clusterwatch.operators.labels import with_attack_family
from clusterwatch.operators.ranking import deep_nth_largest
from clusterwatch.plans.traffic import assign_archive_to_profiles
from clusterwatch.sources.tables import read_table
from clusterwatch.workspace import checkpoint_df

ALERT_BUDGETS = (10, 100, 1000, 10_000)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def threshold_precision_recall(
    spark: SparkSession, data_dir: str, budgets: Sequence[int] = ALERT_BUDGETS
) -> DataFrame:
    """Compute precision and recall when the top N connections are flagged, for each alert budget.

    A connection that is neither normal nor a listed attack counts only towards ``n_flagged``.
    """
    is_normal = col("attack").eqNullSafe(NORMAL)
    is_attack = col("is_listed") & ~is_normal
    scored_df = checkpoint_df(
        _score_with_attack_family(spark, data_dir).select(
            "sq_dist", is_attack.alias("is_attack"), is_normal.alias("is_normal")
        )
    )

    def build_metrics(top_n: int, threshold: float | None) -> Column:
        threshold_col = lit(threshold).cast("double")
        is_flagged = col("sq_dist") >= threshold_col
        return struct(
            lit(top_n).alias("top_n"),
            threshold_col.alias("threshold"),
            count_if(is_flagged).alias("n_flagged"),
            count_if(is_flagged & col("is_attack")).alias("n_attacks"),
            count_if(is_flagged & col("is_normal")).alias("n_normal"),
        )

    metrics = array(
        *map(build_metrics, budgets, deep_nth_largest(scored_df, "sq_dist", budgets))
    )
    return (
        scored_df.agg(
            metrics.alias("outcomes"), count_if("is_attack").alias("all_attacks")
        )
        .select(inline("outcomes"), "all_attacks")
        .withColumn(
            "precision", try_divide("n_attacks", col("n_attacks") + col("n_normal"))
        )
        .withColumn("recall", try_divide("n_attacks", "all_attacks"))
        .drop("all_attacks")
    )


def detector_auc_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the distance score for each attack family against normal traffic."""
    is_normal = col("attack") == NORMAL
    labelled_df = (
        _score_with_attack_family(spark, data_dir)
        .filter(col("family").isNotNull())
        .select("sq_dist", when(~is_normal, col("family")).alias("family"))
    )
    renames = {"n_positive": "n_attacks", "n_negative": "n_normal"}
    return auc_by_class(labelled_df, "sq_dist", "family").withColumnsRenamed(renames)


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate squared distance quantiles, for choosing a threshold with a target alert rate."""
    wide_df = quantiles(
        assign_archive_to_profiles(spark, data_dir), "sq_dist", QUANTILES
    )
    long_df = wide_df.unpivot("n", list(QUANTILES), "quantile", "threshold")
    return long_df.select("quantile", col("n").alias("n_rows"), "threshold")


def _score_with_attack_family(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_df = assign_archive_to_profiles(spark, data_dir).select(
        "conn_id", "label", "sq_dist"
    )
    return with_attack_family(scored_df, read_table(spark, data_dir, "attack_types"))
