"""Exact quantiles and distribution comparisons, computed from cumulative value counts.

Rows are first aggregated to one count per distinct value, so heavily repeated values collapse to a
single row and no pairwise join is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from clusterwatch.functions.columns import typed_array, quoted
from clusterwatch.operators.ranking import running_totals
from clusterwatch.sources.small import create_small_df


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return each group's row count ``n`` and, per named quantile q, the value at rank ceil(q * n).

    Unlike quantile sketches, which are merged in one task per group, the counts stay
    range-partitioned by value, and only rows covering a target rank reach the final aggregation.
    """
    counts_df = df.groupBy(*groups, value_col).agg(count("*").alias("n"))
    ranks = {
        name: greatest(ceil(q * col("n_total")), lit(1))
        for name, q in probabilities.items()
    }
    first_rank = col("n_so_far") - col("n") + 1
    last_rank = col("n_so_far")
    quantile_cols = {
        name: when(rank.between(first_rank, last_rank), col(value_col))
        for name, rank in ranks.items()
    }
    return (
        running_totals(counts_df, [value_col], ["n"], groups)
        .withColumns(quantile_cols)
        .dropna("all", subset=list(probabilities))
        .groupBy(*groups)
        .agg(
            expr("coalesce(max(n_total), 0) AS n"),
            *(F.max(name).alias(name) for name in quantile_cols),
        )
    )


def compare_distributions(
    old_df: DataFrame, new_df: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Return ``old_mean``, ``new_mean``, ``scaled_shift`` and ``ks_distance`` per ``feature``.

    The shift is the change in mean divided by the standard deviation in ``old_df``, and is null if
    the feature is constant there. Metrics that depend on an empty input are null.
    """

    def unpivot(df: DataFrame, is_old: bool) -> DataFrame:
        exploded = posexplode(typed_array(map(quoted, numeric_cols))).alias(
            "place", "value"
        )
        return df.select(exploded, lit(is_old).alias("is_old"))

    def weighted_mean(count_col: str) -> Column:
        return try_divide(F.sum(col(count_col) * col("value")), F.sum(count_col)).alias(
            f"{count_col}_mean"
        )

    def empirical_cdf(count_col: str) -> Column:
        return try_divide(f"{count_col}_so_far", f"{count_col}_total")

    counts_df = (
        unpivot(old_df, True)
        .union(unpivot(new_df, False))
        .groupBy("place", "value")
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
    )
    cumulative_df = running_totals(
        counts_df, ["value"], ["old", "new"], groups=["place"]
    )
    means_df = broadcast(
        cumulative_df.groupBy("place").agg(weighted_mean("old"), weighted_mean("new"))
    )
    sum_sq_dev = F.sum(col("old") * (col("value") - col("old_mean")) ** 2)
    old_std = when(count_if(col("old") > 0) > 1, sqrt(sum_sq_dev / (F.sum("old") - 1)))
    cdf_diff = F.abs(empirical_cdf("old") - empirical_cdf("new"))
    metrics_df = (
        cumulative_df.join(means_df, "place")
        .groupBy("place", "old_mean", "new_mean")
        .agg(old_std.alias("old_std"), F.max(cdf_diff).alias("ks_distance"))
    )
    shift = try_divide(col("new_mean") - col("old_mean"), "old_std").alias(
        "scaled_shift"
    )
    return (
        create_small_df(
            old_df.sparkSession, enumerate(numeric_cols), "place INT, feature STRING"
        )
        .join(metrics_df, "place", "left")
        .select("feature", "old_mean", "new_mean", shift, "ks_distance")
    )


def auc_by_class(df: DataFrame, score_col: str, class_col: str) -> DataFrame:
    """Return ``n_positive``, ``n_negative`` and ``auc`` per class. Null-class rows are negatives.

    The AUC is the fraction of positive-negative pairs in which the positive row scores higher.
    Ties count as 0.5.
    """
    is_negative = col(class_col).isNull()
    score_counts_df = (
        df.groupBy(score_col, class_col)
        .agg(count("*").alias("n"))
        .groupBy(score_col)
        .agg(
            F.sum(when(is_negative, col("n")).otherwise(0)).alias("negatives"),
            collect_list(when(~is_negative, struct(class_col, "n"))).alias("classes"),
        )
    )
    negatives_below = col("negatives_so_far") - col("negatives") / 2
    n_positive = F.sum("n")
    n_negative = F.max("negatives_total")
    u_statistic = F.sum(col("n") * col("outranked"))
    return (
        running_totals(score_counts_df, [score_col], ["negatives"])
        .select(
            negatives_below.alias("outranked"), "negatives_total", inline("classes")
        )
        .groupBy(class_col)
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            try_divide(u_statistic / n_positive, n_negative).alias("auc"),
        )
    )
