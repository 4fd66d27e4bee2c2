"""Class label counts, attack family lookups and per-group label entropy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    when,
)

from clusterwatch.functions.labels import NORMAL, attack_name, entropy
from clusterwatch.operators.lookup import join_lookup
from clusterwatch.operators.ranking import top_n_rows


def count_labels(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per group and ``label`` as ``n``. Null counts as a separate label."""
    return df.groupBy(*group_cols, "label").agg(count("*").alias("n"))


def most_frequent_labels(df: DataFrame, n: int = 25) -> DataFrame:
    """Return the top ``n`` labels by count with ``position``. Ties sort bytewise, nulls last."""
    return top_n_rows(count_labels(df), [desc("n"), asc_nulls_last("label")], n)


def summarise_labels(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate :func:`count_labels` output into each group's size, top label and entropy."""
    sort_key = struct(-col("n"), col("label").isNull(), "label")
    return counts_df.groupBy(*group_cols).agg(
        coalesce(F.sum("n"), lit(0)).alias("n"),
        count("*").alias("n_labels"),
        F.min(sort_key)["label"].alias("top_label"),
        F.max("n").alias("top_n"),
        entropy("n").alias("entropy"),
    )


def with_attack_family(df: DataFrame, attack_types_df: DataFrame) -> DataFrame:
    """Add each row's ``attack``, its ``family`` and whether the attack ``is_listed``.

    Normal traffic is its own family. The lookup is deduplicated to the first family per attack in
    byte order, so duplicate or conflicting entries never fan out the join.
    """
    families_df = attack_types_df.groupBy("attack").agg(
        F.min("family").alias("family"), lit(True).alias("is_listed")
    )
    keyed_df = df.withColumn("attack", attack_name("label"))
    return join_lookup(keyed_df, families_df, ["attack"], "left").select(
        *keyed_df.columns,
        when(col("attack") == NORMAL, NORMAL).otherwise(col("family")).alias("family"),
        col("is_listed").isNotNull().alias("is_listed"),
    )


def find_unknown_label_rows(df: DataFrame, known_labels_df: DataFrame) -> DataFrame:
    """Return the rows whose label, without its trailing dot, is null or not a known label."""
    lookup_df = known_labels_df.select(col("label").alias("_attack")).distinct()
    keyed_df = df.withColumn("_attack", attack_name("label"))
    return join_lookup(keyed_df, lookup_df, ["_attack"], "left_anti").drop("_attack")
