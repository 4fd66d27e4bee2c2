"""Helpers for controlling task counts and codegen boundaries without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TASKS_PER_CORE = 4
MORE_PARTITIONS_THAN_ANY_TABLE = 10_000_000


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_partial_results(spark: SparkSession) -> int:
    """Return the task limit for stages in which each task emits a partial result to be merged.

    The limit keeps the cluster busy while merge cost scales with cluster size, not data volume.
    """
    return max(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        shuffle_partitions(spark),
    )


def compiled_separately(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or partitions.

    Otherwise a wide scan and a wide projection are fused into one method that is too large for
    the JVM to JIT-compile and runs ten times slower.
    """
    return df.coalesce(MORE_PARTITIONS_THAN_ANY_TABLE)
