"""Idempotent output tables that stay consistent across reruns, replays and interruptions."""

from __future__ import annotations

import secrets
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from clusterwatch.sources.small import MAX_DAYS, collect_at_most, create_small_df
from clusterwatch.workspace import stored


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if nothing has been written yet."""
    # Check the file system first, because a failed read would log a stack trace.
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_small_df(spark, [], schema)


def has_committed_files(spark: SparkSession, path: str) -> bool:
    """Return whether a directory has committed files, ignoring those left by failed writes."""
    return bool(read_if_present(spark, path, "anything STRING").inputFiles())


def write_if_absent(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` to ``path`` unless a completed write exists, then return the stored data."""
    spark = df.sparkSession
    if not _exists(spark, f"{path}/_SUCCESS"):
        if has_committed_files(spark, path):
            raise FileExistsError(
                f"{path} holds files, but not those of a finished write"
            )
        # Use a new attempt ID so the commit ignores task output from an interrupted write.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(30)}
        df.write.save(path, file_format, "append", **write_options)
    return spark.read.load(path, file_format, df.schema)


def materialize_by_date(df: DataFrame, date_col: str) -> tuple[DataFrame, list[date]]:
    """Materialize ``df`` by date for partition pruning. Return it and its sorted distinct dates."""
    df = stored(df, f"by-{date_col}", date_col)
    dates = collect_at_most(df.select(date_col).distinct(), MAX_DAYS, "dates")
    return df, sorted(day for [day] in dates)


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).exists(hadoop_path)


@dataclass(frozen=True)
class KeyedTable:
    """An append-only Parquet table with one current row per key. Supports one writer at a time.

    Updates are appended with a higher ``revision``, and reads return the latest row per key. Files
    are never overwritten, so the table stays readable during writes, interruptions lose no existing
    data, and writes are idempotent. ``partition_by`` must be a subset of ``keys``.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(spark).drop("revision")

    def append(self, df: DataFrame, revision: int) -> None:
        """Append a new revision of these keys. In ``foreachBatch``, the batch ID is the revision."""
        self._write(df.withColumn("revision", lit(revision).cast("bigint")))

    def upsert(self, df: DataFrame, within: Column) -> None:
        """Insert new rows and update changed ones.

        ``within`` is a predicate on the key columns that every row of ``df`` must satisfy. Only
        matching partitions are read.
        """
        existing_df = self._latest(df.sparkSession).filter(within)
        value_struct = struct(*existing_df.drop("revision", *self.keys).columns)
        previous_df = existing_df.select(
            *self.keys, value_struct.alias("_before"), "revision"
        )
        self._write(
            df.join(previous_df, list(self.keys), "left")
            .filter(~value_struct.eqNullSafe(col("_before")))
            .withColumn("revision", coalesce(col("revision") + 1, lit(0)))
            .drop("_before")
        )

    def _latest(self, spark: SparkSession) -> DataFrame:
        history_df = read_if_present(
            spark, self.path, f"{self.schema}, revision BIGINT"
        )
        value_cols = history_df.drop(*self.keys).columns
        latest_exprs = [max_by(name, "revision").alias(name) for name in value_cols]
        return history_df.groupBy(*self.keys).agg(*latest_exprs)

    def _write(self, df: DataFrame) -> None:
        df.write.partitionBy(*self.partition_by).parquet(self.path, mode="append")
