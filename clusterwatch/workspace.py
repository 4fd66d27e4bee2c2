"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Use fast compression and keep Parquet pages small even when individual values are megabytes.
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.page.size.row.check.min": "1",
}
LIST_BLOCK_BYTES = 16 << 20


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_single_machine(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clusterwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no explicit output path."""
    return f"{get_checkpoint_dir(spark)}/clusterwatch/{purpose}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage and return the checkpointed DataFrame."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and return a DataFrame that reads it.

    Unlike a checkpoint, this supports column pruning and gives Spark size statistics. The
    upstream shuffle files are no longer needed after the write, so they are released immediately.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    with setting(spark, RELEASE_SHUFFLES_SETTING, "true"):
        rows.write.options(**TABLE_OPTIONS).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored_lists(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``stored``, but for numeric arrays. Input splits can be as small as ``LIST_BLOCK_BYTES``.

    The legacy Parquet format is faster to write because it does not wrap each element in a group.
    """
    spark = rows.sparkSession
    with (
        setting(spark, "spark.sql.parquet.writeLegacyFormat", "true"),
        setting(spark, "parquet.block.size", str(LIST_BLOCK_BYTES)),
    ):
        return stored(rows, purpose)


def materialize_bucketed(rows: DataFrame, purpose: str, bucket_key: str) -> DataFrame:
    """Like ``stored``, but bucketed so that joins and aggregations on the key avoid a shuffle.

    Bucketing requires a catalog table. The table is dropped immediately, but its files remain.
    """
    spark = rows.sparkSession
    table_name = f"clusterwatch_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.write.format("parquet").options(
        **TABLE_OPTIONS, path=new_scratch_path(spark, purpose)
    )
    with setting(spark, RELEASE_SHUFFLES_SETTING, "true"):
        writer.bucketBy(n_buckets, bucket_key).saveAsTable(table_name)
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
        if previous_value is not None:
            spark.conf.set(name, previous_value)
