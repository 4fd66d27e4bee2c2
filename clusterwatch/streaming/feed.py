"""Streaming source for the live feed and sinks shared by the streaming jobs.

With a trigger ``interval`` such as ``"1 minute"``, a query runs until stopped. Without one, it
processes the available data and terminates. In both modes it resumes from its ``checkpoint``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clusterwatch.sources.tables import stream_table
from clusterwatch.workspace import is_single_machine

# Keep state on disk instead of the JVM heap, and checkpoint only each batch's changelog.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_live_stream(spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
    """Read live connections as a stream. Records may be late, out of order or duplicated.

    ``options``, such as ``maxBytesPerTrigger``, are passed to the file source.
    """
    return stream_table(spark, data_dir, "live_connections", **options)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate by ``conn_id``. Lateness is unbounded, so IDs are never evicted from state."""
    return stream_df.dropDuplicates(["conn_id"])


def start_parquet_sink(
    df: DataFrame, path: str, checkpoint: str, interval: str | None, *partition_by: str
) -> StreamingQuery:
    """Start a query that appends each row exactly once to a Parquet directory."""
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return _start_query(df.sparkSession, writer, checkpoint, interval)


def start_foreach_batch_sink(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``sink``, which must be idempotent."""
    writer = df.writeStream.outputMode("update").foreachBatch(sink)
    return _start_query(df.sparkSession, writer, checkpoint, interval)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_single_machine(spark):
        # Each shuffle partition has its own state store, and Spark won't coalesce them at runtime.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)
    finally:
        # The query copies the session config at startup, so it is safe to restore it here.
        for key in unset_keys:
            spark.conf.unset(key)
