"""Sessionize live anomalies into incidents per host, so that a burst raises a single alert.

The stream aggregates anomalies by host and tumbling window (slot), with the window duration equal
to the session gap. All anomalies in a slot therefore belong to the same incident, and an incident
is a sequence of slots. The slot count does not grow with a host's traffic rate, even during a
flood attack, and a late record that merges two incidents updates only one slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, window
from pyspark.sql.streaming import StreamingQuery

from clusterwatch.operators.detector import Detector
from clusterwatch.plans.traffic import load_or_create_profile_detector
from clusterwatch.sources.outputs import KeyedTable
from clusterwatch.streaming.feed import (
    deduplicate_stream,
    start_foreach_batch_sink,
    read_live_stream,
)
from clusterwatch.workspace import new_scratch_path

MAX_GAP = "10 minutes"


def stream_host_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the available feed data and return incidents detected with the stored profiles."""
    output = output or new_scratch_path(spark, "incidents")
    detector = load_or_create_profile_detector(spark, data_dir, output)
    start(read_live_stream(spark, data_dir), detector, output).awaitTermination()
    return incidents(spark, output)


def start(
    stream_df: DataFrame, detector: Detector, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates anomalies by host and time slot, skipping null host IDs."""
    scored_df = detector.score(stream_df.filter(col("host_id").isNotNull()))
    anomalies_df = scored_df.filter("is_anomaly").select(
        "conn_id", "host_id", "started_at", "sq_dist"
    )
    slots_df = (
        deduplicate_stream(anomalies_df)
        .groupBy("host_id", window("started_at", MAX_GAP))
        .agg(
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            count("*").alias("n"),
            F.max("sq_dist").alias("max_sq_dist"),
        )
        .withColumn("slot", col("window.start"))
        .drop("window")
    )
    return start_foreach_batch_sink(
        slots_df, _slot_table(output).append, f"{output}/checkpoint", interval
    )


def incidents(spark: SparkSession, output: str) -> DataFrame:
    """Merge stored slots into incidents per host. A gap over ``MAX_GAP`` starts a new incident."""
    host_window = Window.partitionBy("host_id").orderBy("slot")
    is_new_incident = col("first_at") > lag("last_at").over(host_window) + expr(
        f"INTERVAL {MAX_GAP}"
    )
    return (
        _slot_table(output)
        .read(spark)
        .withColumn("after_gap", is_new_incident)
        .withColumn("incident", count_if("after_gap").over(host_window))
        .groupBy("host_id", "incident")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n").alias("n"),
            F.max("max_sq_dist").alias("max_sq_dist"),
        )
        .drop("incident")
    )


def _slot_table(output: str) -> KeyedTable:
    schema = (
        "host_id BIGINT, slot TIMESTAMP_NTZ, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, "
        "n BIGINT, max_sq_dist DOUBLE"
    )
    return KeyedTable(f"{output}/slots", schema, ("host_id", "slot"))
