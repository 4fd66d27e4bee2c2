"""Emit an alert for each live connection that a fitted detector flags as anomalous."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clusterwatch.operators.detector import Detector
from clusterwatch.operators.quality import unusable_rows
from clusterwatch.plans.traffic import MIXED_SPEC, archive
from clusterwatch.sources.outputs import read_if_present
from clusterwatch.sources.schema import to_ddl
from clusterwatch.streaming.feed import (
    start_parquet_sink,
    deduplicate_stream,
    read_live_stream,
)
from clusterwatch.workspace import new_scratch_path

ALERT_TYPES = {
    "conn_id": "BIGINT",
    "host_id": "BIGINT",
    "started_at": "TIMESTAMP_NTZ",
    "sq_dist": "DOUBLE",
    "threshold": "DOUBLE",
    "centroid": "ARRAY<DOUBLE>",
}


def stream_detect_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the available feed data and return all alerts written so far.

    The first run fits the detector on the archive and saves it under ``output``. Later runs load
    it, so the centroids and threshold stay fixed for the lifetime of the stream.
    """
    output = output or new_scratch_path(spark, "alerts")
    detector = Detector.load_or_build(
        spark,
        f"{output}/detector",
        lambda: Detector.fit(archive(spark, data_dir), MIXED_SPEC),
    )
    for query in start(read_live_stream(spark, data_dir), detector, output):
        query.awaitTermination()
    return alerts(spark, output)


def start(
    stream_df: DataFrame, detector: Detector, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Stream anomalies to ``alerts`` and unscorable records to ``unusable``, under ``output``.

    Deduplication runs after the threshold filter, so the state store holds only alert IDs.
    """
    model = detector.model
    anomalies_df = deduplicate_stream(detector.score(stream_df).filter("is_anomaly"))
    tables = {
        "alerts": model.with_centroid(anomalies_df).select(*ALERT_TYPES),
        "unusable": unusable_rows(stream_df, model.space.spec.columns),
    }
    return [
        start_parquet_sink(
            df, f"{output}/{name}", f"{output}/checkpoint/{name}", interval
        )
        for name, df in tables.items()
    ]


def alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written so far, one per connection."""
    return read_if_present(spark, f"{output}/alerts", to_ddl(ALERT_TYPES))
