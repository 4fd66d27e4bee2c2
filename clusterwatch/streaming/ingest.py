"""Incrementally ingest capture files, processing each line exactly once.

Parsed records are written to ``lines/outcome=loaded`` and malformed lines, unchanged, to
``lines/outcome=quarantined``. One sink commits both, so they always reconcile with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when
from pyspark.sql.streaming import StreamingQuery

from clusterwatch.sources.captures import (
    validate_lines,
    stream_lines,
    with_parsed_fields,
)
from clusterwatch.sources.outputs import read_if_present
from clusterwatch.sources.schema import RECORD_TYPES, to_ddl
from clusterwatch.streaming.feed import start_parquet_sink

LOADED, QUARANTINED = "loaded", "quarantined"
QUARANTINE_TYPES = {
    "line": "STRING",
    "n_fields": "INT",
    "reason": "STRING",
    "bad_column": "STRING",
}


def ingest_captures(spark: SparkSession, captures: str, output: str) -> DataFrame:
    """Ingest the available files in a directory and return totals for each file ingested so far."""
    start(stream_lines(spark, captures), output).awaitTermination()
    return compute_file_totals(spark, output)


def start(
    lines_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start ingesting a stream with ``file_name`` and ``line`` columns, skipping blank lines."""
    is_valid = col("reason").isNull()
    validated_df = validate_lines(lines_df, RECORD_TYPES)
    output_df = with_parsed_fields(
        validated_df, RECORD_TYPES, when(is_valid, col("line"))
    ).select(
        when(is_valid, LOADED).otherwise(QUARANTINED).alias("outcome"),
        "file_name",
        *(when(~is_valid, col(name)).alias(name) for name in QUARANTINE_TYPES),
        *RECORD_TYPES,
    )
    return start_parquet_sink(
        output_df, f"{output}/lines", f"{output}/checkpoint", interval, "outcome"
    )


def read_loaded_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the parsed records with their source ``file_name``."""
    loaded_df = _read_ingested_lines(spark, output).filter(col("outcome") == LOADED)
    return loaded_df.select("file_name", *RECORD_TYPES)


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined lines with their source ``file_name`` and validation errors."""
    quarantined_df = _read_ingested_lines(spark, output).filter(
        col("outcome") == QUARANTINED
    )
    return quarantined_df.select("file_name", *QUARANTINE_TYPES)


def compute_file_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return loaded and quarantined line counts and total bytes transferred per capture file."""
    bytes_transferred = expr("coalesce(bigint(src_bytes), 0) + coalesce(dst_bytes, 0)")
    return (
        _read_ingested_lines(spark, output)
        .groupBy("file_name")
        .agg(
            count_if(col("outcome") == LOADED).alias("n_loaded"),
            count_if(col("outcome") == QUARANTINED).alias("n_quarantined"),
            F.sum(bytes_transferred).alias("total_bytes"),
        )
    )


def _read_ingested_lines(spark: SparkSession, output: str) -> DataFrame:
    schema = (
        f"file_name STRING, {to_ddl(QUARANTINE_TYPES | RECORD_TYPES)}, outcome STRING"
    )
    return read_if_present(spark, f"{output}/lines", schema)
