"""Readers for tables in a data directory, each a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clusterwatch.sources.schema import CATEGORIES, FEATURES, RECORD_TYPES, to_ddl

_CONNECTION = "conn_id BIGINT, host_id BIGINT, started_at TIMESTAMP_NTZ"
_PROFILE_TYPES = {
    name: "STRING" if name in CATEGORIES else "DOUBLE" for name in FEATURES
}

SCHEMAS = {
    "connections": f"{_CONNECTION}, {to_ddl(RECORD_TYPES)}",
    "live_connections": f"{_CONNECTION}, received_at TIMESTAMP_NTZ, {to_ddl(RECORD_TYPES)}",
    "connection_lines": "line_id BIGINT, file_name STRING, line STRING",
    "traffic_profiles": f"profile_id BIGINT, detail_level INT, {to_ddl(_PROFILE_TYPES)}",
    "attack_types": "attack STRING, family STRING",
    "known_labels": "label STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema, falling back to the stored Parquet schema."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream a table's existing and new files. ``options`` are passed to the file source."""
    # The file source treats a plain path as a directory, while a glob also matches a single file.
    path_glob = f"{data_dir}/{{{name}}}.parquet"
    return file_stream(spark, **options).schema(SCHEMAS[name]).parquet(path_glob)


def file_stream(spark: SparkSession, **options: str) -> DataStreamReader:
    """Return a file stream reader with ``maxFileAge`` raised so that old files are not skipped."""
    return spark.readStream.option("maxFileAge", "36500d").options(**options)
