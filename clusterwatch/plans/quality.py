"""Data preview and data quality reports on malformed lines and invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterwatch.operators.quality import diagnose_unusable
from clusterwatch.operators.ranking import top_n_rows
from clusterwatch.sources.captures import validate_lines
from clusterwatch.sources.schema import FEATURES, RECORD_TYPES
from clusterwatch.sources.tables import read_table

PREVIEW_ROWS = 5


def preview_rows(
    spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` archive connections in load order."""
    return top_n_rows(read_table(spark, data_dir, "connections"), ["conn_id"], n)


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each captured line that fails schema validation, with its source file and reason."""
    lines_df = read_table(spark, data_dir, "connection_lines")
    return validate_lines(lines_df, RECORD_TYPES).filter("reason IS NOT NULL")


def unusable_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each connection with null, NaN or infinite features, and its first invalid feature."""
    invalid_df = diagnose_unusable(read_table(spark, data_dir, "connections"), FEATURES)
    return invalid_df.select("conn_id", "n_bad", "first_bad", "problem")
