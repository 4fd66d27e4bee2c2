"""Spark session configs that limit model size, since the model is sent to every task.

A job that would exceed a limit fails with an error naming the config key. Nothing is truncated.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MAX_DIMENSIONS = "spark.clusterwatch.maxDimensions"
MAX_COORDINATES = "spark.clusterwatch.maxCoordinates"

DEFAULTS = {
    # A column with higher cardinality than this is more likely an identifier than a category.
    MAX_DIMENSIONS: 50_000,
    # Centroids times dimensions: 160 MB of doubles.
    MAX_COORDINATES: 20_000_000,
}


def limit(config_key: str) -> int:
    return int(SparkSession.active().conf.get(config_key, None) or DEFAULTS[config_key])
