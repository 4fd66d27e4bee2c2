"""SparkSession builder with defaults tuned for these jobs. Any other session works too."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods above this size, which codegen for wide rows can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and cluster size come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("clusterwatch")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
