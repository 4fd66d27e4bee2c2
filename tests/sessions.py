"""Local Spark session for tests."""

from clusterwatch.session import build_session

SETTINGS = {
    "spark.master": "local[4,2]",
    "spark.sql.shuffle.partitions": "3",
    "spark.python.unix.domain.socket.enabled": "true",
}


def local_session():
    """Build a local Spark session with four threads and one retry per failed task."""
    spark = build_session(SETTINGS)
    spark.sparkContext.setLogLevel("OFF")
    return spark
