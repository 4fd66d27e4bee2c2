"""Walk-forward backtest of the detector on unseen traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_date, trunc

from clusterwatch.functions.labels import NORMAL
from clusterwatch.operators.detector import DEFAULT_K, DEFAULT_TOP_N, Detector
from clusterwatch.operators.kmeans import DEFAULT_SEED
from clusterwatch.plans.traffic import MIXED_SPEC, archive
from clusterwatch.sources.outputs import materialize_by_date
from clusterwatch.sources.small import create_small_df

REPORT_SCHEMA = (
    "week_start DATE, n_train BIGINT, n_test BIGINT, n_normal BIGINT, n_flagged BIGINT, "
    "n_false_alarms BIGINT, threshold DOUBLE, centroids ARRAY<ARRAY<DOUBLE>>"
)


def backtest_detector(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    top_n: int = DEFAULT_TOP_N,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count each week's alerts and false positives using a detector fitted on all prior weeks.

    Weeks start on Monday. The encoding, centres and threshold are fitted on earlier rows only. The
    archive is partitioned by week once, so each fit and count reads only the weeks it needs.
    """
    week_start = trunc(to_date("started_at"), "week").alias("week")
    df = archive(spark, data_dir).select(*MIXED_SPEC.columns, "label", week_start)
    df, weeks = materialize_by_date(df, "week")
    is_normal = col("label") == f"{NORMAL}."
    is_flagged = col("is_anomaly")
    count_exprs = [
        count("*"),
        *map(count_if, (is_normal, is_flagged, is_normal & is_flagged)),
    ]

    report_rows = []
    for week in weeks[1:]:
        detector = Detector.fit(
            df.filter(col("week") < week), MIXED_SPEC, k, top_n, seed
        )
        metrics = (
            detector.score(df.filter(col("week") == week)).agg(*count_exprs).first()
        )
        n_train = detector.model.space.n_rows
        centroids = list(detector.model.centroids)
        report_rows.append((week, n_train, *metrics, detector.threshold, centroids))
    return create_small_df(spark, report_rows, REPORT_SCHEMA)
