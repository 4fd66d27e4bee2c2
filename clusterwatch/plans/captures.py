"""Jobs that read raw capture files from the ``captures`` directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from clusterwatch.operators.detector import DEFAULT_K, DEFAULT_TOP_N, find_anomalies
from clusterwatch.operators.kmeans import DEFAULT_SEED, QUICK_STOPPING_RULE
from clusterwatch.operators.labels import most_frequent_labels, count_labels
from clusterwatch.operators.model import ClusterModel
from clusterwatch.operators.quality import unusable_rows, usable_rows
from clusterwatch.operators.sweeps import per_row, sweep_cost, sweep_labels
from clusterwatch.plans.model_choice import MANY_CLUSTERS
from clusterwatch.plans.quality import PREVIEW_ROWS
from clusterwatch.plans.traffic import MIXED_SPEC, RAW_SPEC, SCALED_SPEC
from clusterwatch.sources.captures import (
    validate_column_count,
    infer_columns,
    parse_with_inferred_schema,
    find_field_count_mismatches,
    read_lines,
    stream_lines,
    parse_valid_records,
)
from clusterwatch.sources.outputs import write_if_absent
from clusterwatch.sources.schema import FEATURES, RECORD_COLUMNS, RECORD_TYPES
from clusterwatch.sources.small import create_small_df
from clusterwatch.streaming import ingest

log = logging.getLogger(__name__)


def read_with_declared_schema(spark: SparkSession, captures: str) -> DataFrame:
    """Parse well-formed lines with the declared schema, without writing any output."""
    return parse_valid_records(read_lines(spark, captures), RECORD_TYPES)


def read_with_inferred_schema(spark: SparkSession, captures: str) -> DataFrame:
    """Parse every line with 42 fields, inferring column types from the data.

    The input is rejected if most lines have a different field count.
    """
    return parse_with_inferred_schema(
        read_lines(spark, captures), RECORD_COLUMNS, keep_as_text=["label"]
    )


def infer_column_types(
    spark: SparkSession,
    captures: str,
    names: Sequence[str] = RECORD_COLUMNS,
    n_columns: int | None = None,
) -> DataFrame:
    """Return each column's name, narrowest compatible type and number of empty values.

    ``names`` must have ``n_columns`` entries, which defaults to the most common field count.
    """
    columns = infer_columns(read_lines(spark, captures), names, n_columns)
    schema = "position INT, column_name STRING, inferred_type STRING, n_empty BIGINT"
    return create_small_df(spark, columns, schema)


def load_captures(spark: SparkSession, captures: str, output: str) -> DataFrame:
    """Incrementally load new files into ``output`` and return the full typed table.

    Malformed lines are quarantined under ``output``. This runs the streaming ingest once over the
    available files. The ingest tracks processed files, so reruns are idempotent.
    """
    ingest.start(stream_lines(spark, captures), output).awaitTermination()
    return ingest.read_loaded_records(spark, output).drop("file_name")


def count_top_labels(spark: SparkSession, captures: str, output: str) -> DataFrame:
    """Return the 25 most frequent labels in files whose column types must be inferred.

    Lines that do not have 42 fields are written to ``other_width`` under ``output``.
    """
    lines_df = read_lines(spark, captures)
    n_columns = len(RECORD_COLUMNS)
    df = parse_with_inferred_schema(
        lines_df, RECORD_COLUMNS, keep_as_text=["label"], n_columns=n_columns
    )
    write_if_absent(
        find_field_count_mismatches(lines_df, n_columns),
        f"{output}/other_width",
        "text",
    )
    _log_preview(df)
    return most_frequent_labels(df)


def detect_anomalies_in_captures(
    spark: SparkSession,
    captures: str,
    output: str,
    k: int = DEFAULT_K,
    top_n: int = DEFAULT_TOP_N,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load raw capture files and return the most anomalous records.

    Loaded records, quarantined lines and all ``find_anomalies`` outputs are written to ``output``.
    """
    return find_anomalies(
        load_captures(spark, captures, output), MIXED_SPEC, output, k, top_n, seed
    )


def build_clustering_report(
    spark: SparkSession,
    captures: str,
    output: str,
    ks: Sequence[int] = MANY_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a three-section exploratory report for new capture files.

    ``labels`` lists the most frequent labels, ``clusters`` the label counts for two clusters of
    unscaled numeric features, and ``costs`` the mean cost for each k on scaled numeric features.
    Malformed lines, unusable records and the two centroids are written under ``output``.
    """
    valid_df = _load_valid_records(spark, captures, output)
    _log_preview(valid_df)

    model = ClusterModel.fit(valid_df, RAW_SPEC, 2, QUICK_STOPPING_RULE, seed)
    write_if_absent(model.centroid_table(spark), f"{output}/two_centroids")
    for cluster, centroid in enumerate(model.centroids):
        log.info(
            "centroid %d: %s", cluster, dict(zip(RAW_SPEC.numerics, centroid.tolist()))
        )

    sections = [
        most_frequent_labels(valid_df).selectExpr(
            "'labels' AS section", "label", "n AS label_n"
        ),
        count_labels(model.assign(valid_df), "cluster").selectExpr(
            "'clusters' AS section", "2 AS k", "cluster", "label", "n AS cluster_n"
        ),
        per_row(sweep_cost(valid_df, SCALED_SPEC, ks, seed=seed)).selectExpr(
            "'costs' AS section", "k", "mean_cost", "centroids"
        ),
    ]
    report_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), sections
    )
    return report_df.select(
        "section",
        "k",
        "cluster",
        "label",
        "label_n",
        "cluster_n",
        "mean_cost",
        "centroids",
    )


def build_mixed_feature_report(
    spark: SparkSession,
    captures: str,
    output: str,
    ks: Sequence[int] = MANY_CLUSTERS,
    report_k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a two-section follow-up report on scaled numeric and categorical features.

    ``sweep`` lists the total cost, label entropy and centres for each k, including ``report_k``.
    ``report`` counts labels per cluster for the ``report_k`` model, ordered by cluster and label.
    All models share one encoding and one cache. Input that does not have 42 columns is rejected.
    Malformed lines and unusable records are written under ``output``.
    """
    validate_column_count(read_lines(spark, captures), RECORD_COLUMNS)
    valid_df = _load_valid_records(spark, captures, output)
    metrics_df, counts_df = sweep_labels(valid_df, MIXED_SPEC, [*ks, report_k], seed)
    report_df = counts_df.filter(col("k") == report_k).selectExpr(
        "'report' AS section", "*"
    )
    sweep_df = metrics_df.selectExpr("'sweep' AS section", "*")
    combined_df = report_df.unionByName(sweep_df, allowMissingColumns=True)
    return combined_df.orderBy(desc("section"), "k", "cluster", "label")


def _load_valid_records(spark: SparkSession, captures: str, output: str) -> DataFrame:
    df = load_captures(spark, captures, output)
    write_if_absent(unusable_rows(df, FEATURES), f"{output}/unusable")
    return usable_rows(df, FEATURES)


def _log_preview(df: DataFrame) -> None:
    for record in df.head(PREVIEW_ROWS):
        log.info("preview: %s", record)
