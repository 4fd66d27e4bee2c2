"""Maintain a running top N of live connections by distance from their assigned profiles.

Only connections that enter the top N are written, and reads rank those rows. A duplicate is either
already in the top N or misses the cutoff again, so the stream needs no deduplication state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from clusterwatch.operators.detector import DEFAULT_TOP_N
from clusterwatch.operators.model import ClusterModel
from clusterwatch.operators.quality import usable_rows
from clusterwatch.operators.ranking import top_n_rows
from clusterwatch.plans.traffic import (
    deduplicate_connections,
    load_or_create_profile_model,
)
from clusterwatch.sources.outputs import read_if_present
from clusterwatch.sources.schema import FEATURES, to_ddl
from clusterwatch.sources.small import create_small_df
from clusterwatch.streaming.feed import start_foreach_batch_sink, read_live_stream
from clusterwatch.workspace import new_scratch_path

CANDIDATE_TYPES = {"conn_id": "BIGINT", "profile_id": "BIGINT", "sq_dist": "DOUBLE"}


def stream_top_distances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the available feed data and return the top 100 connections by distance."""
    output = output or new_scratch_path(spark, "leaderboard")
    model = load_or_create_profile_model(spark, data_dir, output)
    start(read_live_stream(spark, data_dir), model, output).awaitTermination()
    return leaders(spark, output)


def start(
    stream_df: DataFrame,
    model: ClusterModel,
    output: str,
    interval: str | None = None,
    n: int = DEFAULT_TOP_N,
) -> StreamingQuery:
    """Start a query that maintains the top ``n`` connections by distance under ``output``."""

    def update_top_n(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        current_top = leaders(spark, output, n).drop("position").collect()
        cutoff = (
            min(row.sq_dist for row in current_top) if len(current_top) == n else 0.0
        )
        candidates_df = get_top_n_per_partition(
            batch_df.where(col("sq_dist") >= cutoff), n
        )
        combined_df = candidates_df.union(
            create_small_df(spark, current_top, to_ddl(CANDIDATE_TYPES))
        )
        if new_rows := set(
            _get_global_top_n(combined_df, n).drop("position").collect()
        ) - set(current_top):
            new_rows_df = create_small_df(
                spark, new_rows, to_ddl(CANDIDATE_TYPES)
            ).coalesce(1)
            new_rows_df.write.parquet(f"{output}/entrants", mode="append")

    scored_df = model.assign(usable_rows(stream_df, FEATURES)).select(*CANDIDATE_TYPES)
    return start_foreach_batch_sink(
        scored_df, update_top_n, f"{output}/checkpoint", interval
    )


def leaders(spark: SparkSession, output: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Read the top ``n`` by descending distance, then lowest ``conn_id``. Safe while streaming."""
    return _get_global_top_n(
        read_if_present(spark, f"{output}/entrants", to_ddl(CANDIDATE_TYPES)), n
    )


def get_top_n_per_partition(scored_df: DataFrame, n: int) -> DataFrame:
    """Return each partition's top ``n`` distinct connections by distance, to reduce the shuffle."""

    def select_top_n(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        running_top = []
        for batch_pdf in batches:
            deduplicated_pdf = pd.concat([*running_top, batch_pdf]).drop_duplicates(
                "conn_id"
            )
            running_top = [
                deduplicated_pdf.sort_values(
                    ["sq_dist", "conn_id"], ascending=[False, True]
                ).head(n)
            ]
        yield from running_top

    return scored_df.mapInPandas(select_top_n, scored_df.schema)


def _get_global_top_n(scored_df: DataFrame, n: int) -> DataFrame:
    return top_n_rows(
        deduplicate_connections(scored_df), [desc("sq_dist"), "conn_id"], n
    )
