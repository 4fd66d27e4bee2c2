"""Incrementally upsert live traffic scores, one received date at a time."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from clusterwatch.operators.detector import Detector
from clusterwatch.plans.traffic import (
    deduplicate_connections,
    load_or_create_profile_detector,
)
from clusterwatch.sources.outputs import KeyedTable
from clusterwatch.sources.small import MAX_DAYS, collect_at_most, create_small_df
from clusterwatch.sources.tables import read_table
from clusterwatch.workspace import new_scratch_path, stored

SCORE_SCHEMA = "conn_id BIGINT, started_date DATE, profile_id BIGINT, sq_dist DOUBLE, is_anomaly BOOLEAN"

log = logging.getLogger(__name__)


def daily_score_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    received_dates: Iterable[date] | None = None,
) -> DataFrame:
    """Upsert scores for ``received_dates`` (default: all) into ``scores`` under ``output``.

    Returns the full table. Rerun the job to resume after an interruption.
    """
    output = output or new_scratch_path(spark, "daily-scores")
    live_df = read_table(spark, data_dir, "live_connections")
    upsert_daily_scores(
        live_df,
        load_or_create_profile_detector(spark, data_dir, output),
        output,
        received_dates,
    )
    return score_table(output).read(spark)


def score_table(output: str) -> KeyedTable:
    """Return the score table, with one row per connection, partitioned by start date."""
    keys = ("conn_id", "started_date")
    return KeyedTable(
        f"{output}/scores", SCORE_SCHEMA, keys, partition_by=("started_date",)
    )


def upsert_daily_scores(
    live_df: DataFrame,
    detector: Detector,
    output: str,
    received_dates: Iterable[date] | None = None,
) -> None:
    """Score the rows received on each day and upsert them, one commit per day.

    Late-arriving rows go to their start date's partition, and days can be processed in any order.
    A completed day is recorded with its delivery count and skipped until that count changes. An
    interrupted day is upserted again, which inserts only the missing scores.

    ``live_df`` is scanned twice regardless of the number of days: once to count deliveries per
    day and once to score the pending days.
    """
    spark = live_df.sparkSession
    date_cols = {"day": to_date("received_at"), "started_date": to_date("started_at")}
    live_df = live_df.withColumns(date_cols)
    if received_dates is not None:
        live_df = live_df.filter(col("day").isin(list(received_dates)))
    daily_stats_df = live_df.groupBy("day").agg(
        count("*").alias("n_deliveries"), F.min("started_date"), F.max("started_date")
    )
    progress_table = KeyedTable(
        f"{output}/finished_days", "day DATE, n_deliveries BIGINT", ("day",)
    )
    pending_df = daily_stats_df.join(
        progress_table.read(spark), ["day", "n_deliveries"], "left_anti"
    )
    if not (pending_days := sorted(collect_at_most(pending_df, MAX_DAYS, "days"))):
        return

    scored_df = detector.score(
        live_df.filter(col("day").isin([row.day for row in pending_days]))
    )
    scored_df = scored_df.select(
        "conn_id", "started_date", "profile_id", "sq_dist", "is_anomaly", "day"
    )
    staged_df = stored(scored_df, "scores", "day")
    for day, n_deliveries, *start_date_range in pending_days:
        updates_df = deduplicate_connections(
            staged_df.filter(col("day") == day).drop("day")
        )
        score_table(output).upsert(
            updates_df, within=col("started_date").between(*start_date_range)
        )
        progress_table.append(
            create_small_df(spark, [(day, n_deliveries)], progress_table.schema),
            n_deliveries,
        )
        log.info("merged the connections received on %s", day)
