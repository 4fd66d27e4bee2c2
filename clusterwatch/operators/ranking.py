"""Ranks, thresholds and running totals that avoid sorting a whole table in a single partition."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from clusterwatch.operators.lookup import join_lookup
from clusterwatch.operators.tasks import max_partial_results
from clusterwatch.workspace import checkpoint_df

# Hash buckets per requested rank; enough to keep collisions among the top values low.
GROUPS_PER_RANK = 2


def top_n_rows(rows: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``position``."""
    position = row_number().over(Window.orderBy(*order_by))
    return _take_ordered(rows, order_by, n).select(position.alias("position"), "*")


def top_n_rows_per_group(
    rows: DataFrame,
    groups: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark also applies the row number filter before the shuffle, so a skewed group shuffles only
    ``n`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= n)


def nth_largest(
    rows: DataFrame, column: str, ranks: Sequence[int]
) -> list[float | None]:
    """Return the value at each rank in descending order. Duplicates take separate ranks.

    A rank beyond the row count returns the smallest value. Empty input returns None for each rank.
    """
    top_df = _take_ordered(rows.select(column), [desc(column)], max(ranks))
    values = top_df.agg(sort_array(collect_list(column), asc=False)).first()[0]
    return [values[min(rank, len(values)) - 1] if values else None for rank in ranks]


def deep_nth_largest(
    rows: DataFrame, column: str, ranks: Sequence[int]
) -> list[float | None]:
    """Compute ``nth_largest`` for ranks in the thousands, on input that is cheap to scan twice.

    In a single pass, every task would send that many values to one reducer. Here the reducer's
    input size depends only on the rank, regardless of the number of tasks or ties.
    """
    n = max(ranks)
    counts = top_value_counts(rows, column, n).orderBy(desc("value")).take(n)
    if not counts:
        return [None] * len(ranks)
    cum_counts = list(accumulate(row.n for row in counts))
    return [
        counts[min(bisect_left(cum_counts, rank), len(counts) - 1)].value
        for rank in ranks
    ]


def top_value_counts(rows: DataFrame, column: str, n_values: int) -> DataFrame:
    """Return ``value`` and row count ``n`` for the largest distinct values, plus about 40% extra.

    Values are bucketed by hash. The bucket maxima are themselves distinct values, so the
    ``n_values``-th largest maximum is a lower bound on the requested values.
    """
    values_df = rows.select(col(column).alias("value")).filter("value IS NOT NULL")
    bucket = pmod(xxhash64("value"), lit(GROUPS_PER_RANK * n_values))
    bucket_max_df = values_df.groupBy(bucket).agg(F.max("value").alias("value"))
    top_df = bucket_max_df.orderBy(desc("value")).limit(n_values)
    n_top, cutoff = top_df.agg(count("*"), F.min("value")).first()
    candidates_df = (
        values_df.filter(col("value") >= cutoff) if n_top == n_values else values_df
    )
    return candidates_df.groupBy("value").agg(count("*").alias("n"))


def running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative ``<col>_so_far`` (including ties) and ``<col>_total`` per count column.

    Rows are range-partitioned by the sort order. Each partition is summed independently and then
    offset by the subtotals of the preceding partitions, so skewed groups are not a bottleneck.
    """
    # Range boundaries are sampled, so checkpoint to fix them before anything depends on them.
    partitioned_df = checkpoint_df(
        rows.repartitionByRange(*groups, *order_by).withColumn(
            "_piece", struct(*groups, spark_partition_id().alias("_range"))
        )
    )
    group_window = Window.partitionBy(*(col("_piece")[name] for name in groups))
    range_window = Window.partitionBy("_piece")

    offsets = {"_pieces": count("*").over(group_window)}
    total_cols = {}
    for count_col in count_cols:
        for name, offset_window, local_window in [
            (
                f"{count_col}_so_far",
                group_window.orderBy("_piece"),
                range_window.orderBy(*order_by),
            ),
            (f"{count_col}_total", group_window, range_window),
        ]:
            offsets[name] = F.sum(count_col).over(offset_window) - col(count_col)
            total_cols[name] = F.sum(count_col).over(local_window) + coalesce(
                name, lit(0)
            )

    # Only groups that span a partition boundary need offsets: at most two per partition.
    subtotals_df = partitioned_df.groupBy("_piece").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    offsets_df = (
        subtotals_df.withColumns(offsets)
        .filter("_pieces > 1")
        .select("_piece", *total_cols)
    )
    totals_df = join_lookup(partitioned_df, offsets_df, ["_piece"], "left").withColumns(
        total_cols
    )
    return totals_df.select(*rows.columns, *total_cols)


def numbered(
    rows: DataFrame, order_by: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``position``. The sort order must have no ties."""
    totals_df = running_totals(
        rows.withColumn("_one", lit(1)), order_by, ["_one"], groups
    )
    return totals_df.select(
        *rows.columns, col("_one_so_far").cast("int").alias("position")
    )


def _take_ordered(
    rows: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    return (
        rows.coalesce(max_partial_results(rows.sparkSession))
        .orderBy(*order_by)
        .limit(n)
    )
