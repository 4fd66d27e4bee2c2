"""Exact top-k inner product search, using the no-random-access (NRA) algorithm.

Candidates and queries are hash-partitioned into blocks, and each pair of blocks is processed as one
group. Within a group, every dimension is a sorted list, scanned in descending order for queries
that weight it positively and in ascending order otherwise. An unread entry lies between the last
value read and the end of the list, which gives every score a lower and an upper bound. A query
stops as soon as no candidate outside its top k has an upper bound that reaches the k-th best lower
bound. Exact scores are then computed only for the top k.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2003.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from clusterwatch.operators.ranking import top_n_rows_per_group
from clusterwatch.workspace import stored

BLOCK_ROWS = 8192
QUERY_BATCH_SIZE = 128
# Scan depths, as fractions of the list length, at which the stopping condition is checked.
SCAN_FRACTIONS = (1 / 16, 1 / 2, 7 / 8, 31 / 32, 1)


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null if any is null, NaN or infinite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and a ``vector`` of integers. Ties go to the smaller id, and a
    query with fewer than ``k`` candidates returns all of them.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the greatest vector.
    Short or empty vectors are zero-padded. Scores are clamped to the 64-bit range. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = stored(_clean_vectors(queries), "queries"), stored(
        _clean_vectors(candidates), "vectors"
    )
    n_query_blocks, n_row_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ):
        block = pmod(F.hash("vec_id"), lit(n_blocks)).alias(block_col)
        other_blocks = explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(
            other_col
        )
        return df.select("*", block, other_blocks).groupBy("query_block", "row_block")

    def search(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _search_block(query_block, row_block, k + exclude_own_id)

    matches = (
        group_by_block_pair(
            queries, "query_block", n_query_blocks, "row_block", n_row_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates, "row_block", n_row_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    if exclude_own_id:
        matches = matches.filter("query_id != vec_id")
    top_matches = top_n_rows_per_group(
        matches, ["query_id"], [desc("score"), "vec_id"], k
    )
    return top_matches.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid = typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _search_block(query_block: pa.Table, row_block: pa.Table, k: int) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not len(query_block) or not len(row_block):
        return pa.table([np.empty(0, np.int64)] * 3, names)
    row_block = row_block.sort_by("vec_id")
    vectors = _to_matrix(
        pa.chunked_array(query_block["vector"].chunks + row_block["vector"].chunks)
    )

    # Doubles represent integers exactly up to 2^53. Beyond that, fall back to Python integers.
    max_abs = np.abs(vectors.astype(float)).max(axis=0)
    vectors = vectors.astype(
        float if (max_abs @ max_abs + 1) * len(row_block) < 2**52 else object
    )
    queries, candidates = np.split(vectors, [len(query_block)])

    top_indices, _ = no_random_access_top_k(
        queries, candidates, min(k, len(candidates))
    )
    scores = np.stack(
        [(queries * candidates[indices]).sum(axis=1) for indices in top_indices.T],
        axis=1,
    )
    query_ids = np.repeat(query_block["vec_id"].to_numpy(), top_indices.shape[1])
    scores = np.clip(scores.ravel(), -(2**63), 2**63 - 1).astype(np.int64)
    return pa.table(
        [query_ids, row_block["vec_id"].take(top_indices.ravel()), scores], names
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def no_random_access_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidate indices, unordered, and the scan depth it reached."""
    n = len(candidates)
    values = np.vstack([candidates.T, -candidates.T])
    sorted_indices = np.argsort(-values, axis=1)
    sorted_values = np.take_along_axis(values, sorted_indices, axis=1)
    # Scale scores by n to leave room for a tie-breaker that favours earlier candidates.
    weights = np.maximum(np.hstack([queries, -queries]), 0) * n
    tie_breaker = np.arange(n)[::-1]

    top_indices = np.empty((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    lower_bounds = np.repeat(sorted_values[:, -1:], n, axis=1)
    n_scanned = 0
    for depth in sorted({math.ceil(fraction * n) for fraction in SCAN_FRACTIONS}):
        np.put_along_axis(
            lower_bounds,
            sorted_indices[:, n_scanned:depth],
            sorted_values[:, n_scanned:depth],
            1,
        )
        upper_bounds = np.maximum(lower_bounds, sorted_values[:, [depth - 1]])
        n_scanned = depth
        pending = np.flatnonzero(depths == 0)
        for batch in np.split(
            pending, np.arange(QUERY_BATCH_SIZE, len(pending), QUERY_BATCH_SIZE)
        ):
            min_scores = weights[batch] @ lower_bounds + tie_breaker
            min_scores.partition(n - k, axis=1)
            may_qualify = (
                weights[batch] @ upper_bounds + tie_breaker >= min_scores[:, [n - k]]
            )
            is_done = np.count_nonzero(may_qualify, axis=1) == k
            top_indices[batch[is_done]] = np.nonzero(may_qualify[is_done])[1].reshape(
                -1, k
            )
            depths[batch[is_done]] = depth
    return top_indices, depths
