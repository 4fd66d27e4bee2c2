"""Tests for top-k inner product search against a brute-force reference."""

import math
import random

import numpy as np
import pytest

from clusterwatch.llm.top_k import (
    no_random_access_top_k,
    quantise,
    top_k_inner_products,
)
from tests.llm import corpora

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, rows, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), i)
            for i, vector in rows
            if i != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(results)


def search(spark, queries, rows, k, **options):
    input_dfs = (corpora.frame(spark, data, VECTOR_SCHEMA) for data in (queries, rows))
    return sorted(top_k_inner_products(*input_dfs, k, **options).collect())


@pytest.mark.parametrize(
    "largest", [2, 200, 2**29], ids=["many ties", "plain", "beyond doubles"]
)
def test_results_match_brute_force(spark, largest):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(6)] for _ in range(200)]
    vectors += [*[vectors[0]] * 100, [0] * 6, [], [largest]]
    rows = list(enumerate(vectors))
    queries = rows[::5] + rows[-2:]
    assert search(spark, queries, rows, 5, block_rows=50) == brute_force_top_k(
        queries, rows, 5
    )


def test_scan_terminates_early_when_dimensions_are_correlated():
    rng = np.random.default_rng(1)
    vectors = np.arange(1000.0)[:, None] * 10 + rng.integers(0, 10, (1000, 8))
    top_indices, depths = no_random_access_top_k(
        np.array([[1.0] * 8, [-2.0] * 8]), vectors, 3
    )
    assert np.sort(top_indices).tolist() == [[997, 998, 999], [0, 1, 2]]
    assert depths.max() < 100


def test_handles_nulls_duplicates_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [3, 4])]
    rows = [
        *valid_rows,
        *valid_rows,
        (2, [0, 0]),
        (3, None),
        (4, [9, None]),
        (None, [9, 9]),
    ]
    assert search(spark, rows, rows, 5) == brute_force_top_k(valid_rows, valid_rows, 5)
    assert search(spark, valid_rows[:1], rows, 1, exclude_own_id=False) == [
        (1, 1, 2, 11)
    ]


def test_empty_candidates_or_queries(spark):
    assert search(spark, [], [(1, [1])], 5) == search(spark, [(1, [1])], [], 5) == []


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [math.nan], [math.inf], [-math.inf], [1.0, None], None]
    df = corpora.frame(spark, enumerate(vectors), "vec_id long, embedding array<float>")
    actual = sorted(df.select("vec_id", quantise("embedding")).collect())
    assert [vector for _, vector in actual] == [[128, -1], *[None] * 5]
