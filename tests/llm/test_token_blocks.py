"""Tests for aggregating counts by key across token blocks and returning them to each block."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clusterwatch.llm import arrays
from clusterwatch.llm.token_blocks import TokenBlocks
from tests.llm import corpora


def test_looks_up_counts_of_any_size_without_shuffling_blocks(spark):
    words = [f"w{n}" for n in (1, 2, 254, 255, 256, 70_000) for _ in range(n)]
    rows = [(i, " ".join(words[i::7])) for i in range(7)]
    docs_df = corpora.frame(spark, rows).select(
        "doc_id", "text", lit(True).alias("trains")
    )
    tables_before = spark.catalog.listTables()

    blocks = TokenBlocks.of(docs_df, 1000).count(
        "n", lambda block, _: (block.tokens, block.trains)
    )
    counts_df = blocks.map(
        lambda block, lookup: pa.table({"n": lookup("n", block.tokens)}), "n long"
    )
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert Counter(counts_df.toPandas().n) == {
        n: n for n in (1, 2, 7, 254, 255, 256, 70_000)
    }
    assert plan.count("Exchange") == 1
    assert spark.catalog.listTables() == tables_before


def test_sliced_exchange_returns_a_result_for_every_key(spark):
    rows = [(i, " ".join(f"w{n}" for n in range(i, 200))) for i in range(5)]
    docs_df = corpora.frame(spark, rows).select(
        "doc_id", "text", lit(True).alias("trains")
    )

    def emit_values(block, _):
        keys = np.unique(block.tokens)
        return keys, {"echo": (keys % 1000, np.arange(len(keys) + 1))}

    def average_by_key(key_indices, echo):
        return np.bincount(key_indices, echo) / np.bincount(key_indices)

    def check_lookups(block, lookup):
        return pa.table(
            {"is_right": lookup("echo", block.tokens) == block.tokens % 1000}
        )

    blocks = TokenBlocks.of(docs_df).exchange(
        "echo", emit_values, "echo array<long>", average_by_key, n_slices=2
    )
    assert (
        blocks.map(check_lookups, "is_right boolean").where("is_right").count()
        == blocks.n_tokens
    )


@pytest.mark.parametrize("n", [0, 1, 2, 1024, 5000])
@pytest.mark.parametrize("bound", [50, 2**63])
def test_factorize_hashes_matches_numpy_unique_for_dense_and_sparse_values(n, bound):
    rng = np.random.default_rng(n)
    hashes = rng.choice(rng.integers(-bound, bound, 900), n)
    expected = np.unique(hashes, return_inverse=True)
    assert all(map(np.array_equal, arrays.factorize_hashes(hashes), expected))
