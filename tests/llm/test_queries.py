"""Tests that each query with a SQL equivalent matches the result of that SQL in DuckDB."""

import pytest

from clusterwatch.llm import queries, queries_sql
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("name", [name for name in vars(queries_sql) if name.isupper()])
def test_query_matches_reference_sql(spark, corpus_dir, name):
    result_df = getattr(queries, name.lower())(spark, corpus_dir)
    assert_same_rows(result_df, run_sql(getattr(queries_sql, name), corpus_dir))
