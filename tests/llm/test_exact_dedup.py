"""Test exact deduplication against a dictionary-based reference implementation."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clusterwatch.llm import golomb
from clusterwatch.llm.corpus import select_texts
from clusterwatch.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_candidates,
)
from tests.llm import corpora


def make_rows_with_duplicates():
    rng = random.Random(1)
    texts = [corpora.random_text(rng, 5) for _ in range(1500)]
    texts += [*texts[:40], *["a hot text"] * 700, "A hot text", "a hot text "]
    rng.shuffle(texts)
    return [*enumerate(texts), *corpora.make_edge_case_rows()]


def group_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in corpora.deduplicate_by_id(rows).items():
        ids_by_text[text or ""].append(doc_id)
    return ids_by_text.values()


@given(st.sets(st.integers(0, 2**62 - 1) | st.integers(0, 50)))
def test_golomb_round_trip(values):
    values = sorted(values)
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(1).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12 + 2


@pytest.mark.parametrize("spare_bits", [10, -8], ids=["few collisions", "all collide"])
def test_groups_byte_identical_texts(spark, spare_bits):
    rows = make_rows_with_duplicates()
    expected = [
        (i, max(ids), len(ids), i == max(ids))
        for ids in group_duplicates(rows)
        for i in ids
    ]
    actual_df = find_exact_duplicates(corpora.frame(spark, rows), spare_bits)
    assert sorted(actual_df.collect()) == sorted(expected)


def test_candidates_include_all_duplicates_with_few_false_positives(spark):
    rows = make_rows_with_duplicates()
    duplicate_ids = {
        doc_id for ids in group_duplicates(rows) if len(ids) > 1 for doc_id in ids
    }
    candidates = find_duplicate_candidates(
        select_texts(corpora.frame(spark, rows)), 10
    ).collect()
    assert duplicate_ids <= {row.doc_id for row in candidates}
    assert len(candidates) < len(duplicate_ids) + 10


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = corpora.frame(spark, [(1, "a"), (2, "a"), (3, None), (4, "")])
    deduplicated_df = drop_exact_duplicates(docs)
    assert sorted(deduplicated_df.collect()) == sorted(
        docs.filter("doc_id IN (2, 4)").collect()
    )


def test_empty_input(spark):
    assert find_exact_duplicates(corpora.frame(spark, [])).collect() == []
