"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clusterwatch.llm.jaccard import find_near_duplicate_groups, find_similar_pairs
from clusterwatch.llm.rtree import CountVectorTree
from clusterwatch.llm.words import shingle_sets
from tests.llm import corpora


def shingles(text, width):
    words = corpora.tokenize_lowercase(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_dedup(rows, width, threshold_pct):
    sets = {
        doc_id: shingles(text, width)
        for doc_id, text in corpora.deduplicate_by_id(rows).items()
    }
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    component_ids = corpora.reference_connected_components(sets, edges)
    return sorted((doc_id, len(s), component_ids[doc_id]) for doc_id, s in sets.items())


def family_rows():
    """Build rows with clear and borderline near-duplicate groups.

    Also include a transitive chain, exact duplicates, and unrelated texts that share a passage.
    """
    rng = random.Random(1)
    base = corpora.random_text(rng, 120)
    passage = corpora.random_text(rng, 60)
    texts = [
        corpora.replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(80)
    ]
    texts += [
        f"{passage} {corpora.random_text(rng, rng.randint(1, 40))}" for _ in range(60)
    ]
    chain_words = corpora.words(rng, 200)
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 100, 5)]
    texts += ["Two  words", "two\nWORDS ", "É é", "é é", *[passage] * 30]
    # With single-word shingles, these give Jaccard similarities of exactly 85% and just below.
    boundary_words = corpora.words(rng, 20)
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:17]),
        " ".join(boundary_words[4:]),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *corpora.make_edge_case_rows()]


@given(st.lists(st.text("aAb \n", max_size=20), min_size=1), st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts), width)
    actual = np.split(hashes, offsets[1:-1])
    expected = [shingles(text, width) for text in texts]
    assert [len(a) for a in actual] == [len(e) for e in expected]
    assert [len({*a} & {*actual[0]}) for a in actual] == [
        len(e & expected[0]) for e in expected
    ]


def test_tree_returns_all_similar_sets_with_few_false_positives():
    rng = np.random.default_rng(1)
    bases = [rng.integers(-(2**62), 2**62, size) for size in rng.integers(20, 200, 100)]
    sets = [
        np.sort(base[rng.random(len(base)) < 0.92]) for base in bases for _ in range(3)
    ]
    tree, n_candidates = CountVectorTree(sets), 0
    for index, query in enumerate(map(set, sets)):
        tree.remove(index)
        candidates = set(tree.candidates(index, Fraction(4, 5)))
        next_sets = enumerate(map(set, sets[index + 1 : index + 3]), index + 1)
        similar = {
            i
            for i, other in next_sets
            if 5 * len(query & other) >= 4 * len(query | other)
        }
        assert similar <= candidates
        assert all(candidate > index for candidate in candidates)
        n_candidates += len(candidates)
    assert 100 < n_candidates <= 300


@pytest.mark.parametrize(
    ("width", "percent", "tile"), [(4, 85, 100_000), (5, 80, 2_000), (1, 85, 5_000)]
)
def test_connected_components_match_brute_force(spark, width, percent, tile):
    rows = family_rows()
    actual_df = find_near_duplicate_groups(
        corpora.frame(spark, rows), width, percent / 100, tile
    )
    assert sorted(actual_df.collect()) == brute_force_jaccard_dedup(
        rows, width, percent
    )


def borderline_rows():
    """Build text pairs for every combination of small shared and unique word counts."""
    texts = []
    for pair, (n_common, *n_unique) in enumerate(
        product(range(1, 26), range(4), range(7))
    ):
        common = [f"{pair}-{i}" for i in range(n_common)]
        unique = (
            [f"{pair}-{side}-{i}" for i in range(n)] for side, n in enumerate(n_unique)
        )
        texts += [" ".join(common + words) for words in unique]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("make_rows", "width"), [(family_rows, 5), (borderline_rows, 1)]
)
def test_returns_each_similar_pair_of_distinct_sets_once(spark, make_rows, width):
    rows = make_rows()
    sets = {
        i: frozenset(shingles(text, width))
        for i, text in corpora.deduplicate_by_id(rows).items()
    }
    min_id_by_set = {s: doc_id for doc_id, s in sorted(sets.items(), reverse=True) if s}
    expected = [
        (*sorted((min_id_by_set[a], min_id_by_set[b])), len(a & b) / len(a | b))
        for a, b in combinations(min_id_by_set, 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    pairs_df, members_df = find_similar_pairs(
        corpora.frame(spark, rows), width, tile_shingles=5_000
    )
    assert sorted(pairs_df.collect()) == sorted(expected)
    assert dict(members_df.collect()) == {
        i: min_id_by_set.get(s, i) for i, s in sets.items()
    }


def test_empty_input(spark):
    assert find_near_duplicate_groups(corpora.frame(spark, [])).collect() == []
