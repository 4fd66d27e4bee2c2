"""Tests for grouping nodes by shared keys against an in-memory inverted index."""

import random
from collections import Counter, defaultdict

import pytest

from clusterwatch.llm import shared_keys
from clusterwatch.sources.small import create_small_df
from clusterwatch.workspace import stored_lists


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"CROWDED_NODES": 40, "PROBED_EVERY": 4},
        {"KEYS_PER_TASK": 200, "OPEN_LISTS": 2},
    ],
    ids=["buckets", "crowded", "many-tasks"],
)
def test_shared_key_counts_match_inverted_index(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(shared_keys, name, value)
    rng = random.Random(1)
    key_pool = [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(3000)),
    ]
    rows = [
        (node, [7, *rng.sample(key_pool, rng.randint(0, 20))]) for node in range(253)
    ]
    rows += [(253, []), (254, key_pool[:30]), (255, key_pool[:30])]
    nodes_by_key = defaultdict(list)
    for node, keys in rows:
        for key in keys:
            nodes_by_key[key].append(node)

    df = create_small_df(spark, rows, "node long, keys array<long>").repartition(3)
    nodes_df = stored_lists(df.select("*", shared_keys.probe("keys")), "nodes")
    actual = shared_keys.sharing_groups(
        nodes_df, len(rows), sum(map(len, nodes_by_key.values()))
    ).collect()

    nodes_by_group = defaultdict(set)
    for row in actual:
        nodes_by_group[row.group].add(row.node)
    key_counts = Counter()
    for row in actual:
        group = nodes_by_group[row.group]
        assert (row.n, row.first) == (len(group), min(group)) and row.drawn in group
        key_counts[row.node, frozenset(group)] += row.n_keys
    expected_groups = (
        frozenset(group) for group in nodes_by_key.values() if len(group) > 1
    )
    assert key_counts == Counter(
        (node, group) for group in expected_groups for node in group
    )
