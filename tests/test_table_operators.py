"""Tests for ranking, lookup joins, entropy, keyed tables and the checkpoint directory."""

import math
import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from clusterwatch import workspace
from clusterwatch.functions.labels import attack_name, entropy
from clusterwatch.operators import lookup
from clusterwatch.operators.ranking import (
    deep_nth_largest,
    top_n_rows_per_group,
    nth_largest,
    running_totals,
    top_value_counts,
)
from clusterwatch.sources.outputs import KeyedTable
from clusterwatch.sources.small import create_small_df


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("groups", [["part"], []])
def test_running_totals_accumulate_across_range_partitions(spark, groups):
    rng = random.Random(3)
    values = [
        (rng.choice("aaab"), rng.randrange(60), rng.randrange(5)) for _ in range(200)
    ]
    df = create_small_df(spark, values, "part STRING, value INT, n BIGINT")
    result = running_totals(df, ["value"], ["n"], groups).collect()
    assert Counter(row[:3] for row in result) == Counter(values)
    for row in result:
        group_rows = [
            (value, n) for part, value, n in values if part == row.part or not groups
        ]
        assert row.n_so_far == sum(n for value, n in group_rows if value <= row.value)
        assert row.n_total == sum(n for _, n in group_rows)


@pytest.mark.parametrize("at_ranks", [nth_largest, deep_nth_largest])
def test_nth_largest_counts_ties_and_falls_back_to_minimum(spark, at_ranks):
    df = create_small_df(
        spark, [(value,) for value in (4, 9, None, 1, 4)], "value DOUBLE"
    )
    assert at_ranks(df, "value", [1, 2, 3, 4, 100]) == [9, 4, 4, 1, 1]
    assert at_ranks(df.limit(0), "value", [1]) == [None]


@pytest.mark.parametrize("n_distinct", [3, 1100, 1_000_003])
def test_deep_nth_largest_is_exact_across_many_partitions(spark, n_distinct):
    df = spark.range(0, 1500, 1, 20).select(
        (col("id") * 7919 % n_distinct).alias("score")
    )
    expected = sorted((i * 7919 % n_distinct for i in range(1500)), reverse=True)
    assert deep_nth_largest(df, "score", range(1, 1001)) == expected[:1000]


def test_top_value_counts_size_is_bounded_regardless_of_partitions_and_ties(spark):
    df = spark.range(0, 90_000, 1, 30).selectExpr("if(id % 3 = 0, 90000, id) AS score")
    counts = dict(top_value_counts(df, "score", 1000).collect())
    assert 1000 <= len(counts) < 1600 and counts[90_000] == 30_000


def test_top_n_limits_skewed_group_before_shuffle(spark, capsys):
    df = spark.range(100).withColumn("hot", col("id") > 9)
    top_n_rows_per_group(df, ["hot"], ["id"], 2).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_large_lookup_is_salted_and_matches_plain_join(
    spark, monkeypatch, capsys, limit, how
):
    keys = ["hot"] * 50 + ["cold", "none", None]
    df = create_small_df(spark, enumerate(keys), "id INT, key STRING")
    lookup_df = create_small_df(
        spark, [("hot", 1), ("cold", 2), (None, 3)], "key STRING, value INT"
    )
    monkeypatch.setattr(lookup, limit, 2)
    joined_df = lookup.join_lookup(df, lookup_df, ["key"], how)
    joined_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([7], 0),
        ([], 0),
        ([1, 1], math.log(2)),
        ([2, 0, 2], math.log(2)),
        ([3, 1], 0.5623351446),
    ],
)
def test_entropy(spark, counts, expected):
    [actual] = (
        create_small_df(spark, [(n,) for n in counts], "n BIGINT")
        .agg(entropy("n"))
        .first()
    )
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)


def test_attack_name_strips_only_one_trailing_dot(spark):
    labels_df = create_small_df(
        spark, zip(["a.", "a..", "a. ", "a.\n", ".", None]), "x STRING"
    )
    names = [row[0] for row in labels_df.select(attack_name("x")).collect()]
    assert names == ["a", "a.", "a. ", "a.\n", "", None]


def test_upsert_writes_only_new_and_changed_rows(spark, tmp_path):
    schema = "id INT, day INT, value DOUBLE"
    table = KeyedTable(f"{tmp_path}/table", schema, ("id", "day"), ("day",))
    assert table.read(spark).count() == 0
    first_batch = [(1, 1, 1.0), (2, 1, None), (3, 2, 3.0)]
    second_batch = [(1, 1, None), (2, 1, None), (4, 1, 4.0)]
    for batch in (first_batch, second_batch):
        partition_filter = col("day").isin([day for _, day, _ in batch])
        table.upsert(
            create_small_df(spark, batch, table.schema), within=partition_filter
        )
    assert sorted(table.read(spark).collect()) == [
        (1, 1, None),
        (2, 1, None),
        (3, 2, 3),
        (4, 1, 4),
    ]
    assert spark.read.parquet(table.path).count() == 5


def mock_session_without_checkpoint_dir(master):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = mock_session_without_checkpoint_dir("yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.new_scratch_path(cluster_session, "job").startswith(
        "hdfs:///shared/clusterwatch/job-"
    )


def test_local_mode_reuses_temporary_checkpoint_dir():
    local_session = mock_session_without_checkpoint_dir("local[2]")
    assert workspace.get_checkpoint_dir(local_session) == workspace.get_checkpoint_dir(
        local_session
    )
