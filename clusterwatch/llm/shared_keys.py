"""Grouping of nodes by shared keys, where most keys are unique. No Python runs on the executors.

Shuffling and sorting one row per key costs far more than the key's eight bytes. Instead, each key
hash and node id are packed into one long, and these are shuffled as one array per hash bucket.
Sorting a bucket makes the nodes of each key adjacent. A hot key would skew its bucket, so hot keys
keep one row per node, and those rows are never collected in a single partition.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    posexplode_outer,
    shiftright,
    transform,
    when,
    xxhash64,
)

from clusterwatch.llm.corpus import broadcast_if_small
from clusterwatch.operators.tasks import shuffle_partitions
from clusterwatch.workspace import LIST_BLOCK_BYTES, setting, stored, stored_lists

KEYS_PER_TASK, BUCKETS_PER_TASK = 1_000_000, 16
# Number of slices the keys are split into. Only one slice is shuffled at a time.
N_SLICES = 2
# Maximum number of lists a task builds at once before falling back to sort-based aggregation.
OPEN_LISTS = 200_000
AGG_FALLBACK_THRESHOLD_KEY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
# A key is hot above roughly CROWDED_NODES nodes, estimated by sampling one node in PROBED_EVERY.
CROWDED_NODES, PROBED_EVERY = 50_000, 256

MEMBER_COLUMNS = ["node", "group", "n", "n_keys", "first", "drawn"]


def probe(keys: str) -> Column:
    """Return ``keys`` for a sample of nodes and null for the rest. Only used to detect hot keys."""
    return when(pmod(F.hash(keys), lit(PROBED_EVERY)) == 0, col(keys)).alias("probe")


def sharing_groups(nodes: DataFrame, n_nodes: int, n_keys: int) -> DataFrame:
    """Group nodes by shared keys, returning a row for each ``node`` of each ``group``.

    A group has ``n`` > 1 nodes, and its ``n_keys`` column counts keys held by exactly those nodes.

    ``nodes`` must come from ``stored_lists``. Each row has a ``node`` id in ``[0, n_nodes)``,
    distinct ``keys`` and their ``probe``. The ``n_keys`` argument bounds the total key count.

    A group's leaders are its ``first`` node and a random node (``drawn``), chosen by the same hash
    in every group. A group's keys may be split across several rows per node. No shared key is
    missed, but a hash collision can very rarely merge two keys.
    """
    spark = nodes.sparkSession
    keys = nodes.select("node", explode("keys").alias("key"))
    sample_counts = nodes.select(explode("probe").alias("key")).groupBy("key").count()
    hot_keys = broadcast_if_small(
        sample_counts.filter(col("count") > CROWDED_NODES / PROBED_EVERY).drop("count")
    )
    member_dfs = []
    if not hot_keys.isEmpty():
        member_dfs.append(_members_from_rows(keys.join(hot_keys, "key")))
        keys = keys.join(hot_keys, "key", "left_anti")

    n_tasks = max(
        shuffle_partitions(spark), math.ceil(n_keys / N_SLICES / KEYS_PER_TASK)
    )
    n_buckets = N_SLICES * n_tasks * BUCKETS_PER_TASK
    keys = keys.withColumn("bucket", pmod(F.hash("key"), lit(n_buckets)))
    # Tasks hold their lists in memory, so limit the partition size on both sides of the shuffle.
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", str(LIST_BLOCK_BYTES)),
        setting(spark, "spark.sql.shuffle.partitions", str(n_tasks)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, AGG_FALLBACK_THRESHOLD_KEY, str(OPEN_LISTS)),
    ):
        for slice_index in range(N_SLICES):
            member_dfs.append(
                _members_from_buckets(
                    keys.filter(col("bucket") % N_SLICES == slice_index), n_nodes
                )
            )
    return reduce(DataFrame.union, member_dfs)


def _members_from_buckets(keys: DataFrame, n_nodes: int) -> DataFrame:
    node_bits = max(n_nodes.bit_length(), 1)
    entries = expr(
        f"sort_array(collect_list(xxhash64(key) << {node_bits} | node)) AS entries"
    )
    neighbour_shares_key = (
        f"(entry ^ get(entries, at {sign} 1)) >> {node_bits} = 0" for sign in "+-"
    )
    nodes = expr(f"sort_array(collect_list(entry & {2**node_bits - 1}L)) AS nodes")
    groups = (
        keys.groupBy("bucket")
        .agg(entries)
        # With a non-outer explode, Spark would sort each array again to check whether it is empty.
        .select("*", posexplode_outer("entries").alias("at", "entry"))
        .filter(" OR ".join(neighbour_shares_key))
        .groupBy("bucket", shiftright("entry", node_bits))
        .agg(nodes)
        .groupBy("nodes")
        .agg(count("*").cast("int").alias("n_keys"))
        .withColumn("lots", transform("nodes", lambda node: xxhash64(node)))
        .selectExpr(
            "nodes", "n_keys", "int(array_position(lots, array_min(lots))) AS winner"
        )
        .transform(stored_lists, "sharing-groups")
    )
    groups_with_leaders = groups.selectExpr(
        "*",
        "xxhash64(nodes) AS group",
        "bigint(size(nodes)) AS n",
        "nodes[0] AS first",
        "element_at(nodes, winner) AS drawn",
    )
    return groups_with_leaders.withColumn("node", explode("nodes")).select(
        MEMBER_COLUMNS
    )


def _members_from_rows(keys: DataFrame) -> DataFrame:
    members = stored(keys.selectExpr("node", "key AS group"), "crowded-keys")
    groups = members.groupBy("group").agg(
        count("*").alias("n"),
        F.min("node").alias("first"),
        min_by("node", xxhash64("node")).alias("drawn"),
    )
    return (
        members.join(broadcast_if_small(groups), "group")
        .withColumn("n_keys", lit(1))
        .select(MEMBER_COLUMNS)
    )
