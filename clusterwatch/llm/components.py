"""Connected components using only DataFrame operations. Nodes may be of any orderable type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clusterwatch.llm.corpus import broadcast_if_small, aggregate_for_skew_join
from clusterwatch.workspace import stored

# A few nodes per tile are enough to connect a cluster spanning up to about exp(this value) tiles.
CONNECTED_LOG_TILES = 7


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    The smallest node itself is omitted from the output. ``input_edges`` has two node columns.
    Large-star and small-star steps alternate until the graph is a star forest (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), so long chains shrink geometrically and
    no node's adjacency list is ever collected in one place.
    """
    node = greatest(*input_edges.columns)
    component = least(*input_edges.columns)
    edges = input_edges.select(node.alias("node"), component.alias("component"))
    while True:
        edges = stored(edges.filter("node != component").distinct(), "links")
        if _is_star_forest(edges):
            return edges
        # Materialize the large-star output because the small-star step reads it twice.
        edges = _small_star(stored(_large_star(edges), "stars"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("component", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    violates_star = (F.min("neighbour") < col("node")) & (count("*") > 1)
    nodes = _symmetrize_edges(edges).groupBy("node").agg(violates_star.alias("crowded"))
    return nodes.filter("crowded").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    min_neighbours = aggregate_for_skew_join(
        edges, "node", F.min("component").alias("smallest")
    )
    joined = edges.toDF("neighbour", "node").join(min_neighbours, "node", "left")
    return joined.select("neighbour", coalesce("smallest", "node")).toDF(
        "node", "component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate_for_skew_join(
        edges, "node", F.min("component").alias("smallest")
    )
    source = expr("if(component = smallest, node, component)")
    return (
        edges.join(min_neighbours, "node")
        .select(source, "smallest")
        .toDF("node", "component")
    )


def components_in_groups(
    members: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    first_tile_weight: int,
    second_tile_weight: int,
) -> DataFrame:
    """Compute ``connected_components`` for a graph whose edges only join nodes sharing a group.

    ``members`` has ``group``, ``node``, ``weight`` and any columns that ``find_edges`` needs.
    ``find_edges`` receives those rows with a ``tile`` of bounded weight and their current
    ``component``. It must return enough edges to preserve connectivity within each
    (``group``, ``tile``).

    A small group fits in one tile. In an oversized group, each node is first assigned to two random
    tiles, which connects any large cluster of similar nodes at linear cost. A second pass compares
    only the nodes outside the group's heaviest component with all others, so no edge is missed.
    """
    candidates = _drop_singleton_groups(members)
    is_oversized = col("total") > first_tile_weight

    # A random graph is only connected if its degree grows with the logarithm of its size.
    n_full_tiles = col("total") / first_tile_weight
    scale_factor = greatest(log(n_full_tiles) / CONNECTED_LOG_TILES, lit(1))
    n_tiles = when(is_oversized, ceil(2 * n_full_tiles / scale_factor)).otherwise(1)
    tiles = array_distinct(array(_hash_bucket(1, n_tiles), _hash_bucket(2, n_tiles)))
    tiled = candidates.select(
        "*", col("node").alias("component"), explode(tiles).alias("tile")
    )
    components = connected_components(find_edges(tiled))

    oversized_groups = candidates.filter(is_oversized)
    if oversized_groups.isEmpty():
        return components
    labelled = oversized_groups.join(components, "node", "left")
    labelled = stored(
        labelled.withColumn("component", coalesce("component", "node")), "groups"
    )
    second_pass_tiles = stored(_build_tile_pairs(labelled, second_tile_weight), "tiles")
    if second_pass_tiles.isEmpty():
        return components
    return connected_components(components.union(find_edges(second_pass_tiles)))


def tiles_for_all_pairs(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign ``members`` to tiles of bounded weight so that every pair in a group shares a tile."""
    labelled = _drop_singleton_groups(members).withColumn("component", col("node"))
    return stored(_build_tile_pairs(labelled, tile_weight), "tiles")


def tiles_across_components(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign tiles like ``tiles_for_all_pairs``, but pairs in one ``component`` may be skipped."""
    candidates = _drop_singleton_groups(members)
    is_oversized = col("total") > tile_weight
    small_groups = candidates.filter(~is_oversized).withColumn("tile", lit(0))
    oversized_groups = candidates.filter(is_oversized)
    if oversized_groups.isEmpty():
        return small_groups
    return small_groups.union(
        stored(_build_tile_pairs(oversized_groups, tile_weight), "tiles")
    )


def _drop_singleton_groups(members: DataFrame) -> DataFrame:
    """Drop single-member groups and add each remaining group's ``total`` weight."""
    totals = members.groupBy("group").agg(
        count("*").alias("n"), F.sum("weight").alias("total")
    )
    return stored(
        members.join(broadcast_if_small(totals.filter("n > 1").drop("n")), "group"),
        "groups",
    )


def _hash_bucket(seed: int, n_buckets: Column) -> Column:
    return pmod(xxhash64(lit(seed), "group", "node"), n_buckets)


def _build_tile_pairs(labelled: DataFrame, tile_weight: int) -> DataFrame:
    """Build tiles pairing each node outside its group's heaviest component with all the others."""
    weights = labelled.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    cores = aggregate_for_skew_join(
        weights, "group", F.max(struct("weight", "component")).alias("core")
    )

    # Nodes outside the core (the heaviest component) use the first buckets; the core uses the rest.
    n_outer = ceil((col("total") - col("core.weight")) / tile_weight)
    n_core = ceil(col("core.weight") / tile_weight)
    in_core = col("component") == col("core.component")
    bucket = when(in_core, n_outer + _hash_bucket(3, n_core)).otherwise(
        _hash_bucket(3, n_outer)
    )
    paired_buckets = sequence(
        lit(0), when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    tile = least("own", "other") * (n_outer + n_core) + greatest("own", "other")
    return (
        labelled.join(cores, "group")
        .filter(n_outer > 0)
        .select("*", bucket.alias("own"), explode(paired_buckets).alias("other"))
        .select(*labelled.columns, tile.alias("tile"))
    )
