"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Candidate pairs are found with a count-vector R-tree (``rtree``) and verified against the shingle
sets. A single tree over the whole corpus would not fit in one task and would prune poorly, so Spark
first narrows down which documents need to share a tree. No step introduces false negatives:

1. Documents with identical shingle sets are deduplicated to one representative.
2. A document is pruned if too many of its shingles occur in no other document.
3. Two similar documents share one of their rarest shingles (the prefix filter). Each document is
   assigned to the groups of those shingles, keyed by the smallest id that contains the shingle.
4. Groups are split into tiles of bounded size (``components``), and one tree is built per tile.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, expr, lit, size

from clusterwatch.llm import arrays
from clusterwatch.llm.components import components_in_groups, tiles_for_all_pairs
from clusterwatch.llm.corpus import (
    documents,
    broadcast_if_small,
    aggregate_for_skew_join,
    select_texts,
    filter_by_ids,
    exclude_by_ids,
)
from clusterwatch.llm.rtree import CountVectorTree, meets_jaccard_threshold
from clusterwatch.llm.words import shingle_sets
from clusterwatch.workspace import stored

TILE_SHINGLES = 100_000
# Fixed weight added to each document's shingle count. This bounds the number of documents per tile.
DOCUMENT_WEIGHT = 200
# Step 2 samples this multiple of the largest fraction of unshared shingles that allows a match.
SAMPLE_FRACTION_FACTOR = 1.5


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Two documents share an edge if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``threshold``. ``component_id`` is the smallest id in the connected component.

    A text with fewer than ``width`` words forms a single shingle. A null text or one without words
    has no shingles and no edges. Texts are never truncated. Null and duplicate ids are handled by
    ``corpus.documents``. Other columns are ignored, and empty input produces empty output.
    """
    min_similarity = _as_fraction(threshold)
    doc_nodes, sets = _build_candidate_sets(select_texts(docs), width, min_similarity)

    def find_edges(tiled: DataFrame) -> DataFrame:
        return _apply_per_tile(
            tiled,
            sets,
            partial(_find_spanning_edges, min_similarity),
            "node long, other long",
        )

    groups = _build_prefix_groups(sets, min_similarity)
    components = components_in_groups(groups, find_edges, tile_shingles, tile_shingles)
    component_id = coalesce("component", "node").alias("component_id")
    return doc_nodes.join(components, "node", "left").select(
        "doc_id", "n_shingles", component_id
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's ``representative``.

    Each pair has the smaller ``doc_id``, the ``other_id`` and their ``similarity``. Documents with
    identical sets are represented by the smallest id. A group of n near duplicates yields up to
    n^2 / 2 pairs, so prefer ``find_near_duplicate_groups`` if only the groups are needed. Edge cases
    in the input are handled as in that function.
    """
    min_similarity = _as_fraction(threshold)
    doc_nodes, sets = _build_candidate_sets(select_texts(docs), width, min_similarity)
    tiled = tiles_for_all_pairs(
        _build_prefix_groups(sets, min_similarity), tile_shingles
    )
    schema = "doc_id long, other_id long, similarity double"
    pairs = _apply_per_tile(
        tiled, sets, partial(_find_all_edges, min_similarity), schema
    ).distinct()
    return pairs, doc_nodes.select("doc_id", col("node").alias("representative"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    groups = find_near_duplicate_groups(docs, width, threshold)
    return exclude_by_ids(documents(docs), groups.filter("doc_id != component_id"))


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_candidate_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``node``, and the ``shingles`` of nodes left after steps 1 and 2."""
    if width < 1:
        raise ValueError("a shingle must have at least one word")
    doc_nodes = stored(_group_identical_sets(texts, width), "shingle-classes")
    distinct_texts = exclude_by_ids(texts, doc_nodes.filter("doc_id != node"))
    candidates = (
        doc_nodes.filter("doc_id = node AND n_shingles > 0")
        .join(
            _count_unshared_shingles(distinct_texts, width, threshold), "doc_id", "left"
        )
        .filter(coalesce("n_private", lit(0)) <= _max_missing_shingles(threshold))
    )
    sets = _compute_shingles(filter_by_ids(texts, candidates), width).toDF(
        "node", "shingles"
    )
    return doc_nodes, stored(sets, "shingles")


def _max_missing_shingles(threshold: Fraction) -> Column:
    """Return how many of a document's ``n_shingles`` can be missing from a similar document."""
    max_distance = 1 - threshold
    return expr(
        f"bigint(n_shingles) * {max_distance.numerator} div {max_distance.denominator}"
    )


def _group_identical_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's ``n_shingles`` and ``node``, the smallest id with an identical set."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], width)
            digests = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
            }
            yield pa.record_batch(columns)

    doc_digests = texts.mapInArrow(
        compute_digests, "doc_id long, n_shingles long, digest binary"
    )
    doc_digests = stored(doc_digests, "shingle-digests")
    representatives = aggregate_for_skew_join(
        doc_digests.filter("n_shingles > 0"), "digest", F.min("doc_id").alias("first")
    )
    node = coalesce("first", "doc_id").alias("node")
    return doc_digests.join(representatives, "digest", "left").select(
        "doc_id", "n_shingles", node
    )


def _compute_shingles(
    texts: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return each document's ``shingles`` in the lowest ``sample_fraction`` of the hash space."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], width)
            is_sampled = shingles.view(np.uint64) <= sample_fraction * 2.0**64
            shingle_lists = arrays.to_list_array(
                shingles[is_sampled], arrays.lengths_to_offsets(is_sampled)[offsets]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingle_lists}
            )

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _count_unshared_shingles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``n_private``, a lower bound on the number of shingles unique to each document.

    Sampling the same hash range in all documents is enough to prune most of them. The remaining
    documents go on to the full count, so no match is lost.
    """
    sampled = _compute_shingles(
        texts, width, SAMPLE_FRACTION_FACTOR * float(1 - threshold)
    )
    return (
        sampled.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )


def _build_prefix_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign nodes to groups so that any two similar sets have a ``group`` in common.

    Shingles are ordered globally by ascending document frequency, then by the smallest node that
    contains them. The first shingle that two similar sets share is preceded by at most
    ``_max_missing_shingles`` shingles in either set. For the smaller set the limit is only about
    half that, so a group is dropped unless it falls in this shorter prefix for some member. This
    prunes groups caused by a template that many documents fill in differently.
    """
    node_shingles = sets.select(
        "node",
        size("shingles").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    shingle_counts = node_shingles.groupBy("shingle").agg(count("*"), F.min("node"))
    shared_shingles = stored(
        shingle_counts.toDF("shingle", "holders", "group").filter("holders > 1"),
        "holders",
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("holders"), desc("group"))
    in_short_prefix = col("n_before") <= _max_missing_shingles(
        2 * threshold / (1 + threshold)
    )
    members = (
        node_shingles.join(shared_shingles, "shingle")
        .groupBy("node", "n_shingles", "holders", "group")
        .count()
        .withColumn("n_before", col("n_shingles") - F.sum("count").over(suffix_window))
        .filter(col("n_before") <= _max_missing_shingles(threshold))
        .groupBy("group", "node", (col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"))
        .agg(F.max(in_short_prefix).alias("is_early"))
        .transform(stored, "prefix-groups")
    )
    candidate_groups = broadcast_if_small(
        members.filter("is_early").select("group").distinct()
    )
    return members.join(candidate_groups, "group").drop("is_early")


def _apply_per_tile(
    tiled: DataFrame,
    sets: DataFrame,
    find_edges: Callable[[pa.Table, Sequence[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``find_edges`` with each tile's members, sorted by id, and their shingle sets."""

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        return find_edges(
            tile, [shingles.values.to_numpy() for shingles in tile["shingles"]]
        )

    tile_members = tiled.select("group", "tile", "node", "component").join(sets, "node")
    return tile_members.groupBy("group", "tile").applyInArrow(process_tile, schema)


def _find_spanning_edges(
    threshold: Fraction, tile: pa.Table, sets: Sequence[np.ndarray]
) -> pa.Table:
    """Traverse from each unvisited component, linking every component reached to that root.

    A set is removed from the tree as soon as it is visited, so a group of n near duplicates takes
    about n verifications instead of n^2.
    """
    components = tile["component"].to_pylist()
    tree = CountVectorTree(sets)
    unvisited = defaultdict(list)
    for index, component in enumerate(components):
        unvisited[component].append(index)

    def visit(component: int) -> list[int]:
        for index in unvisited[component]:
            tree.remove(index)
        return unvisited.pop(component)

    edges = []
    for root in sorted(unvisited):
        frontier = visit(root)
        while frontier and unvisited:
            index = frontier.pop()
            for candidate in tree.candidates(index, threshold):
                component = components[candidate]
                if component in unvisited and _thresholded_jaccard(
                    sets[index], sets[candidate], threshold
                ):
                    frontier += visit(component)
                    edges.append((component, root))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])


def _find_all_edges(
    threshold: Fraction, tile: pa.Table, sets: Sequence[np.ndarray]
) -> pa.Table:
    tree, edges = CountVectorTree(sets), []
    for index, shingle_set in enumerate(sets):
        tree.remove(index)
        for candidate in tree.candidates(index, threshold):
            if similarity := _thresholded_jaccard(
                shingle_set, sets[candidate], threshold
            ):
                edges.append((index, candidate, similarity))
    left, right, similarity = np.array(edges).reshape(-1, 3).T
    doc_id, other_id = (
        tile["node"].take(indices.astype(np.int64)) for indices in (left, right)
    )
    return pa.table({"doc_id": doc_id, "other_id": other_id, "similarity": similarity})


def _thresholded_jaccard(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> float:
    """Return the Jaccard similarity of two sets sorted ascending, or 0 if below ``threshold``."""
    overlap = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    is_similar = meets_jaccard_threshold(overlap, len(left), len(right), threshold)
    return overlap / (len(left) + len(right) - overlap) if is_similar else 0.0
