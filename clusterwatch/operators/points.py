"""Distributed weighted points, and the two passes used for model fitting: sum and top-N.

A pass applies a function to blocks of points on the executors. Each task emits one model-sized
partial result, so skewed clusters and heavily duplicated rows add no extra cost. Results are
keyed, which lets several models or groups share one pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, desc, element_at, expr, lit, pmod

from clusterwatch.functions.columns import typed_array, quoted
from clusterwatch.operators.geometry import Centres, Layout, to_list_array, to_matrix
from clusterwatch.operators.patches import Patch
from clusterwatch.operators.ranking import top_n_rows_per_group
from clusterwatch.operators.tasks import max_partial_results, shuffle_partitions
from clusterwatch.workspace import setting

# Below this row count, task startup takes longer than the computation for one model.
MIN_ROWS_PER_TASK = 40_000
MAX_ROWS_PER_TASK = 2_000_000
POINTS_PER_BLOCK = 4096
# Approximate number of values a task buffers while grouping points into blocks.
NUMBERS_PER_WINDOW = 6_000_000
# Below this row count, a task buffers nearly its whole partition, so sorting has no benefit.
MIN_ORDERED_ROWS = 200_000

# Above this task count, partial results are merged with a shuffle before being collected.
MAX_UNMERGED_TASKS = 32
N_SALTS = 256

# `slot` is the matrix row index in a sum pass and the score in a top-N pass.
PARTIAL_SCHEMA = "key INT, slot DOUBLE, values ARRAY<DOUBLE>"
PACKED_SCHEMA = "height BIGINT, width BIGINT, data BINARY"


@dataclass(frozen=True, eq=False)
class Block:
    """In-memory points. Each matrix row holds a point, its weight and an identifying hash."""

    matrix: np.ndarray
    _patches: dict[Layout, Patch] = field(default_factory=dict, repr=False)

    @classmethod
    def empty(cls, layout: Layout) -> Block:
        return cls(np.empty((0, layout.n_numerics + len(layout.heights) + 2)))

    def __len__(self) -> int:
        return len(self.matrix)

    def __getitem__(self, index: np.ndarray) -> Block:
        return Block(self.matrix[index])

    @property
    def points(self) -> np.ndarray:
        return self.matrix[:, :-2]

    @property
    def weights(self) -> np.ndarray:
        return self.matrix[:, -2]

    def patch(self, layout: Layout) -> Patch | None:
        """Return the cached patch shared by all models in a pass, or None if not worth building."""
        if layout not in self._patches and Patch.suits(layout, len(self)):
            self._patches[layout] = Patch(layout, self.points, self.weights)
        return self._patches.get(layout)

    def nearest(self, centres: Centres) -> np.ndarray:
        """Return the index of each point's nearest centre. Ties resolve to the lowest index."""
        patch = self.patch(centres.layout)
        return patch.nearest(centres) if patch else centres.nearest(self.points)

    def assign(self, centres: Centres) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centre and the squared distance to it."""
        index = self.nearest(centres)
        return index, centres.sq_dist(self.points, index)

    def with_points(self, points: np.ndarray) -> Block:
        return Block(np.hstack([points, self.matrix[:, -2:]]))

    def with_weights(self, weights: np.ndarray) -> Block:
        return Block(np.column_stack([self.points, weights, self.matrix[:, -1]]))

    def joined(self, other: Block) -> Block:
        return Block(np.vstack([self.matrix, other.matrix]))

    def split_by(self, groups: np.ndarray) -> Iterator[tuple[int, Block]]:
        order = np.argsort(groups, kind="stable")
        group_ids, starts = np.unique(groups[order], return_index=True)
        return zip(
            group_ids.tolist(), map(Block, np.split(self.matrix[order], starts[1:]))
        )

    def uniform(self, *seed: int) -> np.ndarray:
        """Return a random number in (0, 1] per point, deterministic across tasks and retries."""
        bits = self.matrix[:, -1].copy().view(np.uint64)
        for factor in np.random.SeedSequence(seed).generate_state(3, np.uint64) | 1:
            bits = (bits ^ (bits >> 32)) * factor
        return ((bits >> 11) + 1) / 2.0**53

    def sum(self, summarise: Summarise) -> dict[int, np.ndarray]:
        """Run :meth:`PointSet.sum` in memory, so the same fit works on a sample or small group."""
        return dict(summarise(self)) if len(self) else {}

    def top(self, rank: Rank, n: int) -> dict[int, tuple[Block, np.ndarray]]:
        """Run :meth:`PointSet.top` in memory."""
        return {
            key: _top_n_by_score(part, scores, n)
            for key, part, scores in rank(self)
            if len(part)
        }


Summarise = Callable[[Block], Iterable[tuple[int, np.ndarray]]]
Rank = Callable[[Block], Iterable[tuple[int, Block, np.ndarray]]]
Split = Callable[[Block], Iterable[tuple[int, Block]]]
Arrange = Callable[[Block], Iterable[Block]]


def whole(block: Block) -> Iterable[tuple[int, Block]]:
    """Assign every point to group 0, as the ``Split`` for ungrouped data."""
    return [(0, block)]


def build_row_entries(
    df: DataFrame, point: Column, id_column: str | None = None
) -> DataFrame:
    """Build one ``entry`` per row in :class:`Block` format. Sampling requires a unique id."""
    row_hash = f"xxhash64({quoted(id_column)})" if id_column else "0"
    return df.select(concat(point, typed_array(["1", row_hash])).alias("entry"))


def build_distinct_entries(
    df: DataFrame, point: Column, features: Iterable[str], *groups: str
) -> DataFrame:
    """Build one ``entry`` per group and distinct feature combination, weighted by row count."""
    feature_cols = [quoted(name) for name in features]
    counts_df = df.groupBy(*groups, *feature_cols).agg(count("*").alias("_rows"))
    weight_and_hash = typed_array(["_rows", f"xxhash64({', '.join(feature_cols)})"])
    return counts_df.select(*groups, concat(point, weight_and_hash).alias("entry"))


def entry_sparsity_key(layout: Layout) -> Column:
    """Build a sort key shared by entries with the same categories and sparsity pattern.

    The key only affects performance, so features that do not fit in its bits are omitted.
    """
    d = layout.n_numerics
    n_flags = min(layout.n_numerics, 42)
    flags = [f"if(entry[{i}] = 0, 0L, {1 << i}L)" for i in range(n_flags)]
    shifts = enumerate((56, 49, 42)[: len(layout.heights)])
    codes = [
        f"shiftleft(bigint(least(entry[{d + i}] + 1, 127)), {shift})"
        for i, shift in shifts
    ]
    return expr(" | ".join(["0L", *flags, *codes]))


@dataclass(frozen=True)
class PointSet:
    """A DataFrame of points in at most ``n_partitions``, with a reader that decodes its blocks."""

    frame: DataFrame
    read: Callable[[pa.RecordBatch], Iterable[Block]]
    n_partitions: float = math.inf

    @classmethod
    def once(cls, entries: DataFrame) -> PointSet:
        """Wrap the entries without caching, for a single pass."""
        return cls(entries, _read_entries)

    @classmethod
    @contextmanager
    def cached(
        cls,
        entries: DataFrame,
        n_rows: int,
        n_models: int = 1,
        *,
        shuffled: bool,
        arrange: Arrange | None = None,
        order: Column | None = None,
    ) -> Iterator[PointSet]:
        """Cache up to ``n_rows`` entries for repeated passes, and unpersist them on exit.

        Entries are packed into compressed blocks once, avoiding row conversion on every pass.
        Lineage is preserved, so blocks are recomputed after executor loss. Set ``shuffled`` for
        entries from an aggregation: that shuffle gets enough partitions to avoid a second one.
        ``arrange`` groups a task's points before they are split into blocks. It sees one buffered
        window at a time, so large partitions are first sorted by ``order`` to co-locate similar
        entries.
        """
        spark = entries.sparkSession
        n_tasks = max(
            min(
                spark.sparkContext.defaultParallelism,
                n_rows * n_models // MIN_ROWS_PER_TASK + 1,
            ),
            math.ceil(n_rows / MAX_ROWS_PER_TASK),
        )
        if shuffled:
            entries = entries.coalesce(n_tasks)
        else:
            entries = entries.repartition(n_tasks, element_at("entry", -1))
        if order is not None and n_rows >= n_tasks * MIN_ORDERED_ROWS:
            entries = entries.withColumn("_order", order).sortWithinPartitions("_order")
            entries = entries.drop("_order")
        blocks_df = entries.mapInArrow(partial(_pack_blocks, arrange), PACKED_SCHEMA)
        n_shuffle_partitions = max(n_tasks, shuffle_partitions(spark))
        with setting(spark, "spark.sql.shuffle.partitions", str(n_shuffle_partitions)):
            blocks_df.persist()
        try:
            yield cls(blocks_df, _read_packed, n_tasks)
        finally:
            blocks_df.unpersist()

    def sum(self, summarise: Summarise) -> dict[int, np.ndarray]:
        """Apply ``summarise`` to each block and sum the resulting matrices by key."""

        def sum_partition(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
            totals = {}
            for key, matrix in chain.from_iterable(map(summarise, blocks)):
                totals[key] = totals.get(key, 0.0) + matrix
            for key, matrix in totals.items():
                yield _build_partial_batch(key, np.arange(len(matrix)), matrix)

        def merge(partials: DataFrame) -> DataFrame:
            total = vector_to_array(Summarizer.sum(array_to_vector("values")))
            return partials.groupBy("key", "slot").agg(total.alias("values"))

        return {
            key: np.add.reduceat(values, np.unique(slots, return_index=True)[1])
            for key, slots, values in _collect_partials(self._run(sum_partition, merge))
        }

    def top(self, rank: Rank, n: int) -> dict[int, tuple[Block, np.ndarray]]:
        """Return the top ``n`` points per key and their ``rank`` scores, in descending order."""

        def rank_partition(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
            top_by_key = {}
            for key, part, scores in chain.from_iterable(map(rank, blocks)):
                part, scores = _top_n_by_score(part, scores, n)
                if key in top_by_key:
                    top_block, top_scores = top_by_key[key]
                    part = part.joined(top_block)
                    scores = np.append(scores, top_scores)
                top_by_key[key] = _top_n_by_score(part, scores, n)
            for key, (part, scores) in top_by_key.items():
                yield _build_partial_batch(key, scores, part.matrix)

        def merge(partials: DataFrame) -> DataFrame:
            # Salt each key to spread its candidates across tasks before the final per-key top-N.
            for groups in (["key", pmod(F.hash("values"), lit(N_SALTS))], ["key"]):
                top_df = top_n_rows_per_group(partials, groups, [desc("slot")], n)
                partials = top_df.drop("position")
            return partials

        return {
            key: _top_n_by_score(Block(values), scores, n)
            for key, scores, values in _collect_partials(
                self._run(rank_partition, merge)
            )
        }

    def _run(
        self,
        partition_fn: Callable[[Iterable[Block]], Iterator[pa.RecordBatch]],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the partial results of a pass, merged in Spark unless there are few tasks."""
        read = self.read
        n_tasks = min(self.n_partitions, max_partial_results(self.frame.sparkSession))
        df = self.frame.coalesce(n_tasks) if n_tasks < self.n_partitions else self.frame
        partials = df.mapInArrow(
            lambda batches: partition_fn(chain.from_iterable(map(read, batches))),
            PARTIAL_SCHEMA,
        )
        return merge_fn(partials) if n_tasks > MAX_UNMERGED_TASKS else partials


def _top_n_by_score(
    block: Block, scores: np.ndarray, n: int
) -> tuple[Block, np.ndarray]:
    order = np.argsort(-scores)[:n]
    return block[order], scores[order]


def iter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer batches into tables large enough to group into blocks. Column 0 must be an array."""
    buffer, n_values = [], 0
    for batch in batches:
        buffer.append(batch)
        n_values += len(batch.column(0).flatten())
        if n_values >= NUMBERS_PER_WINDOW:
            window = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            n_values = 0
            yield window
    if buffer:
        window = pa.Table.from_batches(buffer).combine_chunks()
        buffer = []
        yield window


def split_into_blocks(window: Block, arrange: Arrange | None) -> Iterator[Block]:
    """Split points into column-major blocks of bounded size that never span arranged groups."""
    for part in (
        arrange(window) if arrange and len(window) > POINTS_PER_BLOCK else [window]
    ):
        for matrix in np.array_split(
            part.matrix, math.ceil(len(part) / POINTS_PER_BLOCK)
        ):
            yield Block(np.asfortranarray(matrix))


def _pack_blocks(
    arrange: Arrange | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise blocks with LZ4 in column-major order, so constant dimensions compress well."""
    for window in iter_windows(batches):
        for block in split_into_blocks(
            Block(to_matrix(window.column(0).chunk(0))), arrange
        ):
            height, width = block.matrix.shape
            data = pa.compress(block.matrix.T.ravel(), "lz4", asbytes=True)
            yield pa.record_batch(
                {"height": [height], "width": [width], "data": [data]}
            )


def _read_packed(batch: pa.RecordBatch) -> Iterator[Block]:
    for height, width, data in zip(*batch.to_pydict().values()):
        buffer = pa.decompress(data, 8 * height * width, "lz4")
        yield Block(np.frombuffer(buffer).reshape(width, height).T)


def _read_entries(batch: pa.RecordBatch) -> Iterator[Block]:
    yield Block(to_matrix(batch.column(0)))


def _build_partial_batch(
    key: int, slots: np.ndarray, matrix: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": np.full(len(matrix), key, np.int32),
            "slot": slots.astype(float),
            "values": to_list_array(
                np.full(len(matrix), matrix.shape[1]), matrix.ravel()
            ),
        }
    )


def _collect_partials(
    partials: DataFrame,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Collect partial results and yield ``(key, slots, values)`` per key, with slots ascending."""
    table = partials.toArrow().sort_by([("key", "ascending"), ("slot", "ascending")])
    key_ranges = np.unique(
        table["key"].to_numpy(), return_index=True, return_counts=True
    )
    for key, start, length in zip(*key_ranges):
        key_rows = table.slice(start, length)
        yield int(key), key_rows["slot"].to_numpy(), to_matrix(
            key_rows["values"].combine_chunks()
        )
