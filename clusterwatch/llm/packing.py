"""Cost-balanced packing of tokenised documents into training sequences.

Attention does not cross document boundaries, so a sequence with one long piece costs more to train
on than one with many short pieces. Assigning pieces, longest first, to the cheapest sequence with
enough capacity balances these costs and reduces stragglers in each training step.

Pieces are hash-partitioned into pools of bounded size, which is the only shuffle, and each pool is
packed independently. A pool is a random sample of the corpus, so all pools have similar results.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8, octet_length, pmod, xxhash64

from clusterwatch.llm import arrays
from clusterwatch.llm.bpe import Encoder
from clusterwatch.llm.corpus import broadcast_model, select_texts
from clusterwatch.llm.vocabulary import Vocabulary

POOL_BYTES = 8 << 20
# Per-document overhead added to the text size. This bounds the number of pieces in a pool.
DOCUMENT_BYTES = 64

PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
PACKED_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "sequence_cost double, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for training on a piece of n tokens.

    A transformer layer of width d takes about 24 d^2 n + 4 d n^2 operations. The defaults match
    that ratio for d = 768.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def of(self, n_tokens: int | np.ndarray) -> float | np.ndarray:
        return self.linear * n_tokens + self.quadratic * n_tokens**2


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    end_id: int = 0,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A document has ``doc_tokens`` tokens: its BPE ids followed by ``end_id``. A piece holds
    ``length`` tokens beginning at ``start``, as little-endian 32-bit ``ids``, and is placed at
    ``offset`` in sequence ``sequence_id``. Every token is in exactly one piece, sequences have no
    gaps, and each pool needs less than one sequence of padding in total. Sequence ids are unique
    but not consecutive.

    A null or empty text yields only ``end_id``, and a long text is split into as many pieces as
    needed. Ties in piece length go to the smaller ``doc_id``, and ties in sequence cost to the
    earlier sequence. Null and duplicate ids are handled by ``corpus.documents``. Other columns are
    ignored. Empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    n_bytes = texts.agg(
        F.sum(octet_length("text").cast("long") + DOCUMENT_BYTES)
    ).first()[0]
    n_pools = math.ceil((n_bytes or 1) / pool_bytes)
    get_vocabulary = broadcast_model(docs.sparkSession, vocabulary)
    id_dtype = np.min_scalar_type(max(len(vocabulary.pieces), end_id))

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(get_vocabulary())
        for batch in arrays.split_text_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            yield _pieces(batch["doc_id"], ids, np.diff(offsets) + 1, capacity)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, id_dtype, capacity, cost, n_pools)

    pool_id = pmod(xxhash64("doc_id", "start"), lit(n_pools))
    pieces = texts.mapInArrow(tokenise_and_split, PIECE_SCHEMA).withColumn(
        "pool", pool_id
    )
    return pieces.groupBy("pool").applyInArrow(pack, PACKED_SCHEMA)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document into pieces of ``capacity`` tokens, plus any remainder."""
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    starts = (
        arrays.positions_within_items(arrays.lengths_to_offsets(n_pieces)) * capacity
    )
    offsets = arrays.lengths_to_offsets(
        np.minimum(doc_tokens[doc_indices] - starts, capacity)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": arrays.to_binary_array(ids, offsets).cast(pa.binary()),
        }
    )


def _pack_pool(
    pool: pa.Table, id_dtype: np.dtype, capacity: int, cost: AttentionCost, n_pools: int
) -> pa.Table:
    pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    ids = [np.frombuffer(piece, id_dtype) for piece in pool["ids"].to_pylist()]
    assignments = sorted(
        assign_pieces_to_sequences([len(piece) for piece in ids], capacity, cost)
    )
    sequence, offset, piece, piece_offset, length = np.array(assignments, np.int64).T
    segments = (
        ids[i][start : start + n] for i, start, n in zip(piece, piece_offset, length)
    )
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(piece),
            "start": pool["start"].to_numpy()[piece] + piece_offset,
            "length": length,
            "doc_tokens": pool["doc_tokens"].take(piece),
            "sequence_id": sequence * n_pools + pool["pool"][0].as_py(),
            "offset": offset,
            "sequence_cost": np.bincount(sequence, cost.of(length))[sequence],
            "ids": pa.array(
                [segment.astype("<u4").tobytes() for segment in segments], pa.binary()
            ),
        }
    )


def assign_pieces_to_sequences(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign pieces to the minimum number of sequences that can hold their tokens.

    Yields (sequence index, offset in the sequence, piece index, offset in the piece, length).
    A piece that fits in no sequence is split: it fills the sequence with the most free capacity,
    and the remainder is requeued by length.
    """
    pending = sorted((-length, piece, 0) for piece, length in enumerate(lengths))
    # Pieces come longest first, so a sequence moved to `cost_heap` can fit any remaining piece.
    fill_heap = [(0, sequence, 0.0) for sequence in range(-(-sum(lengths) // capacity))]
    cost_heap: list[tuple[float, int, int]] = []
    while pending:
        _, piece, piece_offset = heapq.heappop(pending)
        length = lengths[piece] - piece_offset
        while fill_heap and fill_heap[0][0] + length <= capacity:
            heapq.heappush(cost_heap, heapq.heappop(fill_heap)[::-1])
        if cost_heap:
            sequence_cost, sequence, n_filled = heapq.heappop(cost_heap)
        else:
            n_filled, sequence, sequence_cost = heapq.heappop(fill_heap)
            length, remainder = capacity - n_filled, length - (capacity - n_filled)
            heapq.heappush(pending, (-remainder, piece, piece_offset + length))
        yield sequence, n_filled, piece, piece_offset, length
        heapq.heappush(
            fill_heap, (n_filled + length, sequence, sequence_cost + cost.of(length))
        )
