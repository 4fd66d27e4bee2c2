"""Exact deduplication that shuffles a few bytes per document, and full text only for candidates.

1. Each partition sorts short fingerprints of its texts and splits them by range into shards. It
   sends one Golomb-coded request to each shard's owner. Equal fingerprints are sent once, so a
   duplicate group of any size costs its owner one entry per sender.
2. The owner responds to each request with a bitmap of the fingerprints it received more than once.
3. Documents whose fingerprint is flagged in the bitmap, or repeats within their own partition, are
   duplicate candidates. Only these are shuffled by text and compared byte for byte.

See Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data
Problems", 2013.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from clusterwatch.llm import arrays, golomb
from clusterwatch.llm.corpus import (
    documents,
    aggregate_for_skew_join,
    select_texts,
    filter_by_ids,
    exclude_by_ids,
)
from clusterwatch.workspace import stored

ROWS_PER_SENDER = 500_000
ROWS_PER_SHARD = 2_000_000

# Only `code` is sent to the shard owner. `slots` holds each document's fingerprint index in `code`.
REQUEST_SCHEMA = (
    "sender long, owner long, code binary, "
    "doc_ids array<long>, slots array<long>, repeated array<boolean>"
)
RESPONSE_SCHEMA = "sender long, owner long, bitmap array<long>"


def find_exact_duplicates(docs: DataFrame, extra_bits: int = 10) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and a ``kept`` flag for each document.

    Among byte-identical documents, the one with the largest id is kept. About one unique text in
    ``2 ** extra_bits`` is shuffled as a false positive, which does not affect the result.

    Null text is treated as empty, and texts are compared in full regardless of length. Null and
    duplicate ids are handled by ``corpus.documents``. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = select_texts(docs)
    candidates = filter_by_ids(texts, find_duplicate_candidates(texts, extra_bits))
    groups = aggregate_for_skew_join(
        candidates, "text", F.max("doc_id").alias("keep_id"), count("*").alias("n")
    )
    duplicates = candidates.join(groups.filter("n > 1"), "text").drop("text")
    keep_id = coalesce("keep_id", "doc_id")
    return texts.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("n", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all their columns."""
    return exclude_by_ids(
        documents(docs), find_exact_duplicates(docs).filter("NOT kept")
    )


def find_duplicate_candidates(texts: DataFrame, extra_bits: int) -> DataFrame:
    """Return the ``doc_id`` of every text whose fingerprint is not unique."""
    n_docs = texts.count()
    fingerprint_bits = min(max(n_docs.bit_length() + extra_bits, 1), 62)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    shard_width = -(
        -(1 << fingerprint_bits) // max(math.ceil(n_docs / ROWS_PER_SHARD), parallelism)
    )

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, ROWS_PER_SENDER):
            yield _build_requests(table, shard_width)

    fingerprint = shiftrightunsigned(xxhash64("text"), 64 - fingerprint_bits).alias(
        "fingerprint"
    )
    # Responses refer to positions in the requests, so a task retry must not recompute the requests.
    requests = stored(
        texts.select("doc_id", fingerprint).mapInArrow(
            generate_requests, REQUEST_SCHEMA
        ),
        "mail",
    )
    payloads = requests.select("sender", "owner", "code")
    responses = payloads.groupBy("owner").applyInArrow(
        _build_responses, RESPONSE_SCHEMA
    )
    is_flagged = "getbit(bitmap[int(slots[i] div 64)], int(slots[i] % 64)) = 1"
    candidate_ids = expr(f"filter(doc_ids, (id, i) -> repeated[i] OR {is_flagged})")
    return requests.join(responses, ["sender", "owner"]).select(
        explode(candidate_ids).alias("doc_id")
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _build_requests(table: pa.Table, shard_width: int) -> pa.RecordBatch:
    """Build one request per non-empty shard, where a shard spans ``shard_width`` fingerprints.

    The smallest ``doc_id`` in ``table`` serves as the sender id.
    """
    table = table.sort_by("fingerprint")
    doc_ids = table["doc_id"].to_numpy()
    fingerprints = table["fingerprint"].to_numpy()
    fingerprint_offsets = arrays.run_offsets(fingerprints)
    owners, values = np.divmod(fingerprints[fingerprint_offsets[:-1]], shard_width)
    shard_offsets = arrays.run_offsets(owners)
    doc_counts = np.diff(fingerprint_offsets)

    def expand_to_documents(per_fingerprint: np.ndarray) -> pa.ListArray:
        return arrays.to_list_array(
            np.repeat(per_fingerprint, doc_counts), fingerprint_offsets[shard_offsets]
        )

    return pa.record_batch(
        {
            "sender": np.full(len(shard_offsets) - 1, doc_ids.min()),
            "owner": owners[shard_offsets[:-1]],
            "code": [
                golomb.encode(values[start:stop])
                for start, stop in pairwise(shard_offsets)
            ],
            "doc_ids": arrays.to_list_array(
                doc_ids, fingerprint_offsets[shard_offsets]
            ),
            "slots": expand_to_documents(arrays.positions_within_items(shard_offsets)),
            "repeated": expand_to_documents(doc_counts > 1),
        }
    )


def _build_responses(letters: pa.Table) -> pa.Table:
    decoded = [golomb.decode(encoded) for encoded in letters["code"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    offsets = arrays.lengths_to_offsets([len(values) for values in decoded])
    bitmaps = [
        _pack_bitmap(flags)
        for flags in np.split(sender_counts[inverse] > 1, offsets[1:-1])
    ]
    return letters.select(["sender", "owner"]).append_column(
        "bitmap", pa.array(bitmaps)
    )


def _pack_bitmap(flags: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view(
        "<i8"
    )
