"""Deduplication of long passages across documents, using content-defined chunking.

1. Split texts into chunks (``chunks``) and group the chunks by digest.
2. Merge consecutive chunks shared with other documents into runs. A repeated passage cannot contain
   an unshared chunk together with its context, so it lies within a *candidate span*: a run extended
   by the few words up to the ends of those contexts.
3. Group the candidate spans by digest and remove the duplicates in later documents in full.
4. Compare the first occurrences using sliding windows of the minimum passage length. This finds
   exact word boundaries and preserves runs that consist only of short, common phrases.

No step produces false negatives. Chunks are aggregated before the shuffle, however many documents
contain them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    dense_rank,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clusterwatch.llm import arrays
from clusterwatch.llm.chunks import Chunks, split_into_chunks
from clusterwatch.llm.corpus import (
    documents,
    apply_edits,
    broadcast_if_small,
    aggregate_for_skew_join,
    text_or_empty,
)
from clusterwatch.llm.words import split_words, window_hashes
from clusterwatch.workspace import stored

MIN_WORDS = 50
WORD_PATTERN = r"[^ \t-\r]+"
BATCH_BYTES = 1 << 20
# Sentinel for regions with so few chunk boundaries that a passage may not contain any whole chunk
# together with its context.
UNCUT_DIGEST = 0


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    All documents are returned. The one with the smallest id keeps a passage, and repeats within a
    single document are kept. Matching is case-sensitive and ignores differences in whitespace. Two
    columns are added: ``removed_words``, and ``removed_passages``, which lists each passage's
    ``first_word`` in the original text, its ``n_words`` and the ``source`` document of its start.
    The whitespace on one side of a removed passage is kept to separate the remaining text.

    Texts with nothing to remove, including null and empty ones, are unchanged, and long texts are
    searched in full. Null and duplicate ids are handled by ``corpus.documents``. Other columns pass
    through unless their names collide with an added column. Empty input yields empty output.
    """
    docs = documents(docs)
    duplicates = find_repeated_passages(
        docs.select(col("doc_id").cast("long"), text_or_empty()), min_words
    )
    sorted_passages = sort_array(
        collect_list(struct("first_word", "n_words", "source"))
    )
    edits = duplicates.groupBy("doc_id").agg(sorted_passages.alias("passages"))
    edits = broadcast_if_small(edits, 1 + 3 * size("passages"))

    @arrow_udf("binary")
    def remove_passages_udf(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), passages.to_pylist())
        return pa.array(
            [spans and _remove_passages(text, spans) for text, spans in rows],
            pa.binary(),
        )

    affected_text = when(edits["passages"].isNotNull(), docs["text"].cast("binary"))
    # Mark the UDF nondeterministic so the optimizer does not copy it into filters on its result.
    cleaned_text = remove_passages_udf.asNondeterministic()(
        affected_text, edits["passages"]
    )
    passages = coalesce(edits["passages"], array())
    output_columns = {
        "text": coalesce(cleaned_text.cast("string"), docs["text"]),
        "removed_passages": passages,
        "removed_words": aggregate(passages["n_words"], lit(0), lambda acc, n: acc + n),
    }
    return apply_edits(docs, edits, output_columns)


def find_repeated_passages(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return the ``doc_id``, ``first_word``, ``n_words`` and ``source`` of each passage to remove.

    Passages cover exactly the words in any window of ``min_words`` words that also occurs in a
    document with a smaller id. ``texts`` must have a unique long ``doc_id`` and non-null ``text``.
    """
    if min_words < 1:
        raise ValueError("a passage must have at least one word")
    spans = _find_shared_spans(_chunk_texts(texts, min_words), min_words)
    candidates = _with_source(stored(_with_span_text(texts, spans), "stretches"))
    is_duplicate = col("source") < col("doc_id")
    candidates = stored(
        candidates.withColumn("text", when(~is_duplicate, col("text"))), "stretches"
    )

    windows = _with_source(
        _hash_sliding_windows(candidates.filter(~is_duplicate), min_words),
        only_shared=True,
    )
    span_cols = ["doc_id", "start", "stop", "source"]
    return _merge_spans(
        candidates.select(span_cols)
        .union(windows.select(span_cols))
        .filter(is_duplicate)
    )


def _with_source(df: DataFrame, only_shared: bool = False) -> DataFrame:
    """Add a ``source`` column with the smallest ``doc_id`` that has the row's ``digest``."""
    doc_id_bounds = F.min("doc_id").alias("source"), F.max("doc_id").alias(
        "last_holder"
    )
    sources = aggregate_for_skew_join(df, "digest", *doc_id_bounds)
    sources = sources.filter("source < last_holder") if only_shared else sources
    return df.join(sources.drop("last_holder"), "digest")


def _chunk_texts(texts: DataFrame, min_words: int) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, BATCH_BYTES):
            yield _build_chunk_batch(
                batch["doc_id"], split_into_chunks(batch["text"]), min_words
            )

    return texts.mapInArrow(
        chunk_batches, "digest long, doc_id long, number int, start int, stop int"
    )


def _build_chunk_batch(
    doc_ids: pa.Array, chunks: Chunks, min_words: int
) -> pa.RecordBatch:
    """Build chunk rows with their span's ``start`` and ``stop``, assuming unshared neighbours."""
    n_words = np.bincount(chunks.text, chunks.n_words)[chunks.text]
    chunk_index = arrays.positions_within_items(arrays.run_offsets(chunks.text))
    is_last = chunks.first_word + chunks.n_words == n_words
    inner_start = np.maximum(chunks.context_start + 1, 0)
    inner_stop = np.minimum(chunks.context_stop - 1, n_words)
    start = np.where(chunk_index == 0, 0, np.roll(inner_start, 1))
    stop = np.where(is_last, n_words, np.roll(inner_stop, -1))

    uncut_rows = np.flatnonzero(stop - inner_start >= min_words)
    rows = np.append(np.arange(len(chunk_index)), uncut_rows)
    positions = {"number": chunk_index, "start": start, "stop": stop}
    return pa.record_batch(
        {
            "digest": np.append(chunks.digest, np.full(len(uncut_rows), UNCUT_DIGEST)),
            "doc_id": doc_ids.take(chunks.text[rows]),
            **{
                name: values[rows].astype(np.int32)
                for name, values in positions.items()
            },
        }
    )


def _find_shared_spans(chunks: DataFrame, min_words: int) -> DataFrame:
    """Return the ``start`` and ``stop`` of each candidate span of at least ``min_words`` words."""
    # Gaps and islands: the number of preceding unshared chunks is constant within a run.
    shared_rank = dense_rank().over(Window.partitionBy("doc_id").orderBy("number"))
    return (
        _with_source(chunks, only_shared=True)
        .withColumn("run", col("number") - shared_rank)
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .filter(col("stop") - col("start") >= min_words)
    )


def _with_span_text(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each span's words as ``text`` and the hash of that text as ``digest``."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(
                [*chain(*map(_extract_span_texts, batch.to_pylist()))]
            )

    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(array("start", "stop")).alias("spans")
    )
    return (
        texts.withColumn("text", col("text").cast("binary"))
        .join(broadcast_if_small(spans_by_doc, 1 + 2 * size("spans")), "doc_id")
        .mapInArrow(extract_spans, "doc_id long, start long, stop long, text binary")
        .withColumns({"text": col("text").cast("string"), "digest": xxhash64("text")})
    )


def _extract_span_texts(doc: dict) -> list[dict]:
    doc_id, words = doc["doc_id"], doc["text"].split()
    return [
        {
            "doc_id": doc_id,
            "start": start,
            "stop": stop,
            "text": b" ".join(words[start:stop]),
        }
        for start, stop in doc["spans"]
    ]


def _hash_sliding_windows(spans: DataFrame, window_size: int) -> DataFrame:
    """Return ``digest``, ``start`` and ``stop`` for each ``window_size``-word window in a span."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, BATCH_BYTES):
            digests, offsets = window_hashes(
                split_words(batch["text"], keep_case=True), window_size
            )
            span_keys = batch.select(["doc_id", "start"])
            yield span_keys.append_column(
                "digests", arrays.to_list_array(digests, offsets)
            )

    start = col("start") + col("shift")
    return (
        spans.select("doc_id", "start", "text")
        .mapInArrow(hash_windows, "doc_id long, start long, digests array<long>")
        .select("doc_id", "start", posexplode("digests").alias("shift", "digest"))
        .select(
            "digest",
            "doc_id",
            start.alias("start"),
            (start + window_size).alias("stop"),
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into passages."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    max_prev_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("begins", col("start") > max_prev_stop)
        .withColumn("passage", count_if("begins").over(doc_window))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").cast("int").alias("first_word"),
            (F.max("stop") - F.min("start")).cast("int").alias("n_words"),
            min_by("source", "start").alias("source"),
        )
        .drop("passage")
    )


def _remove_passages(text: bytes, passages: Sequence[dict]) -> bytes:
    # Word i is at index 2i + 1, between its leading and trailing whitespace.
    parts = re.split(f"({WORD_PATTERN})".encode(), text)
    output_parts, cursor = [], 0
    for passage in passages:
        before = 2 * passage["first_word"]
        after = before + 2 * passage["n_words"]
        at_boundary = before == 0 or after == len(parts) - 1
        separator = max(
            parts[before], parts[after], key=lambda space: space.count(b"\n")
        )
        output_parts += [*parts[cursor:before], b"" if at_boundary else separator]
        cursor = after + 1
    return b"".join(output_parts + parts[cursor:])
