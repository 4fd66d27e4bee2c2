"""Byte-pair encoding and decoding with contiguous rank arrays.

Neither operation needs a shuffle. The vocabulary is only as large as its file and is broadcast.
Each task encodes every distinct word in a batch once, vectorizing merges across words of equal
length. It caches the token ids of the first words it sees, which include the most frequent ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from clusterwatch.llm import arrays
from clusterwatch.llm.corpus import broadcast_model, text_or_empty
from clusterwatch.llm.vocabulary import Vocabulary

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap.
SHORT_WORD_BYTES = 256
REMEMBERED_BYTES = 5 << 20
DECODE_BATCH_IDS = 1 << 20
NO_PART = -1
NO_MERGE = np.iinfo(np.uint32).max


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full ``text`` and return its ``doc_id`` and token ``ids``.

    The ids match the tokenizers library with no special tokens added; a special token that appears
    literally in the text is encoded as its id. Null and empty texts produce no ids, and invalid
    UTF-8 is replaced with U+FFFD. Rows are encoded independently, so null and duplicate ``doc_id``
    values pass through. Other columns are ignored, and empty input produces empty output.
    """
    get_vocabulary = broadcast_model(docs.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(get_vocabulary())
        for batch in arrays.split_text_batches(batches):
            ids = arrays.to_list_array(*encoder.encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``, including special tokens.

    A null list is treated as empty, and null or unknown token ids are skipped. Incomplete UTF-8
    sequences decode to U+FFFD. Rows are handled the same way as in ``encode``.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).to_numpy()
            for rows in arrays.split_batch_by_size(batch, lengths, DECODE_BATCH_IDS):
                yield rows.append_column(
                    "text", _decode_token_ids(rows["ids"], pieces.value)
                )

    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    normalized = encoded.select(col("doc_id").cast("long"), ids)
    return normalized.mapInArrow(
        decode_batches, "doc_id long, ids array<int>, text string"
    )


def _decode_token_ids(id_lists: pa.ListArray, pieces: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(pieces)))
    data, piece_offsets = arrays.get_bytes_and_offsets(pieces.take(valid_ids))
    offsets = piece_offsets[
        arrays.lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
    ]
    texts = arrays.to_binary_array(data, offsets).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class Encoder:
    """BPE encoder that applies the lowest-ranked merge first, breaking ties left to right."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._pair_keys = pd.Index(_pair_key(*vocabulary.pairs.T))
        self._byte_ranks = self._ranks(
            *np.meshgrid(*[vocabulary.byte_ids] * 2, indexing="ij")
        )
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts into a flat array of token ids and per-text offsets."""
        data, text_offsets = arrays.get_bytes_and_offsets(texts)
        word_offsets = self.vocabulary.word_offsets(data, text_offsets)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._recall_or_encode(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.values.to_numpy(), offsets.astype(np.int64)

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        row_indices = np.full(len(words), -1)
        row_indices[word_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(row_indices < 0)
        row_indices[cache_misses] = len(word_indices) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if self._known_words.nbytes + new_words.nbytes <= REMEMBERED_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(row_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words by merging their byte ids in place, marking freed slots as ``NO_PART``."""
        data, offsets = arrays.get_bytes_and_offsets(words)
        ids = self.vocabulary.byte_ids.take(data)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_short(data, ids, starts[is_short], lengths[is_short])
        if not is_short.all():
            self._merge_long(ids, starts[~is_short], lengths[~is_short])
        for special_token, token_id in self.vocabulary.specials.items():
            if (word_index := words.index(special_token).as_py()) >= 0:
                ids[offsets[word_index] : offsets[word_index + 1]] = NO_PART
                ids[offsets[word_index]] = token_id
        is_token = ids != NO_PART
        return arrays.to_list_array(
            ids[is_token], arrays.lengths_to_offsets(is_token)[offsets]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pair_keys.get_indexer(_pair_key(left, right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    def _merge_short(
        self, data: np.ndarray, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges to short words in place, one merge per word per iteration.

        Each column of ``tokens`` is a word padded with ``NO_PART`` at both ends, and the matching
        column of ``ranks`` holds the merge rank of each adjacent pair. The matrices lose one row
        per iteration. A word is added once they have shrunk to its length, and removed when it has
        no merges left. Every operation is vectorized across whole rows.
        """
        max_len = lengths.max(initial=0)
        active_starts = starts[:0]
        tokens = np.empty((max_len + 2, 0), np.int32)
        ranks = np.empty((max_len + 1, 0), np.uint32)
        for length in range(max_len, 0, -1):
            positions = np.arange(length)[:, None]
            new_starts = starts[lengths == length]
            if len(new_starts):
                indices = new_starts + positions
                word_bytes = data.take(indices).astype(np.uint16)
                byte_ranks = self._byte_ranks.take(
                    word_bytes[:-1] << 8 | word_bytes[1:]
                )
                tokens = _append_padded_columns(tokens, ids.take(indices), NO_PART)
                ranks = _append_padded_columns(ranks, byte_ranks, NO_MERGE)
                active_starts, ids[indices] = (
                    np.concatenate([active_starts, new_starts]),
                    NO_PART,
                )

            min_ranks = ranks.min(axis=0)
            if len(finished := np.flatnonzero(min_ranks == NO_MERGE)):
                ids[active_starts[finished] + positions] = tokens[1:-1].take(
                    finished, axis=1
                )
                active = np.flatnonzero(min_ranks != NO_MERGE)
                active_starts = active_starts[active]
                min_ranks = min_ranks[active]
                tokens = tokens.take(active, axis=1)
                ranks = ranks.take(active, axis=1)

            rows = np.arange(length + 1, dtype=np.int16)[:, None]
            merge_rows = rows[-1] - ((ranks == min_ranks) * rows[::-1]).max(axis=0)
            mask = rows >= merge_rows
            tokens = _shift_values_up(tokens, mask)
            ranks = _shift_values_up(ranks, mask[:-1])
            n = len(active_starts)
            flat_tokens = tokens.reshape(-1)
            flat_ranks = ranks.reshape(-1)
            merge_indices = merge_rows.astype(np.intp) * n + np.arange(n)
            flat_tokens[merge_indices] = merged_ids = self.vocabulary.merged.take(
                min_ranks
            )
            flat_ranks[merge_indices - n] = self._ranks(
                flat_tokens[merge_indices - n], merged_ids
            )
            flat_ranks[merge_indices] = self._ranks(
                merged_ids, flat_tokens[merge_indices + n]
            )

    def _merge_long(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges to long words in place, using a linked list and a min-heap of pair ranks."""
        ranks = {
            tuple(pair): rank
            for rank, pair in enumerate(self.vocabulary.pairs.tolist())
        }
        merged_ids = self.vocabulary.merged.tolist()
        for start, length in zip(starts.tolist(), lengths.tolist()):
            tokens = [NO_PART, *ids[start : start + length].tolist(), NO_PART]
            prev_index = list(range(-1, length + 1))
            next_index = list(range(1, length + 3))
            pairs = enumerate(zip(tokens, tokens[1:]))
            heap = sorted((ranks[pair], left) for left, pair in pairs if pair in ranks)
            while heap:
                rank, left = heapq.heappop(heap)
                right = next_index[left]
                if ranks.get((tokens[left], tokens[right])) != rank:
                    continue
                tokens[left], tokens[right] = merged_ids[rank], NO_PART
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for index in (prev_index[left], left):
                    if (pair := (tokens[index], tokens[next_index[index]])) in ranks:
                        heapq.heappush(heap, (ranks[pair], index))
            ids[start : start + length] = tokens[1:-1]


def _append_padded_columns(
    matrix: np.ndarray, columns: np.ndarray, pad_value: int
) -> np.ndarray:
    """Append ``columns`` to ``matrix``, padding each with ``pad_value`` at the top and bottom."""
    result = np.full(
        (len(matrix), matrix.shape[1] + columns.shape[1]), pad_value, matrix.dtype
    )
    result[:, : matrix.shape[1]], result[1:-1, matrix.shape[1] :] = matrix, columns
    return result


def _shift_values_up(matrix: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return ``matrix`` minus its last row, using the next row's value where ``mask`` is true."""
    shifted = matrix[1:] - matrix[:-1]
    shifted *= mask
    shifted += matrix[:-1]
    return shifted


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
