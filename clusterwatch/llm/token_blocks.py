"""A corpus that is tokenised once, for models that make several passes over it.

A block holds a few megabytes of documents. Counts are pre-aggregated per block before a shuffle, so
even the most frequent word costs one entry per block, for both counting and lookup. The blocks
themselves are never shuffled: responses are routed to the bucket that stores their block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clusterwatch.llm import arrays
from clusterwatch.llm.words import split_words
from clusterwatch.workspace import stored, materialize_bucketed

BLOCK_BYTES = 6 << 20
TOKENS_PER_SHARD = 2_000_000
# Sentinel hash that marks the end of a text.
END_TOKEN = 0

# Hashes and codes are 64-bit and 32-bit integers packed as binary, since the JVM never reads them.
BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, lengths array<long>, trains array<boolean>, "
    "n_tokens long, n_training_tokens long, hashes binary, codes binary"
)
# Each response value takes one byte; values that overflow are stored in a separate list.
RESPONSE_SCHEMA = "block long, owner long, answers binary, large_answers array<long>"
OVERFLOW_SENTINEL = 255


@dataclass(frozen=True)
class Block:
    """A group of tokenised documents, identified by the first document's id.

    ``codes``, ``trains`` and ``is_end`` have one entry per token. The codes index into the hashes
    in ``words``. While requests are being built, ``is_sent`` flags the keys in the current slice.
    """

    name: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    codes: np.ndarray
    trains: np.ndarray
    is_end: np.ndarray
    is_sent: Callable[[np.ndarray], np.ndarray] | None = None

    @classmethod
    def from_row(cls, rows: pa.RecordBatch | pa.Table, row_index: int) -> Block:
        doc_ids, lengths, is_training = (
            rows[name][row_index].values.to_numpy(zero_copy_only=False)
            for name in ("doc_ids", "lengths", "trains")
        )
        words = np.frombuffer(rows["hashes"][row_index].as_py(), np.int64)
        codes = np.frombuffer(rows["codes"][row_index].as_py(), np.int32)
        offsets = arrays.lengths_to_offsets(lengths)
        is_training = np.repeat(is_training, lengths)
        is_end = codes == len(words) - 1
        return cls(
            rows["block"][row_index].as_py(),
            doc_ids,
            offsets,
            words,
            codes,
            is_training,
            is_end,
        )

    @cached_property
    def tokens(self) -> np.ndarray:
        return self.words.take(self.codes)

    @property
    def training_counts(self) -> np.ndarray:
        """The number of training tokens for each entry in ``words``."""
        return np.bincount(self.codes[self.trains], minlength=len(self.words))


# Maps a topic and the keys that a block sent under it to the response value for each key.
Lookup = Callable[[str, np.ndarray], np.ndarray]
# Maps each request column to its flattened values and per-key offsets.
Payload = dict[str, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenBlocks:
    table: DataFrame
    n_tokens: int
    n_training_tokens: int
    replies: DataFrame | None = None

    @classmethod
    def of(cls, texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> TokenBlocks:
        """Tokenise ``texts`` and store the blocks in the shared directory.

        ``texts`` must have a unique ``doc_id``, a ``text`` and a ``trains`` flag.
        """

        def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(
                _build_block_row, arrays.split_text_batches(batches, block_bytes)
            )

        table = materialize_bucketed(
            texts.mapInArrow(tokenise, BLOCK_SCHEMA), "tokens", "block"
        )
        n_tokens, n_training = table.agg(
            F.sum("n_tokens"), F.sum("n_training_tokens")
        ).first()
        return cls(table, n_tokens or 0, n_training or 0)

    def map(self, func: Callable[[Block, Lookup], pa.Table], schema: str) -> DataFrame:
        """Call ``func`` with each block and a lookup over the responses it has received."""

        def map_without_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from func(Block.from_row(batch, row_index), None).to_batches()

        def map_with_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            def lookup(topic: str, keys: np.ndarray) -> np.ndarray:
                topic_responses = responses.filter(
                    pc.equal(responses["topic"], topic)
                ).sort_by("owner")
                values = np.frombuffer(
                    b"".join(topic_responses["answers"].to_pylist()), np.uint8
                ).astype(int)
                values[values == OVERFLOW_SENTINEL] = pc.list_flatten(
                    topic_responses["large_answers"]
                ).to_numpy()
                return values.take(arrays.factorize_hashes(keys)[1])

            result = func(Block.from_row(rows, 0), lookup)
            arrays.release_memory()
            return result

        if self.replies is None:
            return self.table.mapInArrow(map_without_responses, schema)
        blocks = self.table.groupBy("block")
        return blocks.cogroup(self.replies.groupBy("block")).applyInArrow(
            map_with_responses, schema
        )

    def exchange(
        self,
        topic: str,
        mapper: Callable[[Block, Lookup], tuple[np.ndarray, Payload]],
        schema: str,
        reducer: Callable[..., np.ndarray],
        n_slices: int = 1,
    ) -> TokenBlocks:
        """Send each block's keys to their shards and return the blocks with the stored responses.

        ``mapper`` returns a block's keys, as sorted and distinct hashes, and a payload matching
        ``schema``. ``reducer`` receives a 0-based index for each key sent to a shard, plus the
        payload columns as keyword arguments, and returns a non-negative integer per index.
        Requests are split into ``n_slices`` slices, only one of which is on disk at a time. Each
        slice takes one pass, in which ``mapper`` may omit the keys of the other slices.
        """
        parallelism = self.table.sparkSession.sparkContext.defaultParallelism
        n_shards = max(math.ceil(self.n_tokens / TOKENS_PER_SHARD), parallelism, 2)
        shard_width = 2**64 // n_shards + 1

        def get_shard_ids(keys: np.ndarray) -> np.ndarray:
            return ((keys.view(np.uint64) ^ np.uint64(1 << 63)) // shard_width).view(
                np.int64
            )

        def build_requests(slice_index: int, block: Block, lookup: Lookup) -> pa.Table:
            is_in_slice = np.arange(n_shards) % n_slices == slice_index
            block = replace(
                block, is_sent=lambda keys: is_in_slice.take(get_shard_ids(keys))
            )
            keys, payload = mapper(block, lookup)
            shard_ids = get_shard_ids(keys)
            shard_offsets = arrays.run_offsets(shard_ids)
            requests = {
                "block": np.full(len(shard_offsets) - 1, block.name),
                "owner": shard_ids[shard_offsets[:-1]],
                "keys": arrays.to_list_array(keys, shard_offsets),
            }
            for name, (values, offsets) in payload.items():
                requests[name] = arrays.to_list_array(values, offsets[shard_offsets])
            return pa.table(requests)

        def handle_requests(requests: pa.Table) -> pa.Table:
            names = requests.column_names[2:]
            payload = {
                name: pc.list_flatten(requests[name]).to_numpy() for name in names
            }
            _, key_indices = arrays.factorize_hashes(payload.pop("keys"))
            offsets = arrays.lengths_to_offsets(
                pc.list_value_length(requests["keys"]).to_numpy()
            )
            responses = _build_responses(
                requests,
                reducer(key_indices, **payload).astype(np.int64)[key_indices],
                offsets,
            )
            arrays.release_memory()
            return responses

        request_schema = f"block long, owner long, keys array<long>, {schema}"
        responses = self.replies
        for slice_index in range(n_slices):
            requests = self.map(partial(build_requests, slice_index), request_schema)
            slice_requests = requests.filter(col("owner") % n_slices == slice_index)
            slice_responses = stored(
                slice_requests.groupBy("owner").applyInArrow(
                    handle_requests, RESPONSE_SCHEMA
                ),
                topic,
            )
            slice_responses = slice_responses.withColumn("topic", lit(topic))
            responses = (
                slice_responses
                if responses is None
                else responses.union(slice_responses)
            )
        return replace(self, replies=responses)

    def count(
        self,
        topic: str,
        get_events: Callable[[Block, Lookup], tuple[np.ndarray, np.ndarray]],
    ) -> TokenBlocks:
        """Run an ``exchange`` that gives each block the corpus-wide count of each of its keys.

        ``get_events`` returns a block's keys, which are hashes, and the count each contributes.
        """

        def aggregate_counts(
            block: Block, lookup: Lookup
        ) -> tuple[np.ndarray, Payload]:
            keys, increments = get_events(block, lookup)
            sorted_keys, order = arrays.sort_hashes(keys)
            run_offsets = arrays.run_offsets(sorted_keys)
            counts = np.diff(
                arrays.lengths_to_offsets(increments.take(order)).take(run_offsets)
            ).astype(np.int32)
            return sorted_keys.take(run_offsets[:-1]), {
                "n": (counts, np.arange(len(run_offsets)))
            }

        return self.exchange(
            topic,
            aggregate_counts,
            "n array<int>",
            lambda key_indices, n: np.bincount(key_indices, n),
        )


def _build_responses(
    requests: pa.Table, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    overflow_indices = np.flatnonzero(values >= OVERFLOW_SENTINEL)
    packed = arrays.to_binary_array(
        np.minimum(values, OVERFLOW_SENTINEL).astype(np.uint8), offsets
    )
    return pa.table(
        {
            "block": requests["block"],
            "owner": requests["owner"],
            "answers": packed.cast(pa.binary()),
            "large_answers": arrays.to_list_array(
                values[overflow_indices], np.searchsorted(overflow_indices, offsets)
            ),
        }
    )


def _build_block_row(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    lengths = np.diff(words.offsets) + 1
    is_training = batch["trains"].to_numpy(zero_copy_only=False)
    row = {
        "block": batch["doc_id"][0].as_py(),
        "doc_ids": batch["doc_id"].to_numpy(),
        "lengths": lengths,
        "trains": is_training,
        "n_tokens": lengths.sum(),
        "n_training_tokens": lengths[is_training].sum(),
        "hashes": np.append(words.hashes, END_TOKEN).tobytes(),
        "codes": np.insert(words.codes, words.offsets[1:], len(words.hashes)).tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])
