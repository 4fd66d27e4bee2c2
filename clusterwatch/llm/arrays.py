"""Task-side helpers for ragged arrays, stored as a flat NumPy array of values plus offsets.

``offsets`` always starts at 0 and has ``n + 1`` entries for ``n`` items.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 << 20


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from split_batch_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), limit
        )
        del batch
        release_memory()


def release_memory() -> None:
    """Release unused memory to the OS so idle Python workers don't tie up executor memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose total size, excluding the last row, is below ``limit``."""
    for start, stop in pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit)):
        yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def positions_within_items(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each value within its item."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its offsets."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from the raw bytes of each item's values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def digests(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
    ).view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order, along with their original indices.

    ``sort`` is much faster than ``argsort``, so each index is packed into the low bits of its
    hash. A second pass reorders the few hashes that differ only in those bits.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask | np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = sorted_hashes.argsort(kind="stable")
        order = order.take(permutation)
        sorted_hashes = sorted_hashes.take(permutation)
    return sorted_hashes, order


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each input hash's index into them."""
    sorted_hashes, order = sort_hashes(hashes)
    is_first = np.ones(len(order), bool)
    codes = np.empty_like(order)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    codes[order] = is_first.cumsum() - 1
    return sorted_hashes.compress(is_first), codes


def combine_hashes(prefixes: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """Compute each sequence's hash from the hashes of its prefix and its last element."""
    return (prefixes ^ (prefixes >> 29 & 0x7FFFFFFFF)) * 0x2545F4914F6CDD1D + elements
