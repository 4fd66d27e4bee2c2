"""Content-defined chunking at word boundaries, using a gear rolling hash.

A chunk ends after a word whose hash is a local maximum over the few words on either side. This
depends only on nearby bytes, so an insertion shifts only the closest boundaries. Unlike testing
the hash against a mask, this rule spaces boundaries out without tracking the previous one, so
duplicate passages are chunked identically from their first words on (Bjørner, Blass and Gurevich,
"Content-Dependent Chunking for Differential Compression, the Local Maximum Approach", 2010).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clusterwatch.llm import arrays

# Chunks have at least HORIZON + 1 words, and about twice as many on average.
HORIZON = 3
# Purely repetitive text has no local maximum, so force a boundary after this many words.
MAX_CHUNK_WORDS = 24
HASH_BITS = 32
# A fixed random number for each byte value.
GEAR = arrays.digests(pa.array([bytes([byte]) for byte in range(256)])).astype(
    np.uint32
)


class Chunks(NamedTuple):
    """Parallel arrays of each chunk's source text index, word range in that text, and digest.

    Any text containing the words from ``context_start`` up to ``context_stop`` produces the same
    chunk. If the start or end of the text affected the boundaries, the context extends past it.
    """

    text: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray
    digest: np.ndarray
    context_start: np.ndarray
    context_stop: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << 1) + GEAR[byte]`` after each byte.

    A byte is shifted out after 32 steps, so doubling the window five times computes every value.
    """
    hashes = GEAR[data]
    for window_size in (1, 2, 4, 8, 16):
        hashes[window_size:] += hashes[:-window_size] << window_size
    return hashes


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split texts into non-overlapping chunks, collapsing runs of ASCII whitespace to one space."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    data, offsets = arrays.get_bytes_and_offsets(
        pc.binary_join(words, pa.scalar(" ", texts.type))
    )
    starts, stops = _word_spans(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(word_offsets))

    hashes = gear_hashes(data)
    word_hashes = hashes[stops - 1]
    # Each text's hash must start at zero, so subtract the carry-over from the preceding text.
    prefix_len = stops - offsets[text_ids]
    affected = np.flatnonzero((prefix_len < HASH_BITS) & (prefix_len < stops))
    word_hashes[affected] -= hashes[offsets[text_ids[affected]] - 1] << prefix_len[
        affected
    ].astype(np.uint32)

    is_peak = np.ones(len(starts), bool)
    for lag in range(1, HORIZON + 1):
        crosses_text = text_ids[lag:] != text_ids[:-lag]
        is_greater = word_hashes[lag:] > word_hashes[:-lag]
        is_peak[lag:] &= crosses_text | is_greater
        is_peak[:-lag] &= crosses_text | ~is_greater

    is_boundary = np.concatenate([[True], is_peak])
    is_boundary[word_offsets] = True
    words_since_peak = arrays.positions_within_items(np.flatnonzero(is_boundary))
    is_boundary[:-1] = words_since_peak % MAX_CHUNK_WORDS == 0
    boundaries = np.flatnonzero(is_boundary)
    first, last = boundaries[:-1], boundaries[1:] - 1

    spans = np.append(np.column_stack([starts[first], stops[last]]), len(data))
    digest = arrays.digests(arrays.to_binary_array(data, spans)[::2])

    # The context starts at the first byte hashed for the first word in the previous peak's window.
    window_start = np.maximum(first - words_since_peak[first] - 1 - HORIZON, -1)
    first_byte = np.append(stops, 0)[window_start] - HASH_BITS
    context = np.searchsorted(starts, first_byte, "right") - 1, last + 1 + HORIZON
    origin = word_offsets[text_ids[first]]
    return Chunks(
        text_ids[first],
        first - origin,
        np.diff(boundaries),
        digest,
        *(context - origin),
    )


def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = data != ord(" ")
    same_word = np.zeros(len(data) + 1, bool)
    same_word[1:-1] = in_word[1:] & in_word[:-1]
    same_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~same_word[:-1]),
        np.flatnonzero(in_word & ~same_word[1:]) + 1,
    )
