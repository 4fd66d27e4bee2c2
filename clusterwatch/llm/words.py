"""Word and n-gram hashing. Texts are split on ASCII whitespace, with A-Z lowercased."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clusterwatch.llm.arrays import (
    combine_hashes,
    digests,
    lengths_to_offsets,
    positions_within_items,
)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: ``codes`` index the distinct ``hashes``."""

    hashes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, keep_case: bool = False) -> Words:
    tokens = pc.ascii_split_whitespace(texts if keep_case else pc.ascii_lower(texts))
    words = tokens.values.dictionary_encode()
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(pc.binary_length(tokens.values).to_numpy() == 0)
    offsets = tokens.offsets.to_numpy()
    codes = np.delete(words.indices.to_numpy(), empty_indices)
    return Words(
        digests(words.dictionary),
        codes,
        offsets - np.searchsorted(empty_indices, offsets),
    )


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word n-grams in text order, and per-text offsets."""
    hashes, ngram_size = words.hashes[words.codes], 1
    while ngram_size < width:
        step = min(ngram_size, width - ngram_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        ngram_size = ngram_size + step
    is_full_window = positions_within_items(words.offsets)[width - 1 :] >= width - 1
    return hashes[is_full_window], lengths_to_offsets(
        np.maximum(np.diff(words.offsets) - width + 1, 0)
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes, and per-text offsets.

    A text shorter than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    pad_lengths = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded = np.insert(
        words.hashes[words.codes], np.repeat(words.offsets[1:], pad_lengths), 0
    )

    hashes = padded
    for step in range(1, width):
        hashes = combine_hashes(hashes[:-1], padded[step:])
    end_positions = positions_within_items(lengths_to_offsets(n_words + pad_lengths))[
        width - 1 :
    ]
    shingles = hashes[end_positions >= width - 1]
    offsets = lengths_to_offsets(np.maximum(n_words + pad_lengths - width + 1, 0))

    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    duplicates = np.setdiff1d(
        np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, offsets
    )
    return np.delete(shingles, duplicates), offsets - np.searchsorted(
        duplicates, offsets
    )
