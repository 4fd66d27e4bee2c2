"""A pair of zstandard dictionaries that classify text as toxic or ordinary by compressed size.

Toxic text consists mostly of ordinary words. A dictionary of its most *frequent* content would
contain the same common words as the ordinary dictionary, and the difference in compressed size
would be noise. The toxic dictionary is therefore trained on passages that are distinctive of toxic
texts, and the ordinary dictionary on similar passages from ordinary texts. This way, only a true
match changes the difference in size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from xxhash import xxh3_64_intdigest

DICTIONARY_BYTES = 112 << 10
WINDOW_BYTES, WINDOW_OVERLAP = 192, 24
# A marker n-gram exceeds the minimum match length, so a full match saves more than a partial one.
MARKER_BYTES, MATCH_BYTES = 6, 5
# Minimum ratio of a marker's rate in toxic texts to its rate in ordinary texts.
MIN_RATE_RATIO = 8
# A toxic text covered by this many markers no longer counts as support for weaker ones.
MARKERS_PER_TEXT = 24

# Lowercase ASCII letters and map non-alphanumeric ASCII bytes to spaces. This frees the control
# bytes for use as window padding and passage separators.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Without compressible padding, zstandard stores short windows uncompressed, hiding small savings.
PADDING, SEPARATOR = b"\0" * 32, b"\1"
# Sets the high bit of all six checksum bytes, so that none is a space or a control byte.
HIGH_BITS = 0x8080_8080_8080


def normalize_text(text: bytes) -> bytes:
    """Return the lowercased words delimited by single spaces, with a checksum appended to each.

    The checksum makes a whole-word match save clearly more bytes than a match on a similar word.
    """
    words = text.translate(NORMALIZATION_TABLE).split()
    tokens = [
        w + (xxh3_64_intdigest(w) >> 16 | HIGH_BITS).to_bytes(6, "little")
        for w in words
    ]
    return b" ".join([b"", *tokens, b""])


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, toxic: Sequence[bytes], ordinary: Sequence[bytes]
    ) -> CompressionDictionaries:
        """Train on ``normalize_text`` output. Both dictionaries are empty if either class is."""
        if not toxic or not ordinary:
            return cls(b"", b"")
        toxic_content = _build_dictionary_content(
            toxic, _select_marker_ngrams(toxic, ordinary), MARKER_BYTES
        )
        return cls(
            toxic_content,
            _build_dictionary_content(
                ordinary, _byte_ngrams(toxic_content, MATCH_BYTES), MATCH_BYTES
            ),
        )

    def margin_meter(self) -> Callable[[bytes], list[int]]:
        """Return a function that computes a margin for each window of ``normalize_text`` output.

        The margin is the number of bytes the toxic dictionary saves over the ordinary one.
        """
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress

        def compute_margins(text: bytes) -> list[int]:
            starts = range(
                0, max(len(text) - WINDOW_OVERLAP, 1), WINDOW_BYTES - WINDOW_OVERLAP
            )
            windows = (text[start : start + WINDOW_BYTES] + PADDING for start in starts)
            return [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]

        return compute_margins


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses ``content`` as a raw dictionary.

    The fast strategy with a target length disables literal compression, so only matches save bytes.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=MATCH_BYTES,
        window_log=18,
        hash_log=18,
        chain_log=6,
        search_log=1,
    )
    # Pad on both sides so that the dictionaries have equal hash table sizes and offset costs.
    content = content.rjust(DICTIONARY_BYTES, SEPARATOR) + SEPARATOR * (16 << 10)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _byte_ngrams(text: bytes, length: int) -> np.ndarray:
    """Return every n-gram of ``length`` bytes, encoded as an integer."""
    windows = np.ndarray(
        max(len(text) - length + 1, 0), "<i8", text + bytes(8), strides=1
    )
    return windows & (1 << 8 * length) - 1


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _count_ngrams(
    texts: Sequence[bytes], ngrams: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return ``ngrams``, their document frequencies, and the total over all n-grams in ``texts``.

    ``ngrams`` defaults to those that occur in more than one text. The only array that grows with
    the input is sorted in place and freed on return, so training needs eight bytes of memory per
    input byte of a single class.
    """
    all_ngrams = np.empty(sum(map(len, texts)), np.int64)
    total = 0
    for text in texts:
        text_ngrams = _distinct(_byte_ngrams(text, MARKER_BYTES))
        all_ngrams[total : total + len(text_ngrams)] = text_ngrams
        total += len(text_ngrams)
    all_ngrams = all_ngrams[:total]
    all_ngrams.sort()
    if ngrams is None:
        is_repeat = all_ngrams[1:] == all_ngrams[:-1]
        ngrams = all_ngrams[1:][is_repeat & np.diff(is_repeat, prepend=False)]
    return (
        ngrams,
        np.searchsorted(all_ngrams, ngrams, "right")
        - np.searchsorted(all_ngrams, ngrams),
        total,
    )


def _find_candidate_ngrams(
    toxic: Sequence[bytes], ordinary: Sequence[bytes]
) -> np.ndarray:
    """Return n-grams significantly overrepresented in toxic texts, most significant first."""
    ngrams, toxic_freq, n_toxic = _count_ngrams(toxic)
    _, ordinary_freq, n_ordinary = _count_ngrams(ordinary, ngrams)

    prior = (n_toxic + 1) / (n_toxic + n_ordinary + 2)
    log_ratio = toxic_freq * np.log(toxic_freq / (toxic_freq + ordinary_freq) / prior)
    log_ratio += ordinary_freq * np.log(
        np.maximum(ordinary_freq, 1) / (toxic_freq + ordinary_freq) / (1 - prior)
    )
    is_candidate = log_ratio >= np.log1p(len(ngrams))
    is_candidate &= toxic_freq / prior >= MIN_RATE_RATIO * ordinary_freq / (1 - prior)
    return ngrams[is_candidate][np.argsort(-log_ratio[is_candidate], kind="stable")]


def _select_marker_ngrams(
    toxic: Sequence[bytes], ordinary: Sequence[bytes]
) -> np.ndarray:
    """Greedily select markers from ``_find_candidate_ngrams``, strongest first.

    A marker must occur in at least two toxic texts that stronger markers do not yet fully cover.
    Otherwise, the rare words of a heavily duplicated toxic text would qualify too.
    """
    candidates = _find_candidate_ngrams(toxic, ordinary)
    candidate_index = pd.Index(candidates)
    text_ids_by_rank = defaultdict(list)
    for text_id, text in enumerate(toxic):
        ranks = candidate_index.get_indexer(_distinct(_byte_ngrams(text, MARKER_BYTES)))
        for rank in ranks[ranks >= 0].tolist():
            text_ids_by_rank[rank].append(text_id)

    n_markers = np.zeros(len(toxic), np.int64)
    selected_ranks = []
    for rank, text_ids in sorted(text_ids_by_rank.items()):
        if np.count_nonzero(n_markers[text_ids] < MARKERS_PER_TEXT) > 1:
            n_markers[text_ids] += 1
            selected_ranks.append(rank)
    return candidates[selected_ranks]


def _build_dictionary_content(
    texts: Sequence[bytes], ngrams: np.ndarray, length: int
) -> bytes:
    """Concatenate the passages of ``texts`` that consist of ``ngrams``, most frequent last."""
    ngram_index = pd.Index(_distinct(ngrams))
    passage_counts = Counter()
    for text in texts:
        is_match = ngram_index.get_indexer(_byte_ngrams(text, length)) >= 0
        boundaries = np.flatnonzero(np.diff(is_match, prepend=False, append=False))
        passage_counts.update(
            text[start : stop + length - 1] for start, stop in boundaries.reshape(-1, 2)
        )
    return SEPARATOR.join(sorted(passage_counts, key=passage_counts.get))[
        -DICTIONARY_BYTES:
    ]
