"""Byte-level BPE vocabulary and pre-tokenization, loaded from a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

DEFAULT_FILE = "byte_bpe_50k.json"

OTHER, LETTER, NUMBER, SPACE = range(4)
CHARACTER_CLASSES = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}
# Unicode has no letters, numbers or whitespace at or above this code point.
CLASSIFIED_CODE_POINTS = 0x40000
# English contraction suffixes. Each forms a separate word with its leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules.

    ``pieces`` maps token IDs to bytes. The merge of rank r joins ``pairs[r]`` into ``merged[r]``.
    """

    pieces: pa.LargeBinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    specials: dict[bytes, int]
    character_classes: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file from the local filesystem, by default from ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_bytes())
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        pieces = {
            id_: piece.translate(char_to_byte).encode("latin-1")
            for piece, id_ in ids.items()
        }
        pieces |= {id_: piece for piece, id_ in special_tokens.items()}
        return cls(
            pa.array(
                [pieces.get(id_, b"") for id_ in range(max(pieces) + 1)],
                pa.large_binary(),
            ),
            np.array([ids[char] for char in alphabet], np.int32),
            np.array(
                [(ids[left], ids[right]) for left, right in merges], np.int32
            ).reshape(-1, 2),
            np.array([ids[left + right] for left, right in merges], np.int32),
            special_tokens,
            _character_classes(),
        )

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries in UTF-8 texts. Merges never cross them.

        A word is a special token, a contraction, or a run of letters, numbers, whitespace or
        other characters. When whitespace precedes another word, its last character is split off
        and, if it is a plain space, becomes a prefix of that word.
        """
        special_spans = self._special_spans(data, text_offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[special_spans.ravel()] = True

        classes = self._classes_of_bytes(data)
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]

        is_space = classes == SPACE
        last_space = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
        )
        is_word_start[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation_byte
        is_word_start[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        for start, stop in special_spans:
            is_word_start[start + 1 : stop] = False
        return np.flatnonzero(is_word_start)

    def _classes_of_bytes(self, data: np.ndarray) -> np.ndarray:
        table = self.character_classes[:256].tobytes()
        classes = np.frombuffer(bytearray(data).translate(table), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        n_bytes = 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        classes[non_ascii] = np.repeat(
            self.character_classes.take(code_points, mode="clip"), n_bytes
        )
        return classes

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        longest_first = sorted(self.specials, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        spans = []
        if self.specials and pattern.search(data):
            for start, stop in zip(offsets[:-1], offsets[1:]):
                spans += [match.span() for match in pattern.finditer(data, start, stop)]
        return np.array(spans, np.int64).reshape(-1, 2)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or affixes is supported"
        )


def _byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, else one from U+0100 up."""
    substitutes = iter(range(0x100, 0x200))
    is_printable = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte if is_printable[byte] else next(substitutes)) for byte in range(256)
    ]


def _character_classes() -> np.ndarray:
    """Classify each code point using the tokenizers library's Unicode version."""
    code_points = np.arange(CLASSIFIED_CODE_POINTS, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    characters = code_points.tobytes().decode("utf-32-le")
    classes = np.full(len(code_points), OTHER, np.uint8)
    for class_id, pattern in CHARACTER_CLASSES.items():
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, stop) in matcher.pre_tokenize_str(characters):
            classes[start:stop] = class_id
    return classes
