"""Test BPE encoding and decoding against the tokenizers library."""

import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clusterwatch.llm import bpe, queries
from clusterwatch.llm.vocabulary import Vocabulary
from tests.llm import corpora

# Synthetic fragments that exercise edge cases in the pre-tokenization rules.
FRAGMENTS = [
    *"'s 't 're 've 'm 'll 'd 'S ' '' r e l a the 1 22 . ! é ² 中文 🙂 <|endoftext|> <|end".split(),
    *[" ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", "　", "\x1c", "\0", "oftext|>"],
]


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_ids(vocabulary, tokenizer, texts):
    ids, offsets = bpe.Encoder(vocabulary).encode(pa.array(texts, pa.string()))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [encode_with_reference(tokenizer, text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_batch_encoding_matches_reference(vocabulary, tokenizer, texts):
    assert_same_ids(vocabulary, tokenizer, texts)


def test_character_classes_match_reference_across_unicode_planes(vocabulary, tokenizer):
    code_points = [cp for cp in range(0, 0x110000, 37) if not 0xD800 <= cp < 0xE000]
    assert_same_ids(
        vocabulary, tokenizer, ["".join(f" {chr(cp)}'s" for cp in code_points)]
    )


def test_encodes_words_around_short_word_limit(vocabulary, tokenizer):
    rng = random.Random(1)
    lengths = [bpe.SHORT_WORD_BYTES + delta for delta in (-1, 0, 1, 20_000)]
    texts = [char * n for char in "a=7 " for n in lengths]
    texts += ["".join(rng.choices("etaoinshr", k=n)) for n in lengths]
    assert_same_ids(vocabulary, tokenizer, texts)


def test_looks_up_ranks_only_for_merged_tokens(vocabulary, tokenizer, monkeypatch):
    encoder = bpe.Encoder(vocabulary)
    text = "".join(corpora.words(random.Random(3), 9))
    original_ranks, lookup_counts = encoder._ranks, []

    def spy_ranks(left, right):
        lookup_counts.append(left.size)
        return original_ranks(left, right)

    monkeypatch.setattr(encoder, "_ranks", spy_ranks)
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == encode_with_reference(tokenizer, text)
    assert sum(lookup_counts) == 2 * (len(text.encode()) - len(ids))


def test_round_trips_edge_case_rows(spark, vocabulary, tokenizer):
    rows = corpora.make_edge_case_rows()
    decoded_df = bpe.decode(
        bpe.encode(corpora.frame(spark, rows), vocabulary), vocabulary
    )
    expected = [
        (doc_id, encode_with_reference(tokenizer, text), text or "")
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, decoded_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_invalid_utf8_becomes_replacement_characters(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).first().text == "a�b"


def test_decodes_arbitrary_and_invalid_token_ids(spark, vocabulary, tokenizer):
    rng = random.Random(2)
    id_lists = [rng.choices(range(400), k=12) for _ in range(50)] + [
        [50256, 99_999, 64],
        [],
    ]
    rows = [*enumerate(id_lists), (100, None), (101, [64, None, -5, 65])]
    decoded_df = bpe.decode(
        corpora.frame(spark, rows, "doc_id long, ids array<int>"), vocabulary
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "ab"]
    assert [row.text for row in sorted(decoded_df.collect())] == expected


def test_empty_input(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(corpora.frame(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_corpus_digests_match_reference(spark, corpus_dir, tokenizer):
    expected = []
    for doc in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        ids = encode_with_reference(tokenizer, doc["text"])
        hash_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, corpus_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("room", "n_merged"), [(1000, [3, 1, 0, 0, 2]), (0, [3, 3, 3, 0, 3])]
)
def test_encodes_each_word_once_while_cache_has_capacity(
    vocabulary, tokenizer, monkeypatch, room, n_merged
):
    encoder, word_counts = bpe.Encoder(vocabulary), []
    original_encode_words = encoder._encode_words

    def spy_encode_words(words):
        word_counts.append(len(words))
        return original_encode_words(words)

    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", room, raising=False)
    monkeypatch.setattr(encoder, "_encode_words", spy_encode_words)
    for text in [
        "baño gahé zeze",
        "baño zeze kilo",
        "baño kilo gahé",
        "",
        "zeze zeze wawa",
    ]:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert word_counts == n_merged
