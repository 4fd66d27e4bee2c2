"""Tests that packing emits each token exactly once, limits padding and balances attention cost."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from clusterwatch.llm import queries
from clusterwatch.llm.packing import (
    DOCUMENT_BYTES,
    AttentionCost,
    assign_pieces_to_sequences,
    pack_documents,
)
from tests.llm import corpora


def reference_balanced_packing(lengths, capacity, cost):
    pending = [(length, piece, 0) for piece, length in enumerate(lengths)]
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    while pending:
        pending.sort(key=lambda item: (-item[0], item[1]))
        length, piece, start = pending.pop(0)
        candidates = [
            i for i, seq in enumerate(sequences) if sum(seq) + length <= capacity
        ]
        if candidates:
            target = min(candidates, key=lambda i: sum(map(cost.of, sequences[i])))
        else:
            target = min(range(len(sequences)), key=lambda i: sum(sequences[i]))
        n_packed = min(length, capacity - sum(sequences[target]))
        if n_packed < length:
            pending.append((length - n_packed, piece, start + n_packed))
        yield target, sum(sequences[target]), piece, start, n_packed
        sequences[target].append(n_packed)


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that it has no gaps or overlaps."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return np.array(list(lengths.values()))


def unpack_token_ids(pieces):
    token_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, 4 * piece.length) == (
            len(token_ids[piece.doc_id]),
            len(piece.ids),
        )
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(piece.doc_tokens == len(token_ids[piece.doc_id]) for piece in pieces)
    return token_ids


@given(st.lists(st.integers(1, 16), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    cost = AttentionCost(1, 2)
    assert list(assign_pieces_to_sequences(lengths, 16, cost)) == list(
        reference_balanced_packing(lengths, 16, cost)
    )


def test_quadratic_cost_term_changes_assignment():
    def get_last_assigned_sequence(cost):
        return list(assign_pieces_to_sequences([10, 6, 5, 1], 16, cost))[-1][0]

    assert (
        get_last_assigned_sequence(AttentionCost(1, 0)),
        get_last_assigned_sequence(AttentionCost(1, 1)),
    ) == (0, 1)


def test_packs_edge_case_rows_across_multiple_pools(spark, vocabulary, tokenizer):
    rng = random.Random(1)
    rows = [
        (i, corpora.random_text(rng, rng.randint(1, 60))) for i in range(300)
    ] + corpora.make_edge_case_rows()
    texts = {
        doc_id: text or "" for doc_id, text in corpora.deduplicate_by_id(rows).items()
    }
    docs_df = corpora.frame(spark, rows)
    pieces = pack_documents(
        docs_df, vocabulary, 128, end_id=70_000, pool_bytes=50_000
    ).collect()

    encoded = {
        i: tokenizer.encode(text, add_special_tokens=False) for i, text in texts.items()
    }
    assert unpack_token_ids(pieces) == {
        i: [*encoding.ids, 70_000] for i, encoding in encoded.items()
    }
    n_pools = (
        sum(len(text.encode()) + DOCUMENT_BYTES for text in texts.values()) // 50_000
        + 1
    )
    assert get_sequence_lengths(pieces).max() == 128
    assert (128 - get_sequence_lengths(pieces)).sum() < 128 * n_pools

    repacked_df = pack_documents(
        docs_df.coalesce(1), vocabulary, 128, end_id=70_000, pool_bytes=50_000
    )
    assert sorted(repacked_df.collect()) == sorted(pieces)


def test_empty_input(spark, vocabulary):
    assert pack_documents(corpora.frame(spark, []), vocabulary).collect() == []


def test_checksums_match_tokenized_corpus(spark, corpus_dir, tokenizer):
    token_ids = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        for doc in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
    pieces = queries.packed_sequences(spark, corpus_dir).collect()
    for piece in pieces:
        expected_ids = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
    assert get_sequence_lengths(pieces).sum() == sum(map(len, token_ids.values()))
    assert (
        1020 < get_sequence_lengths(pieces).mean()
        and get_sequence_lengths(pieces).max() == 1024
    )
