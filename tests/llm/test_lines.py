"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql.functions import expr

from clusterwatch.llm import lines as lines_module
from clusterwatch.llm import shared_keys
from clusterwatch.llm.lines import remove_repeated_lines
from clusterwatch.llm.simhash import blocks, compute_simhashes
from clusterwatch.sources.small import create_small_df
from tests.llm import corpora


def simhash(words, quorum=Fraction(4, 5)):
    hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42) for word in dict.fromkeys(words)
    ]
    n_selected = max(math.ceil(quorum * len(hashes)), len(hashes) * 5 // 6)

    def compute_block(index):
        start = index * n_selected // 5
        selected = hashes[:start] + hashes[start + len(hashes) - n_selected :]
        salted = (
            (word_hash ^ index // 2).to_bytes(8, "little") for word_hash in selected
        )
        digests = [xxhash.xxh64_intdigest(value, 42) for value in salted]
        bits = range(32, 63) if index % 2 else range(32)
        return sum(
            1 << bit
            for bit in bits
            if 2 * sum(d >> bit & 1 for d in digests) > n_selected
        )

    return tuple(compute_block(index) | compute_block(index + 1) for index in (0, 2, 4))


def is_similar(left, right, similarity):
    left = left.split()
    right = np.array(right.split())
    if min(len(left), len(right)) < similarity * max(len(left), len(right)):
        return False
    offsets = distances = np.arange(len(right) + 1)
    for word in left:
        costs = np.minimum(distances[:-1] + (right != word), distances[1:] + 1)
        distances = (
            np.minimum.accumulate(np.append(distances[0] + 1, costs) - offsets)
            + offsets
        )
    return int(distances[-1]) <= (1 - similarity) * max(len(left), len(right))


def reference_line_dedup(texts, similarity=Fraction(4, 5)):
    lines = {
        (doc_id, line_number): " ".join(regex.findall(r"[\p{L}\p{M}]+", line.lower()))
        for doc_id, text in texts.items()
        for line_number, line in enumerate((text or "").split("\n"))
    }
    first_seen = {
        line: position for position, line in sorted(lines.items(), reverse=True) if line
    }
    pairs = combinations(first_seen, 2)
    edges = [
        (first_seen[a], first_seen[b]) for a, b in pairs if is_similar(a, b, similarity)
    ]
    retained = {
        *corpora.reference_connected_components(first_seen.values(), edges).values()
    }
    retained |= {position for position, line in lines.items() if not line}
    return len(edges), {
        i: text
        and "\n".join(
            line for n, line in enumerate(text.split("\n")) if (i, n) in retained
        )
        for i, text in texts.items()
    }


@pytest.mark.parametrize("quorum", ["1", "0.8"])
def test_simhashes_match_bitwise_majority_reference(spark, quorum):
    word_lists = [
        [*map(str, range(n))] * 2 for n in (1, 2, 3, 4, 50, 254, 255, 256, 510, 70_000)
    ]
    df = corpora.frame(
        spark, enumerate([*word_lists, []]), "id long, words array<string>"
    )
    actual = sorted(compute_simhashes(df, ["id"], "words", float(quorum)).collect())
    assert [row[1:] for row in actual] == [
        simhash(words, Fraction(quorum)) for words in word_lists
    ]


def test_each_bit_belongs_to_one_of_six_blocks(spark):
    bitmasks = (0, *(1 << bit for bit in range(189)))
    fingerprints = [
        tuple((mask >> shift) % 2**63 for shift in (0, 63, 126)) for mask in bitmasks
    ]
    df = create_small_df(
        spark, fingerprints, "low long, middle long, high long"
    ).select(blocks())
    [baseline], *flipped = df.collect()
    assert len(set(baseline)) == 6 and all(
        len({*keys} & {*baseline}) == 5 for [keys] in flipped
    )


def test_keeps_one_line_per_connected_component(spark):
    rng = random.Random(2)
    hot_line = corpora.random_text(rng, 60)
    long_line = corpora.random_text(rng, 2100)
    lines = [corpora.replace_random_words(rng, hot_line, 1) for _ in range(150)] + [
        hot_line
    ] * 100
    lines += [
        corpora.replace_random_words(rng, long_line, n) for n in (0, 1, 1, 12, 12)
    ]
    lines += [
        f"{long_line[:500]} {long_line}",
        *(corpora.random_text(rng, 8) for _ in range(100)),
    ]
    # Reordering the words preserves the fingerprint, but the lines are no longer similar.
    lines += [" ".join(rng.sample(hot_line.split(), 60)) for _ in range(3)]
    lines += ["Page 1 of 9", "PAGE 2, of 10!\r", "", "", "12 34", "12 34", "---", "---"]
    rng.shuffle(lines)
    rows = [
        (i, "\n".join(lines[i::90])) for i in range(90)
    ] + corpora.make_edge_case_rows()
    docs_df = corpora.frame(spark, rows)
    originals = corpora.deduplicate_by_id(rows)

    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns
    actual = result_df.collect()
    n_edges, expected = reference_line_dedup(originals)
    assert n_edges > 500 and len(actual) == len(expected)
    assert {row.doc_id: row.text for row in actual} == expected
    assert all(
        bool(row.removed_lines) == (row.text != originals[row.doc_id]) for row in actual
    )
    assert all(row.lines == "extra" for row in actual)


def test_removes_near_duplicates_with_a_typo_at_any_position(spark):
    rng, rows = random.Random(3), []
    for n_words in (10, 12, 15, 20, 29, 64, 300):
        for position in range(n_words):
            words = list(dict.fromkeys(corpora.words(rng, 2 * n_words)))[:n_words]
            misspelt = [
                *words[:position],
                words[position] + "x",
                *words[position + 1 :],
            ]
            rows.append((len(rows), " ".join(words) + "\n" + " ".join(misspelt)))
    actual = (
        remove_repeated_lines(corpora.frame(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(actual) == [(doc_id, text.split("\n")[0]) for doc_id, text in rows]


def test_removes_near_duplicates_with_scattered_edits_up_to_threshold(spark):
    # Synthetic lines, deliberately corrupted at evenly spaced positions.
    rng, rows, expected = random.Random(4), [], []
    for n_words, edit_type, extra_edits in product(
        [*range(3, 32), 64, 300], range(4), (0, 1)
    ):
        words = corpora.words(rng, n_words)
        edited = list(words)
        n_edits = n_words // (4 if edit_type == 2 else 5) + extra_edits
        for edit_index in reversed(range(n_edits)):
            position = (2 * edit_index + 1) * n_words // (2 * n_edits)
            edits = [[], [words[position] + "x" * 9], ["x" * 12, words[position]]]
            edited[position : position + 1] = [*edits, rng.choice(edits)][edit_type]
        pair = " ".join(words), " ".join(edited)
        rows.append((len(rows), "\n".join(pair)))
        expected.append(int(is_similar(*pair, Fraction(4, 5))))
    actual = remove_repeated_lines(corpora.frame(spark, rows)).sort("doc_id").collect()
    assert [row.removed_lines for row in actual] == expected
    assert len(rows) / 2 <= sum(expected) < 0.7 * len(rows)


@pytest.mark.parametrize(
    ("similarity", "n_words"), [("0.8", 2), ("0.6", 5), ("0.4", 20)]
)
def test_small_vocabulary_lines_match_by_edit_distance_only(spark, similarity, n_words):
    rng = random.Random(5)
    words = corpora.words(rng, n_words)
    texts = {i: " ".join(rng.choices(words, k=rng.randint(1, 24))) for i in range(100)}
    result_df = remove_repeated_lines(
        corpora.frame(spark, texts.items()), float(similarity)
    )
    n_edges, expected = reference_line_dedup(texts, Fraction(similarity))
    assert n_edges and {row.doc_id: row.text for row in result_df.collect()} == expected


def test_shared_boilerplate_alone_produces_no_candidate_pairs(spark, monkeypatch):
    # Synthetic lines. The last is a copy of the first with one word appended.
    rng = random.Random(6)
    phrase = " ".join(letter * 12 for letter in "vwxyz")
    texts = [
        f"{corpora.random_text(rng, 20)} {phrase} {corpora.random_text(rng, 20)}"
        for _ in range(300)
    ]
    texts.append(f"{texts[0]} more")
    original_close_pairs = lines_module._close_pairs
    tiled_row_counts = []

    def spy_close_pairs(tiled_df, *args):
        tiled_row_counts.append(tiled_df.count())
        return original_close_pairs(tiled_df, *args)

    monkeypatch.setattr(lines_module, "_close_pairs", spy_close_pairs)
    duplicates_df = lines_module.find_repeated_lines(
        corpora.frame(spark, enumerate(texts)), 0.8
    )
    assert duplicates_df.collect() == [(300, 0)]
    assert tiled_row_counts == [0]


@pytest.fixture
def close_pair_counts(monkeypatch):
    """Record how many candidate pairs each tiled search passes to the edit distance check."""
    original_close_pairs = lines_module._close_pairs
    pair_counts = []

    def spy_close_pairs(*args):
        pairs_df = original_close_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(lines_module, "_close_pairs", spy_close_pairs)
    return pair_counts


def test_skips_pairs_sharing_only_a_repeated_word_or_passage(spark, close_pair_counts):
    # Synthetic lines: runs of four words, and a shared passage prefixed with a few of its words.
    rng = random.Random(7)
    passage = corpora.words(rng, 60)
    runs = [sorted(["somethingcommon", *corpora.words(rng, 3)] * 20) for _ in range(40)]
    prefixed = [
        sorted(passage[start : start + 4] * 7) + passage for start in range(0, 60, 4)
    ]
    texts = dict(enumerate(map(" ".join, runs + prefixed)))
    assert (
        lines_module.find_repeated_lines(
            corpora.frame(spark, texts.items()), 0.8
        ).collect()
        == []
    )
    assert reference_line_dedup(texts)[0] == 0 and close_pair_counts == [0]


def test_tiled_search_alone_finds_all_edges_near_threshold(spark, monkeypatch):
    # Synthetic lines above and below the threshold, in groups that span several tiles.
    rng = random.Random(8)
    passage = corpora.words(rng, 40)
    common_words = corpora.words(rng, 12)
    lines = [
        rng.choices(common_words, k=rng.randint(9, 18)) + passage for _ in range(50)
    ]
    for n_repeats, extra_edits in product((3, 9, 20), (0, 1)):
        words = [word for word in corpora.words(rng, 5) for _ in range(n_repeats)]
        lines += [
            words,
            ["other"] * (n_repeats + extra_edits) + words[n_repeats + extra_edits :],
        ]
    texts = dict(enumerate(map(" ".join, lines)))
    empty_edges_df = create_small_df(spark, [], "node long, other long")
    monkeypatch.setattr(lines_module, "_links_to_leaders", lambda *_: empty_edges_df)
    monkeypatch.setattr(lines_module, "TILE_LINES", 16)
    actual = remove_repeated_lines(corpora.frame(spark, texts.items())).collect()
    n_edges, expected = reference_line_dedup(texts)
    assert n_edges > 10 and {row.doc_id: row.text for row in actual} == expected


def test_merges_two_components_without_comparing_all_pairs(spark, monkeypatch):
    # Synthetic lines, all similar. The stubbed leader pass splits them into two components.
    rng = random.Random(9)
    line = corpora.random_text(rng, 40)
    texts = [(0, "\n".join(f"{line} {'x' * n}" for n in range(1, 21)))]
    original_similar_pairs = lines_module._similar_pairs
    pair_counts = []

    def link_into_two_components(lines_df, *_):
        nodes = sorted({row.node for row in lines_df.collect()})
        return create_small_df(spark, zip(nodes[2:], nodes), "node long, other long")

    def spy_similar_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar_pairs(pairs_df, *args)

    monkeypatch.setattr(lines_module, "_links_to_leaders", link_into_two_components)
    monkeypatch.setattr(lines_module, "_similar_pairs", spy_similar_pairs)
    duplicates_df = lines_module.find_repeated_lines(corpora.frame(spark, texts), 0.8)
    assert sorted(duplicates_df.collect()) == [
        (0, line_number) for line_number in range(1, 20)
    ]
    assert pair_counts == [1]


def test_merges_components_when_first_candidate_pair_is_not_similar(spark):
    contents = enumerate(["aaaaa", "bbbbb", "ccccc", "bbbbc"])
    contents_df = create_small_df(spark, contents, "node long, content string")
    rows = [(node, other, [2, 0]) for node in (2, 3) for other in (0, 1)]
    pairs_df = corpora.frame(spark, rows, "node long, other long, gap array<long>")
    assert lines_module._find_connecting_pairs(
        pairs_df, contents_df, 0.8
    ).collect() == [(3, 1)]


def test_computes_edit_distance_only_for_ambiguous_pairs(spark, monkeypatch):
    # Synthetic lines, each paired with a copy with substituted words. Only the last copy is shifted.
    rng = random.Random(10)
    lines = [corpora.random_text(rng, 40) for _ in range(20)]
    copies = [
        *(corpora.replace_random_words(rng, line, 3) for line in lines[:-1]),
        f"so {lines[-1]}",
    ]
    original_similar_pairs = lines_module._similar_pairs
    pair_counts = []

    def spy_similar_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar_pairs(pairs_df, *args)

    monkeypatch.setattr(lines_module, "_similar_pairs", spy_similar_pairs)
    docs_df = corpora.frame(spark, enumerate(map("\n".join, zip(lines, copies))))
    assert sorted(lines_module.find_repeated_lines(docs_df, 0.8).collect()) == [
        (i, 1) for i in range(20)
    ]
    assert sum(pair_counts) == 1


def test_long_small_vocabulary_lines_match_reference_at_threshold(spark):
    rng = random.Random(11)
    alphabet = [chr(0x10000 + offset) for offset in range(4)]
    a, b, c, _ = alphabet
    similarity = Fraction(4, 5)
    substitutions = product((b, c), (100, 101))
    pairs = [
        (a * 300 + b * 200, a * (300 - n) + char * n + b * 200)
        for char, n in substitutions
    ]
    pairs += [(a * n, a * 500) for n in (400, 399)] + [
        (a * 250 + b * 250, b * 250 + a * 250)
    ]
    pairs += [
        tuple("".join(rng.choices(alphabet, k=n)) for n in (450, 500)) for _ in range(5)
    ]
    result_df = create_small_df(spark, pairs, "one string, two string").select(
        "*",
        expr(lines_module._count_common_chars("one", "two")),
        lines_module._is_within_edit_distance("one", "two", 0.8),
    )
    assert sorted(result_df.collect()) == sorted(
        (
            x,
            y,
            (Counter(x) & Counter(y)).total(),
            is_similar(" ".join(x), " ".join(y), similarity),
        )
        for x, y in pairs
    )


def test_hot_key_handling_preserves_all_edges(spark, monkeypatch):
    # Synthetic variants of one line, above and below the threshold.
    rng = random.Random(12)
    line = corpora.random_text(rng, 30)
    texts = {i: corpora.replace_random_words(rng, line, 1 + i % 9) for i in range(60)}
    monkeypatch.setattr(shared_keys, "CROWDED_NODES", 30)
    monkeypatch.setattr(shared_keys, "PROBED_EVERY", 1)
    actual = remove_repeated_lines(corpora.frame(spark, texts.items())).collect()
    n_edges, expected = reference_line_dedup(texts)
    assert n_edges > 10 and {row.doc_id: row.text for row in actual} == expected


def test_empty_input(spark):
    assert remove_repeated_lines(corpora.frame(spark, [])).collect() == []
