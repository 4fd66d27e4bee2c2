"""Tests for the distributed suffix tree against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from clusterwatch.llm import queries, suffix_tree
from clusterwatch.llm.suffix_tree import TRIAL_WEIGHT, WEIGHTS, SuffixTreeModel
from tests.llm import corpora

END = None


def events(text, max_length):
    """Yield each token with its preceding contexts, ordered from empty to longest."""
    tokens = [END, *corpora.tokenize_lowercase(text), END]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - n : i]) for n in range(min(i, max_length) + 1)
        ]


class ReferenceSuffixTree:
    def __init__(self, texts, max_length, min_count):
        self.max_length = max_length
        self.followers = defaultdict(Counter)
        train_events = [event for text in texts for event in events(text, max_length)]
        for token, contexts in train_events:
            for context in contexts:
                self.followers[context][token] += 1
        counts = {
            context: token_counts.total()
            for context, token_counts in self.followers.items()
        }
        self.counts = {
            context: n for context, n in counts.items() if context and n >= min_count
        }
        self.n_tokens, self.words = len(train_events), self.followers[()]

        gains = defaultdict(float)
        parent_gains = defaultdict(float)
        for token, contexts in train_events:
            p_parent = p_backoff = self.base(self.words[token] - 1)
            for context in filter(self.counts.get, contexts):
                p_context = (self.followers[context][token] - 1) / (
                    self.counts[context] - 1
                )
                gains[context] += np.log(WEIGHTS * p_context / p_backoff + 1 - WEIGHTS)
                parent_gains[context] += np.log(
                    WEIGHTS * p_parent / p_backoff + 1 - WEIGHTS
                )
                p_parent = p_context
                p_backoff = p_backoff + TRIAL_WEIGHT * (p_context - p_backoff)
        self.weights = {
            context: WEIGHTS[gain.argmax()]
            for context, gain in gains.items()
            if gain.max() - max(0, *parent_gains[context])
            >= max(0.01 * self.counts[context], 5)
        }

    def base(self, count):
        return (count + 1) / (self.n_tokens + len(self.words) + 1)

    def probability(self, token, contexts):
        p = self.base(self.words[token])
        for context in filter(self.weights.get, contexts):
            p += self.weights[context] * (
                self.followers[context][token] / self.counts[context] - p
            )
        return p

    def scores(self, text):
        text_events = list(events(text, self.max_length))
        return (
            len(text_events),
            sum(token in self.words for token, _ in text_events),
            sum(math.log10(self.base(self.words[token])) for token, _ in text_events),
            sum(math.log10(self.probability(*event)) for event in text_events),
            self.n_tokens,
        )


def make_synthetic_rows():
    """Build texts of uninformative filler and phrases whose first word determines their last."""
    rng = random.Random(1)
    phrases = ["Red big old apple", "green big old pear", *corpora.words(rng, 6)]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(1, 40))) for _ in range(200)]
    return [*enumerate(texts), *corpora.make_edge_case_rows()]


@pytest.mark.parametrize("least", [2, 12])
def test_scores_match_reference_model(spark, least):
    rows = make_synthetic_rows()
    texts = corpora.deduplicate_by_id(rows)
    is_train = when(col("doc_id") != 1, col("doc_id") % 4 != 0)
    model = SuffixTreeModel.fit(
        corpora.frame(spark, rows), is_train, 3, least, block_bytes=5000
    )
    train_ids = {doc_id for doc_id in texts if doc_id != 1 and doc_id % 4}
    reference = ReferenceSuffixTree([texts[doc_id] for doc_id in train_ids], 3, least)

    actual = model.scores().collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        assert row.trains == (row.doc_id in train_ids)
        assert row[2:] == pytest.approx(reference.scores(texts[row.doc_id]), rel=1e-10)

    assert (b"red", b"big", b"old") in reference.weights and len(
        reference.weights
    ) < len(reference.counts) / 2
    assert model.contexts().count() == len(reference.weights)
    *_, (_, contexts) = events("red big old", 3)
    symbols = [*reference.words, b"any unknown word"]
    assert sum(
        reference.probability(token, contexts) for token in symbols
    ) == pytest.approx(1)


def test_learns_rare_predictive_context_regardless_of_corpus_size(spark):
    rows = [*enumerate(["amber gate opens"] * 4), (4, "filler " * 300_000)]
    model = SuffixTreeModel.fit(corpora.frame(spark, rows), col("doc_id") > 0)
    [held_out] = model.scores().filter("NOT trains").collect()
    assert held_out.score > held_out.base_score + 10


def test_empty_training_set(spark):
    docs_df = corpora.frame(spark, [(1, "a b")])
    assert SuffixTreeModel.fit(docs_df, lit(False)).scores().collect() == [
        (1, False, 3, 0, 0, 0, 0)
    ]
    assert SuffixTreeModel.fit(docs_df.limit(0), lit(True)).scores().collect() == []


def test_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    held_out = (
        queries.language_model_scores(spark, corpus_dir).filter("held_out").collect()
    )
    assert sum(row.score for row in held_out) > 0.98 * sum(
        row.base_score for row in held_out
    )


def test_evaluates_each_token_once_per_context_length(spark, monkeypatch):
    text = " ".join(f"w{n}" for n in range(99))
    original_evidence = suffix_tree._evidence
    n_evaluated = spark.sparkContext.accumulator(0)

    def spy_evidence(*args):
        keys, payload = original_evidence(*args)
        n_evaluated.add(int(payload["n"][0].sum()))
        return keys, payload

    monkeypatch.setattr(suffix_tree, "_evidence", spy_evidence)
    docs_df = corpora.frame(spark, enumerate([text] * 3))
    SuffixTreeModel.fit(docs_df, lit(True), max_length=2)
    # The first token of each text has no context of length two.
    assert n_evaluated.value == 3 * (100 + 99)
