"""A probabilistic suffix tree over words: a language model with variable-length contexts.

1. *Growth.* A context becomes a node if it precedes at least ``min_count`` training tokens,
   regardless of corpus size. The tree is never collected: each block sees only the nodes that occur
   in its texts.
2. *Counts.* The table of next-word counts per node grows with the corpus and stays distributed:
   each block sends its local counts to the owning shards and receives the global totals.
3. *Divergence test.* A node's distribution is smoothed by interpolating with that of its parent,
   the context without its oldest word. The node is retained if its Kullback-Leibler divergence from
   the parent is large enough. The estimate uses leave-one-out counts, since every rare word would
   otherwise look like a divergence. The same estimate selects the node's interpolation weight.
4. *Scoring.* A token's probability comes from the longest retained context before it. The root is a
   unigram model with add-one smoothing and an extra symbol for out-of-vocabulary words.

See Ron, Singer and Tishby, "The Power of Amnesia", 1996. Words are compared as 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from clusterwatch.llm import arrays
from clusterwatch.llm.corpus import select_texts
from clusterwatch.llm.token_blocks import (
    BLOCK_BYTES,
    Block,
    Payload,
    Lookup,
    TokenBlocks,
)

# The hash of the empty context.
ROOT = 1
# Candidate interpolation weights for a node's own counts.
WEIGHTS = np.array([0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.95, 0.99])
# The weight assumed for a node's ancestors during the divergence test.
TRIAL_WEIGHT = 0.5
# Once a node has this many tokens in a block, summed gains take less space than per-token values.
SUMMED_TOKENS = len(WEIGHTS)

SCORE_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"
EVIDENCE_SCHEMA = "n array<int>, sums array<double>, excesses array<double>"


class ContextLevel(NamedTuple):
    """The tokens of a block whose context of a given length is in the tree.

    For each token, ``at`` is its position, ``nodes`` its context hash, ``counts`` the number of
    training tokens that follow this context in the whole corpus, ``events`` the n-gram hash of the
    context and token, and ``followed`` the training count of that n-gram.
    """

    at: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray
    events: np.ndarray
    followed: np.ndarray | None = None


@dataclass(frozen=True)
class TreeMetadata:
    """Tree parameters shared by all blocks. The nodes are stored in each block's responses."""

    max_length: int
    min_count: int
    n_tokens: int
    vocabulary_size: int

    def walk(self, block: Block, lookup: Lookup, length: int) -> list[ContextLevel]:
        """Return a ``ContextLevel`` for each context length from 0 to ``length``."""
        n = len(block.codes)
        unigrams = _root_events(block)
        nodes = np.broadcast_to(ROOT, n)
        counts = np.broadcast_to(self.n_tokens, n)
        events = unigrams.take(block.codes)
        event_counts = lookup("counts-0", unigrams).take(block.codes)
        levels = [ContextLevel(np.arange(n), nodes, counts, events, event_counts)]
        while len(levels) <= length:
            level = self.next_step(block, levels)
            levels.append(
                level._replace(followed=lookup(f"counts-{len(levels)}", level.events))
            )
        return levels

    def next_step(self, block: Block, levels: list[ContextLevel]) -> ContextLevel:
        """Build the level after ``levels``, leaving ``followed`` unset.

        A token and its context form the next token's context, so its count is already known. A
        context is at most as frequent as its prefix, so no other context can be a node. The first
        token of a text has only the end symbol as its context.
        """
        previous = levels[-1]
        can_extend = previous.followed >= self.min_count
        if len(levels) > 1:
            can_extend &= ~block.is_end.take(previous.at)
        extendable = np.flatnonzero(can_extend)
        positions = previous.at.take(extendable) + 1
        positions[positions == len(block.codes)] = 0
        nodes = previous.events.take(extendable)
        counts = previous.followed.take(extendable)
        return ContextLevel(
            positions,
            nodes,
            counts,
            arrays.combine_hashes(nodes, block.tokens.take(positions)),
        )

    def root_probabilities(self, word_counts: np.ndarray) -> np.ndarray:
        return (word_counts + 1) / (self.n_tokens + self.vocabulary_size + 1)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted tree and its corpus, with each block holding the nodes it needs."""

    tree: TreeMetadata
    blocks: TokenBlocks

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trains: Column,
        max_length: int = 3,
        min_count: int = 2,
        min_divergence: float = 0.01,
        min_evidence: float = 5.0,
        block_bytes: int = BLOCK_BYTES,
    ) -> SuffixTreeModel:
        """Fit on the documents where ``trains`` is true, and prepare all documents for scoring.

        A node is retained if its divergence is at least ``min_divergence`` nats per following
        token and at least ``min_evidence`` nats in total. ``min_count`` must be at least 2,
        because a context that occurs once has no leave-one-out estimate.
        """
        if min_count < 2:
            raise ValueError("min_count must be at least 2")
        texts = select_texts(docs, coalesce(trains, lit(False)).alias("trains"))
        blocks = TokenBlocks.of(texts, block_bytes)
        vocabulary_size = blocks.map(_training_words, "word long").distinct().count()
        tree = TreeMetadata(
            max_length, min_count, blocks.n_training_tokens, vocabulary_size
        )

        select_weights = partial(
            _select_node_weights,
            min_divergence=min_divergence,
            min_evidence=min_evidence,
        )
        for length in range(max_length + 1):
            blocks = blocks.count(f"counts-{length}", partial(_events, tree, length))
            if length:
                build_evidence = partial(_evidence, tree, length)
                # Most longer contexts are too rare for their evidence to be pre-aggregated.
                n_slices = 2 if length > 1 else 1
                blocks = blocks.exchange(
                    f"weights-{length}",
                    build_evidence,
                    EVIDENCE_SCHEMA,
                    select_weights,
                    n_slices,
                )
        return cls(tree, blocks)

    def scores(self) -> DataFrame:
        """Return each document's log10 probability: ``score`` (tree) and ``base_score`` (root).

        A document's tokens are its words followed by one end symbol. ``n_known`` of its
        ``n_tokens`` occur among the ``train_tokens``, and ``trains`` flags training documents.

        A null or empty text is just the end symbol, and long texts are not truncated. A null
        ``trains`` is treated as false. Null and duplicate ids are handled by ``corpus.documents``.
        Other columns are ignored. Empty input yields empty output, and all scores are 0 if there
        are no training rows.
        """
        train_tokens = lit(self.tree.n_tokens).cast("long")
        scores = self.blocks.map(partial(_score_block, self.tree), SCORE_SCHEMA)
        return scores.withColumn("train_tokens", train_tokens)

    def contexts(self) -> DataFrame:
        """Return the hash (``key``) and interpolation ``weight`` of each retained context."""
        return self.blocks.map(
            partial(_get_retained_nodes, self.tree), "key long, weight double"
        ).distinct()


def _training_words(block: Block, _: Lookup) -> pa.Table:
    return pa.table({"word": block.words[block.training_counts > 0]})


def _root_events(block: Block) -> np.ndarray:
    """Hash each of the block's distinct words with the empty context."""
    return arrays.combine_hashes(np.array([ROOT]), block.words)


def _events(
    tree: TreeMetadata, length: int, block: Block, lookup: Lookup
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes for contexts of this length, and the count each contributes."""
    if not length:
        return _root_events(block), block.training_counts
    level = tree.next_step(block, tree.walk(block, lookup, length - 1))
    return level.events, block.trains[level.at]


def _relative_likelihood_gains(
    tree: TreeMetadata, levels: list[ContextLevel], positions: np.ndarray
) -> np.ndarray:
    """Return two relative gains for each given training token in the last level.

    They measure how much the node's estimate and its parent's, respectively, raise the token's
    likelihood relative to its backoff probability. All counts are leave-one-out.
    """
    backoff_prob = parent_prob = tree.root_probabilities(
        levels[0].followed.take(positions) - 1
    )
    index_by_position = np.empty_like(levels[0].at)
    for level in levels[1:]:
        # A parent is at least as frequent as its child, so these tokens appear in every level.
        index_by_position[level.at] = np.arange(len(level.at))
        indices = index_by_position.take(positions)
        node_prob = (level.followed.take(indices) - 1) / (
            level.counts.take(indices) - 1
        )
        gains = [estimate / backoff_prob - 1 for estimate in (node_prob, parent_prob)]
        backoff_prob, parent_prob = (
            backoff_prob * (1 + TRIAL_WEIGHT * gains[0]),
            node_prob,
        )
    return np.column_stack(gains)


def _evidence(
    tree: TreeMetadata, length: int, block: Block, lookup: Lookup
) -> tuple[np.ndarray, Payload]:
    """Return the current slice's nodes of this length and the evidence for each.

    Evidence is either summed log-likelihood gains or per-token ``_relative_likelihood_gains``.
    """
    levels = tree.walk(block, lookup, length)
    slice_indices = np.flatnonzero(block.is_sent(levels[-1].nodes))
    nodes, order = arrays.sort_hashes(levels[-1].nodes.take(slice_indices))
    positions = levels[-1].at.take(slice_indices)
    is_training = block.trains.take(positions)
    gains = _relative_likelihood_gains(tree, levels, positions[is_training])
    del levels
    run_offsets = arrays.run_offsets(nodes)
    is_training_sorted = is_training.take(order)
    keys = nodes.take(run_offsets[:-1])
    n = np.diff(arrays.lengths_to_offsets(is_training_sorted).take(run_offsets))
    gains = gains.take(
        arrays.lengths_to_offsets(is_training).take(order.compress(is_training_sorted)),
        axis=0,
    )
    is_summed = n >= SUMMED_TOKENS
    is_token_summed = np.repeat(is_summed, n)
    gains_to_sum = gains.compress(is_token_summed, axis=0)
    token_gains = gains.compress(~is_token_summed, axis=0)

    starts = arrays.lengths_to_offsets(n[is_summed])[:-1]
    gain_weight_pairs = product(gains_to_sum.T.copy(), WEIGHTS)
    sums = [
        np.add.reduceat(np.log1p(weight * gain), starts)
        for gain, weight in gain_weight_pairs
    ]
    return keys, {
        "n": (n.astype(np.int32), np.arange(len(keys) + 1)),
        "sums": (
            np.column_stack(sums).ravel(),
            arrays.lengths_to_offsets(is_summed * len(sums)),
        ),
        "excesses": (
            token_gains.ravel(),
            arrays.lengths_to_offsets(~is_summed * 2 * n),
        ),
    }


def _select_node_weights(
    which: np.ndarray,
    n: np.ndarray,
    sums: np.ndarray,
    excesses: np.ndarray,
    min_divergence: float,
    min_evidence: float,
) -> np.ndarray:
    """Reduce all blocks' ``_evidence`` to each node's 1-based weight index, or 0 if it is pruned.

    Weighting either the node's counts or its parent's can raise the log-likelihood of its tokens.
    Only the node's gain beyond the parent's counts as divergence; the rest indicates that the
    parent should have a higher weight.
    """
    counts = np.bincount(which, n)
    is_summed = n >= SUMMED_TOKENS
    nodes = np.append(which[is_summed], np.repeat(which[~is_summed], n[~is_summed]))
    sums, excesses = sums.reshape(-1, 2, len(WEIGHTS)), excesses.reshape(-1, 2)

    def sum_log_gains(estimate_index: int, weight_index: int) -> np.ndarray:
        token_log_gains = np.log1p(WEIGHTS[weight_index] * excesses[:, estimate_index])
        return np.bincount(
            nodes,
            np.append(sums[:, estimate_index, weight_index], token_log_gains),
            len(counts),
        )

    best_node_gain = np.full(len(counts), -np.inf)
    best_parent_gain = np.zeros(len(counts))
    best_index = np.zeros(len(counts), np.int8)
    for i in range(len(WEIGHTS)):
        gain = sum_log_gains(0, i)
        best_index[gain > best_node_gain] = i + 1
        best_node_gain = np.maximum(best_node_gain, gain)
        best_parent_gain = np.maximum(best_parent_gain, sum_log_gains(1, i))
    return best_index * (
        best_node_gain - best_parent_gain
        >= np.maximum(min_divergence * counts, min_evidence)
    )


def _lookup_node_weights(
    lookup: Lookup, length: int, level: ContextLevel
) -> np.ndarray:
    """Return the weight of each token's node, or 0 if the node was pruned."""
    return np.append(0.0, WEIGHTS)[lookup(f"weights-{length}", level.nodes)]


def _get_retained_nodes(tree: TreeMetadata, block: Block, lookup: Lookup) -> pa.Table:
    keys, weights = np.zeros(0, np.int64), np.zeros(0)
    for length, level in enumerate(tree.walk(block, lookup, tree.max_length)[1:], 1):
        node_weights = _lookup_node_weights(lookup, length, level)
        keys = np.append(keys, level.nodes[node_weights > 0])
        weights = np.append(weights, node_weights[node_weights > 0])
    return pa.table({"key": keys, "weight": weights})


def _score_block(tree: TreeMetadata, block: Block, lookup: Lookup) -> pa.Table:
    root, *levels = tree.walk(block, lookup, tree.max_length)
    base_probs = tree.root_probabilities(root.followed)
    probs = base_probs.copy()
    for length, level in enumerate(levels, 1):
        node_probs = level.followed / level.counts
        probs[level.at] += _lookup_node_weights(lookup, length, level) * (
            node_probs - probs[level.at]
        )

    doc_starts = block.offsets[:-1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trains": block.trains[doc_starts],
            "n_tokens": np.diff(block.offsets),
            "n_known": np.add.reduceat(root.followed > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(base_probs), doc_starts),
            "score": np.add.reduceat(np.log10(probs), doc_starts),
        }
    )
