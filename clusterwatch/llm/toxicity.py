"""Toxicity classification based on compression distance.

Each window of a text is compressed with a toxic and a non-toxic zstandard dictionary
(``dictionaries``). The compression gain is the number of bytes the toxic dictionary saves in the
top-scoring windows, so a single toxic passage is not diluted in a long text. A logistic regression
fitted on out-of-fold texts maps gain and length to a probability, so any score threshold is a
calibrated threshold on the bytes saved.

The model is fitted on a bounded sample. Scoring covers every text and requires no shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    expr,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from clusterwatch.llm.arrays import release_memory
from clusterwatch.llm.corpus import select_texts, text_or_empty
from clusterwatch.llm.dictionaries import CompressionDictionaries, normalize_text
from clusterwatch.sources.small import create_small_df
from clusterwatch.workspace import stored

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 4 << 20
DECISIVE_WINDOWS = 2
CALIBRATION_FOLDS = 4
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_example_bytes: int = MAX_EXAMPLE_BYTES,
    ) -> ToxicityModel:
        """Fit the model on texts whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels_df``.

        Uses a deduplicated random sample of at most ``max_examples`` whole texts and
        ``max_example_bytes`` bytes per class. The toxic class prior is estimated from all labels.
        Other label values, including null, are ignored, and a document with both labels counts as
        toxic. If either class has no examples, every text scores close to the prior.
        """
        valid_df = labels_df.select("doc_id", col("toxic").cast("int")).where(
            "toxic IN (0, 1)"
        )
        valid_df = stored(
            valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
        )
        n_labels, n_toxic = valid_df.agg(
            count("*"), count_if(col("toxic") == 1)
        ).first()

        class_size = when(col("toxic") == 1, n_toxic).otherwise(n_labels - n_toxic)
        examples = _sample_examples(
            select_texts(docs_df), valid_df, class_size, max_examples, max_example_bytes
        )
        texts = [normalize_text(text) for text in examples["text"].to_pylist()]
        is_toxic = examples["toxic"].to_numpy() == 1

        def train_dictionaries(
            train_mask: np.ndarray | bool,
        ) -> CompressionDictionaries:
            toxic, non_toxic = (
                list(compress(texts, train_mask & class_mask))
                for class_mask in (is_toxic, ~is_toxic)
            )
            return CompressionDictionaries.train(toxic, non_toxic)

        features = np.empty((len(texts), 3))
        for fold in range(CALIBRATION_FOLDS):
            holdout = np.arange(len(texts)) % CALIBRATION_FOLDS == fold
            features[holdout] = _extract_features(
                train_dictionaries(~holdout), compress(texts, holdout)
            )
        dictionaries = train_dictionaries(True)
        release_memory()
        # Smooth the prior so that it defaults to 0.1 when there are no labels.
        return cls(
            dictionaries,
            _calibrate(features, is_toxic, (n_toxic + 0.1) / (n_labels + 1)),
        )

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. The text must not be null."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                features = _extract_features(
                    self.dictionaries, (normalize_text(text.as_py()) for text in texts)
                )
                yield pa.array(_logistic((features * self.weights).sum(axis=1)))

        return toxicity(text.cast("binary"))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if score >= ``threshold``).

    The score depends only on the full text. Null text is treated as empty, and empty text is
    scored normally. Rows are scored independently, so null and duplicate IDs pass through.
    Other columns are ignored, and empty input produces empty output.
    """
    scored_df = docs_df.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` predicts as non-toxic, keeping all columns."""
    return docs_df.where(model.score(text_or_empty()) < threshold)


def _sample_examples(
    texts_df: DataFrame,
    labels_df: DataFrame,
    class_size: Column,
    max_rows: int,
    max_bytes: int,
) -> pa.Table:
    """Sample training examples and collect their ``text`` and ``toxic`` label.

    IDs are sampled first to avoid shuffling or collecting any other text.
    """
    # A hash modulo the class size approximates a label's position in a random permutation.
    ranked_df = labels_df.withColumn("place", pmod(xxhash64("doc_id"), class_size))
    sampled_df = (
        ranked_df.where(col("place") < max_rows)
        .orderBy("place", "doc_id")
        .limit(2 * max_rows)
    )
    stat_cols = {
        "digest": xxhash64("text"),
        "n_bytes": octet_length("text").cast("long"),
    }
    stats_df = (
        texts_df.join(broadcast(sampled_df), "doc_id")
        .withColumns(stat_cols)
        .drop("text")
    )

    sizes_pdf = stats_df.where(col("n_bytes") <= max_bytes).toArrow().to_pandas()
    sizes_pdf = sizes_pdf.sort_values(["place", "doc_id"]).drop_duplicates(
        ["toxic", "digest"]
    )
    by_class = sizes_pdf.groupby("toxic")
    selected_pdf = sizes_pdf[
        (by_class.n_bytes.cumsum() <= max_bytes) & (by_class.cumcount() < max_rows)
    ]

    ids_df = create_small_df(
        texts_df.sparkSession,
        zip(selected_pdf.doc_id, selected_pdf.toxic),
        "doc_id long, toxic int",
    )
    examples_df = texts_df.join(broadcast(ids_df), "doc_id").withColumn(
        "text", expr("binary(text)")
    )
    return examples_df.toArrow().sort_by(
        [("toxic", "ascending"), ("doc_id", "ascending")]
    )


def _extract_features(
    dictionaries: CompressionDictionaries, texts: Iterable[bytes]
) -> np.ndarray:
    """Return one row per text: intercept, log(1 + compression gain) and log(window count)."""
    text_stats = [
        (
            max(sum(heapq.nlargest(DECISIVE_WINDOWS, margins)), max(margins), 0),
            len(margins),
        )
        for margins in map(dictionaries.margin_meter(), texts)
    ]
    gains, n_windows = np.array(text_stats).reshape(-1, 2).T
    return np.column_stack(
        [np.ones(len(text_stats)), np.log1p(gains), np.log(n_windows)]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, prior: float
) -> tuple[float, ...]:
    """Fit ridge logistic regression by Newton's method, reweighting classes to match ``prior``."""
    toxic_fraction = (np.count_nonzero(is_toxic) + 1) / (len(is_toxic) + 2)
    sample_weights = np.where(
        is_toxic, prior / toxic_fraction, (1 - prior) / (1 - toxic_fraction)
    )
    # Centre the length feature, or it would absorb part of the intercept and penalise long texts.
    mean_log_length = features[:, 2].sum() / max(len(features), 1)
    features = features - [0, 0, mean_log_length]
    weights = initial_weights = np.array([np.log(prior / (1 - prior)), 0.0, 0.0])
    for _ in range(100):
        p = _logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (p - is_toxic)) + weights - initial_weights
        )
        hessian = features.T * (sample_weights * p * (1 - p)) @ features + np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / (1 + np.linalg.norm(step))
    return tuple((weights - [weights[2] * mean_log_length, 0, 0]).tolist())
