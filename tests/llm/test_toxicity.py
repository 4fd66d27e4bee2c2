"""Tests for the compression-based toxicity classifier on held-out texts."""

import random
import tracemalloc

import pyarrow.parquet as pq
import pytest

from clusterwatch.llm import queries
from clusterwatch.llm.dictionaries import (
    WINDOW_BYTES,
    CompressionDictionaries,
    normalize_text,
)
from clusterwatch.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm import corpora

# Synthetic toxic words, and a non-toxic word that shares a prefix with one of them.
TOXIC_WORDS = ["grumpkin", "snarflet", "blorgish", "krunt"]
NON_TOXIC_WORD = "grumble"
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_labelled_texts(seed, n_docs):
    rng = random.Random(seed)
    for doc_id in range(n_docs):
        words = [*corpora.words(rng, rng.randint(10, 300)), NON_TOXIC_WORD]
        words += rng.choices(TOXIC_WORDS, k=3) if doc_id % 8 == 0 else []
        rng.shuffle(words)
        yield doc_id, " ".join(words), int(doc_id % 8 == 0)


def fit(spark, rows, labels=(), **options):
    docs_df = corpora.frame(
        spark, [row[:2] for row in rows] + corpora.make_edge_case_rows()
    )
    labels = corpora.frame(spark, [*(row[::2] for row in rows), *labels], LABEL_SCHEMA)
    return ToxicityModel.fit(docs_df, labels, **options)


def collect_predictions(spark, model, texts):
    scored_df = score_toxicity(corpora.frame(spark, enumerate(texts)), model)
    return [row.predicted for row in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (10_000, 1),
        (10_002, 0),
        (99_999, 1),
    ]
    return fit(spark, list(generate_labelled_texts(1, 600)), edge_case_labels)


def test_classifies_unseen_texts(spark, model):
    _, texts, labels = zip(*generate_labelled_texts(2, 400))
    assert (
        sum(a != b for a, b in zip(collect_predictions(spark, model, texts), labels))
        <= 2
    )


def test_dictionaries_contain_class_specific_passages(model):
    assert (
        b"snarf" in model.dictionaries.toxic
        and b"snarf" not in model.dictionaries.ordinary
    )
    assert (
        max(model.dictionaries.margin_meter()(normalize_text(NON_TOXIC_WORD.encode())))
        <= 0
    )


def test_detects_toxic_word_across_window_boundaries(model):
    compute_margins = model.dictionaries.margin_meter()
    texts = (normalize_text(b"x" * n + b" GRUMPKIN!") for n in range(2 * WINDOW_BYTES))
    assert all(max(compute_margins(text)) > 0 for text in texts)


def test_distinguishes_words_that_differ_by_one_letter(spark):
    def generate_examples(seed):
        rng = random.Random(seed)
        for doc_id in range(300):
            words = [*corpora.words(rng, 60), "grumpkit", "trumpkin"]
            words += ["grumpkin"] * (doc_id % 8 == 0)
            yield doc_id, " ".join(rng.sample(words, len(words))), int(doc_id % 8 == 0)

    _, texts, labels = zip(*generate_examples(5))
    assert collect_predictions(
        spark, fit(spark, list(generate_examples(4))), texts
    ) == list(labels)


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    clean_text = corpora.random_text(random.Random(3), 40_000)
    assert collect_predictions(
        spark, model, [clean_text, f"{clean_text} {' '.join(TOXIC_WORDS)}"]
    ) == [0, 1]


def test_edge_case_rows_are_scored_individually_and_pass_filter(spark, model):
    docs_df = corpora.frame(spark, corpora.make_edge_case_rows())
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == docs_df.count() and all(0 < row.score < 0.3 for row in scores)
    assert (
        len({row.score for row in scores if row.doc_id in range(10_000, 10_004)}) == 1
    )
    assert drop_toxic(docs_df, model).count() == len(scores)
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize("n_examples", [0, 1], ids=["no labels", "one class"])
def test_predicts_non_toxic_with_insufficient_labels(spark, n_examples):
    model = fit(spark, [(1, "some text", 0)] * n_examples)
    assert collect_predictions(spark, model, ["", " ".join(TOXIC_WORDS)]) == [0, 0]


def test_training_sample_respects_byte_limit(spark):
    limited_model = fit(
        spark, list(generate_labelled_texts(1, 600)), max_example_bytes=10
    )
    assert limited_model.dictionaries.toxic == b""


def test_training_holds_ngrams_in_memory_for_one_class_at_a_time():
    rows = list(generate_labelled_texts(6, 4000))
    toxic, non_toxic = (
        [normalize_text(text.encode()) for _, text, label in rows if label == target][
            :500
        ]
        for target in (1, 0)
    )
    tracemalloc.start()
    CompressionDictionaries.train(toxic, non_toxic)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * sum(map(len, toxic + non_toxic))


def test_f1_and_calibration_on_held_out_documents(spark, stored_tables):
    data_dir = stored_tables / "sf0.1"
    scores = queries.toxicity_scores(spark, str(data_dir)).toArrow()
    eval_data = scores.join(
        pq.read_table(data_dir / "labels.parquet"), "doc_id", join_type="inner"
    )
    eval_data = eval_data.to_pandas().query("held_out")
    true_positives = (eval_data.predicted & eval_data.toxic).sum()
    assert (
        2 * true_positives / (eval_data.predicted.sum() + eval_data.toxic.sum()) > 0.85
    )
    assert eval_data.score.mean() == pytest.approx(eval_data.toxic.mean(), abs=0.03)
