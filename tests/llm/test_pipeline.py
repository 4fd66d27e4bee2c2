"""Tests that each pipeline stage modifies only the documents designed to trigger it."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from clusterwatch.workspace import stored
from tests.llm import corpora
from tests.llm.test_packing import unpack_token_ids
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_labelled_texts


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a data directory, its texts and the expected changes per stage (None if dropped)."""
    rng = random.Random(1)
    labelled_rows = list(generate_labelled_texts(1, 300))
    original_words = corpora.words(rng, 200)
    shared_passage = corpora.random_text(rng, 60)
    unique_text = corpora.random_text(rng, 90)
    rows = [row[:2] for row in labelled_rows] + corpora.make_edge_case_rows()
    rows += [
        (1001, "first words\nShare this page"),
        (1002, "other words here\nShare THIS page!"),
        (1003, "share this page"),
        (1004, " ".join(original_words)),
        (1005, f"{' '.join(original_words[:100])}\n{' '.join(original_words[101:])}"),
        (1006, f"{corpora.random_text(rng, 90)} {shared_passage}"),
        (1007, f"{shared_passage} {unique_text}"),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = corpora.frame(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = corpora.frame(spark, [row[::2] for row in labelled_rows], LABEL_SCHEMA)
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    changes_by_stage = {
        "toxicity": {doc_id: None for doc_id, _, toxic in labelled_rows if toxic},
        "line_dedup": {1002: "other words here", 1003: None, 10_006: None},
        "ngram_jaccard_join": {1005: None},
        "substring_dedup": {1007: unique_text},
    }
    return str(data_dir), corpora.deduplicate_by_id(rows), changes_by_stage


def test_each_stage_modifies_only_its_target_documents(
    spark, planted, tokenizer, monkeypatch
):
    data_dir, texts, changes_by_stage = planted
    outputs = {}

    def record_stage_output(df, name):
        return outputs.setdefault(name, stored(df, name))

    monkeypatch.setattr(corpus_pipeline, "stored", record_stage_output)
    pieces = corpus_pipeline.run(spark, data_dir).collect()

    assert list(outputs) == [*changes_by_stage, "packing"]
    for stage, changes in changes_by_stage.items():
        texts = {
            i: changes.get(i, text) for i, text in texts.items() if changes.get(i, True)
        }
        assert (
            outputs[stage].dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        extras = ["extra"] * len(corpora.CLASHING_NAMES)
        expected = [
            (i, t, *extras, None if t is None else len(t)) for i, t in texts.items()
        ]
        assert sorted(outputs[stage].collect()) == sorted(expected), stage

    decoded = {
        doc_id: tokenizer.decode(ids[:-1])
        for doc_id, ids in unpack_token_ids(pieces).items()
    }
    assert decoded == {doc_id: text or "" for doc_id, text in texts.items()}


def test_empty_input(spark, tmp_path):
    corpora.frame(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpora.frame(spark, [], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
