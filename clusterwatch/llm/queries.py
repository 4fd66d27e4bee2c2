"""Queries that run each operator on a full table in a data directory with production settings.

Texts and token ids are reported as digests where they are only needed to verify correctness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from clusterwatch.llm import bpe
from clusterwatch.llm.chat import format_conversations
from clusterwatch.llm.corpus import select_texts
from clusterwatch.llm.exact_dedup import find_exact_duplicates
from clusterwatch.llm.jaccard import find_near_duplicate_groups
from clusterwatch.llm.lines import remove_repeated_lines
from clusterwatch.llm.packing import pack_documents
from clusterwatch.llm.substrings import remove_repeated_passages
from clusterwatch.llm.suffix_tree import SuffixTreeModel
from clusterwatch.llm.top_k import quantise, top_k_inner_products
from clusterwatch.llm.toxicity import ToxicityModel, score_toxicity
from clusterwatch.llm.vocabulary import Vocabulary
from clusterwatch.sources.tables import read_table

HELD_OUT_FOLD = 2
TOXICITY_FOLDS, LANGUAGE_MODEL_FOLDS = 4, 7
QUERY_EVERY = 50


def is_held_out(n_folds: int) -> Column:
    """Check whether a document is in the evaluation fold, which is excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == HELD_OUT_FOLD


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(TOXICITY_FOLDS))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 1,024-token sequences and the CRC-32 of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), Vocabulary.load())
    checksum = crc32("ids").alias("ids_crc32")
    sequence_columns = ("sequence_id", "offset", "sequence_cost")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *sequence_columns
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in earlier documents."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by quantised inner product for every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    return top_k_inner_products(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), fit_toxicity(spark, data_dir)
    )
    held_out = is_held_out(TOXICITY_FOLDS).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that is a prefix or later duplicate of another."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under suffix tree and add-one unigram models."""
    docs = read_table(spark, data_dir, "documents")
    scores = SuffixTreeModel.fit(docs, ~is_held_out(LANGUAGE_MODEL_FOLDS)).scores()
    held_out = (~col("trains")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    docs = read_table(spark, data_dir, "documents")
    digests = select_texts(docs).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")
