"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last returns documents with the same columns as its input.

Every stage drops rows with a null ``doc_id`` and treats rows with the same ID as one document.
Null and empty texts pass through and are packed as a single end-of-text token. Texts are never
truncated, ties are broken by the smallest ``doc_id``, extra columns pass through regardless of
their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from clusterwatch.functions.columns import quoted
from clusterwatch.llm.corpus import documents
from clusterwatch.llm.jaccard import drop_near_duplicates
from clusterwatch.llm.lines import remove_repeated_lines
from clusterwatch.llm.packing import pack_documents
from clusterwatch.llm.queries import fit_toxicity
from clusterwatch.llm.substrings import remove_repeated_passages
from clusterwatch.llm.toxicity import drop_toxic
from clusterwatch.llm.vocabulary import Vocabulary
from clusterwatch.session import build_session
from clusterwatch.sources.tables import read_table
from clusterwatch.workspace import stored


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``."""
    return drop_toxic(documents(docs), fit_toxicity(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of similar lines, dropping documents that become blank."""
    return _apply_text_removal(docs, remove_repeated_lines, "removed_lines")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each 50-word passage only in its first document. Drop documents that become blank."""
    return _apply_text_removal(docs, remove_repeated_passages, "removed_words")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 1,024-token sequences."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _apply_text_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame], removed_count_col: str
) -> DataFrame:
    """Apply ``remove_fn``, update ``n_chars`` and drop documents that become blank.

    ``removed_count_col`` names the column in which ``remove_fn`` reports how much it removed.
    """
    passthrough = struct(*map(quoted, docs.drop("text").columns)).alias("others")
    edited_df = remove_fn(docs.select("doc_id", "text", passthrough))
    is_changed = col(removed_count_col) > 0

    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_changed, length).otherwise(columns["n_chars"])
    filtered_df = edited_df.filter(~is_changed | col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
